"""Short codes for vectors: every part of a vector is replaced by the number of
the nearest entry in that part's codebook.

All arithmetic is on whole numbers, so codes and codebooks never depend on how
rows are spread over tasks.  The nearest entry is found in a GNAT (geometric
near-neighbour access tree): a node's split points know how near and how far
the entries below each of them lie, and a vector's distances to the split
points rule out whole branches.  Distances are rounded so that only branches
that hold no nearest entry are ruled out; what remains, ties included, is
decided by exact squared distances.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.storage import checkpointed, read

#: Split points of a tree node.
SPLITS = 6
#: Entries that are compared one by one instead of being split further.
LEAF = 8
#: Largest size of a term, so that squared distances are exact.
MAX_TERM = 1 << 26
#: Parts that the rows of one label are dealt to when their errors are attached.
SALTS = 32


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``a`` to every row of ``b``."""
    apart = a[:, None, :] - b[None, :, :]
    return np.einsum("ijk,ijk->ij", apart, apart)


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x, np.inf)


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x, -np.inf)


class Tree:
    """GNAT over the rows ``rows`` of ``entries``."""

    def __init__(self, entries: np.ndarray, rows: np.ndarray | None = None):
        rows = np.arange(len(entries)) if rows is None else rows
        self.rows, self.branches = rows, []
        if len(rows) > LEAF:
            # Split points far from each other: each is the entry farthest from those before it.
            picked = [0]
            nearest = _squared(entries[rows], entries[rows[:1]])[:, 0]
            while len(picked) < SPLITS and nearest.max() > 0:
                picked.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, _squared(entries[rows], entries[rows[picked[-1:]]])[:, 0])
            if len(picked) > 1:
                away = _squared(entries[rows[picked]], entries[rows])
                side = away.argmin(axis=0)
                side[picked] = -1
                self.rows = rows[picked]
                for k in range(len(picked)):
                    if len(below := np.flatnonzero(side == k)):
                        reach = np.sqrt(away[:, below])
                        self.branches.append((_down(reach.min(axis=1)), _up(reach.max(axis=1)), Tree(entries, rows[below])))
        self.points = entries[self.rows]

    def search(self, parts: np.ndarray, where: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        """Lowers ``best`` (squared distance) and ``entry`` (its row) of the
        parts numbered ``where`` to the nearest entry here or below."""
        squared = _squared(parts[where], self.points)
        least = squared.min(axis=1)
        row = np.where(squared == least[:, None], self.rows, np.iinfo(np.int64).max).min(axis=1)
        better = (least < best[where]) | (least == best[where]) & (row < entry[where])
        best[where[better]], entry[where[better]] = least[better], row[better]
        if self.branches:
            away = np.sqrt(squared)
            near, far = _down(away), _up(away)
            for low, high, branch in self.branches:
                apart = _down(np.maximum(low - far, near - high).max(axis=1))
                left = apart <= _up(np.sqrt(best[where]))
                if left.any():
                    branch.search(parts, where[left], best, entry)


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and position within the part."""

    entries: np.ndarray

    @cached_property
    def trees(self) -> list[Tree]:
        return [Tree(entries) for entries in self.entries]

    def digest(self) -> str:
        """SHA-256 of all terms in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def nearest(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry number and squared distance of every part of every row."""
        if len(terms) and np.abs(terms).max() > MAX_TERM:
            raise ValueError(f"terms may not exceed {MAX_TERM} in size")
        parts, _, width = self.entries.shape
        numbers, errors = np.zeros((2, len(terms), parts), dtype=np.int64)
        for p, tree in enumerate(self.trees):
            best = np.full(len(terms), np.iinfo(np.int64).max)
            entry = np.zeros(len(terms), dtype=np.int64)
            tree.search(terms[:, p * width : (p + 1) * width], np.arange(len(terms)), best, entry)
            numbers[:, p], errors[:, p] = entry, best
        return numbers, errors


def whole_terms(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null
    or holds a null, infinite or undefined component."""
    plain = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(plain, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def fit(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks for the array column ``terms`` (whole numbers, all rows of one
    length that ``parts`` divides), learnt from all rows.

    They start as the vectors with the ``entries`` smallest ``vec_id`` (null
    last).  Each round replaces every entry by the mean, rounded down, of the
    parts nearest to it; an entry without parts stays.  Ties go to the lower
    number.  A table without rows has no codebooks.  Only sums by entry reach
    the driver, whatever the number of vectors."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "terms").limit(entries).collect()
    if not first:
        return None
    width = len(first[0].terms)
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = np.array([r.terms for r in first], dtype=np.int64).reshape(len(first), parts, -1)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    for _ in range(rounds):
        found = vectors.select("terms").mapInArrow(_sums(books), "slot int, total long, n long")
        rows = found.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        new = books.entries.copy().ravel()
        for r in rows:
            new[r.slot] = r.total // r.n
        books = Codebooks(new.reshape(books.entries.shape))
    return books


def _sums(books: Codebooks):
    """Function adding up, within one partition, the parts nearest to each entry."""

    def run(batches):
        parts, n, width = books.entries.shape
        total, count = np.zeros((parts, n, width), dtype=np.int64), np.zeros((parts, n), dtype=np.int64)
        for batch in batches:
            terms = _rows(batch.column(0), parts * width)
            numbers, _ = books.nearest(terms)
            for p in range(parts):
                np.add.at(total[p], numbers[:, p], terms[:, p * width : (p + 1) * width])
                count[p] += np.bincount(numbers[:, p], minlength=n)
        used = np.flatnonzero(np.repeat(count.ravel(), width))
        columns = [used.astype(np.int32), total.ravel()[used], np.repeat(count.ravel(), width)[used]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["slot", "total", "n"])

    return run


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with ``code`` (two hexadecimal digits a part) and ``error``
    (squared distance to what the code stands for), from column ``terms``."""

    @F.arrow_udf("struct<code: string, error: long>")
    def coded(column: pa.Array) -> pa.Array:
        parts, _, width = books.entries.shape
        numbers, errors = books.nearest(_rows(column, parts * width))
        codes = [row.tobytes().hex() for row in numbers.astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors.sum(axis=1))], names=["code", "error"])

    found = vectors.withColumn("_coded", coded.asNondeterministic()(F.col("terms")))
    return found.withColumns({"code": F.col("_coded.code"), "error": F.col("_coded.error")}).drop("_coded")


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``: its errors added up over equal labels
    (rows without a label together).  The rows of a frequent label are dealt
    to several tasks."""
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    copies = sums.withColumnRenamed("label", "_label").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = coded.withColumn("_own", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    same = dealt.label.eqNullSafe(copies._label) & (dealt._own == copies._salt)
    return dealt.join(copies, same).drop("_own", "_label", "_salt")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, the error of all embeddings
    with its label, and a digest of the codebooks."""
    table = read(spark, data_dir, "embeddings").select("vec_id", "label", whole_terms(F.col("embedding")).alias("terms"))
    vectors = table.where("terms is not null")
    books = fit(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = checkpointed(encode(vectors, books).select("vec_id", "label", "code", "error"))
    return with_label_errors(coded).select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
