"""Resampling of documents towards the word use of a target collection.

A document's features are its runs of consecutive words, counted in hashed
buckets.  Documents whose buckets are more common in the target weigh more,
and a sample without replacement is drawn by adding Gumbel noise to the
weights and taking the highest sums.

Buckets come from CRC-32 checksums.  A text is read once, keeping the running
checksum at the end of every word.  As checksums are linear over GF(2), that of
any run of words follows from two running ones: the earlier one, shifted by the
run's length, cancels out of the later one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.storage import checkpointed, read

#: Bytes of words: ASCII digits and letters (lower-cased) and all bytes beyond ASCII; others separate words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Polynomial of CRC-32, lowest power first.
CRC_POLYNOMIAL = 0xEDB88320
SPACE = zlib.crc32(b" ")


def _byte_step(values: np.ndarray) -> np.ndarray:
    """Checksums shifted by one byte."""
    for _ in range(8):
        values = values >> 1 ^ np.where(values & 1, np.uint32(CRC_POLYNOMIAL), np.uint32(0))
    return values


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map on 32-bit values, given as one table for each of their bytes."""
    return tables[0][values & 255] ^ tables[1][values >> 8 & 255] ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24]


def _shift_tables(powers: int = 31) -> list[np.ndarray]:
    """Maps that shift a checksum by 1, 2, 4, 8, ... bytes."""
    tables = [_byte_step(np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None])]
    while len(tables) < powers:
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


SHIFTS = _shift_tables()


def shifted(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum after as many zero bytes as its length says."""
    values = values.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        odd = np.flatnonzero(lengths >> power & 1)
        values[odd] = _apply(SHIFTS[power], values[odd])
    return values


def checksums(text: bytes | None, shortest: int = 1, longest: int = 1) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the CRC-32 of each run of
    ``shortest`` to ``longest`` words (joined by one space), repeats included."""
    words = (text or b"").translate(WORD_BYTES).split()
    # running[i] covers the first i words, each after a space.
    steps = accumulate(words, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0)
    running = np.fromiter(steps, dtype=np.uint32, count=len(words) + 1)
    ends = np.cumsum(np.fromiter((0, *map(len, words)), dtype=np.int64, count=len(words) + 1))
    found = []
    for n in range(shortest, min(longest, len(words)) + 1):
        lengths = ends[n:] - ends[:-n] + n - 1
        spaced = running[n:] ^ shifted(running[:-n], lengths + 1)
        found.append(spaced ^ shifted(np.full(len(lengths), SPACE, dtype=np.uint32), lengths))
    return len(words), np.concatenate(found) if found else np.empty(0, dtype=np.uint32)


def bucket_counts(df: DataFrame, text: str, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts by bucket.  Tasks add up their own rows; the
    driver gets one number a bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(checksums(value.as_py(), shortest, longest)[1] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    rows = df.select(F.col(text).cast("binary")).mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for r in rows.collect():
        out[r.bucket] = r.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a feature of each bucket speaks for the target:
    the logarithm of its share there over its share in the source, each
    bucket counting one feature more than it holds, rounded down."""
    s, t = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)])


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, fixed by the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    words: tuple[int, int] = (1, 1),
    buckets: int = 10_000,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``, which is null unless the document is
    drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    best score first, ties to the smaller id.  Features are runs of
    ``words[0]`` to ``words[1]`` words.  Null, empty and wordless texts weigh 0
    and are never drawn if ``min_words`` is positive.  Rows without an id share
    one noise and come last among equals; repeated rows take ranks of their
    own.  Columns other than the two named are ignored."""
    shortest, longest = words
    own = gains(bucket_counts(docs, text, shortest, longest, buckets), bucket_counts(target, text, shortest, longest, buckets))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weighed(texts: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(texts)), dtype=np.int64)
        for i, value in enumerate(texts):
            n, found = checksums(value.as_py(), shortest, longest)
            rows[:, i] = n, len(found), own[found % buckets].sum()
        return pa.StructArray.from_arrays(list(map(pa.array, rows)), names=["n_words", "n_features", "weight"])

    of_text = docs.select(F.col(doc_id).alias("doc_id"), weighed.asNondeterministic()(F.col(text).cast("binary")).alias("_w"))
    scored = checkpointed(of_text.select("doc_id", "_w.*", (F.col("_w.weight") + noise(F.col("doc_id"), seed)).alias("score")))
    fits = F.col("n_words") >= min_words
    ranked = ranks(scored.where(fits), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = scored.where(fits).count() * percent // 100
    rest = scored.where(~fits).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)


def ranks(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with its row's place (from 1) in the given order in ``rank``.

    Rows are range-partitioned and sorted, then numbered within their
    partition on top of the rows of the partitions before, so no task sees
    more than its range.  The sorted rows are stored first: their partitions
    stay the same if a task is run again."""
    stored = checkpointed(df.orderBy(*order))
    placed = stored.withColumn("_place", F.monotonically_increasing_id())
    part, place = F.shiftright("_place", 33).cast("int"), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = dict(placed.groupBy(part.alias("part")).count().collect())
    before = dict(zip(sorted(sizes), accumulate((sizes[p] for p in sorted(sizes)), initial=0)))
    offsets = F.array(*[F.lit(before.get(p, 0)).cast("long") for p in range(max(sizes, default=0) + 1)])
    return placed.withColumn("rank", F.get(offsets, part) + place + 1).drop("_place")


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a sample of a tenth that
    uses words as the benchmark's texts do."""
    found = resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
