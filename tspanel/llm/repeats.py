"""Removing long byte strings that occur more than once in a corpus.

Comparing the suffix at every byte would shuffle each text hundreds of times
over.  Instead every window of ``LENGTH`` bytes is assigned to its anchor, the
piece of ``PIECE`` bytes in it with the smallest hash.  Equal windows have
equal anchors at equal places, so neighbouring windows with one anchor travel
as a single stretch.  Stretches that occur twice are repeats as a whole.
Where stretches share an anchor but differ, blocks of windows at equal places
from the anchor are compared in the same way by the bytes that all windows of a
block share, and single windows only in blocks that agree in those but differ.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.storage import checkpointed, read

LENGTH, PIECE, BLOCK = 200, 32, 16

_RANDOM = np.random.default_rng(11).integers(0, 2**64, (2, 256), dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.array([[_BASE], [_INVERSE]], dtype=np.uint64).repeat(size + 1, axis=1)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


class Hashes:
    """64-bit hashes of any substring of a text, from running sums."""

    def __init__(self, text: bytes, table: int = 0):
        up, self.down = _powers(1 << max(16, len(text).bit_length()))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_RANDOM[table][np.frombuffer(text, np.uint8)] * up[: len(text)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[start]
        return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor's place and hash, and hash of all
    bytes of every stretch of windows that share an anchor."""
    n = len(text) - LENGTH + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes, places = Hashes(text), np.arange(len(text) - PIECE + 1)
    pieces = hashes.of(places, places + PIECE)
    least, width, span = pieces >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64), 1, LENGTH - PIECE + 1
    while width < span:  # the leftmost smallest piece of ever longer runs
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.append(first, n))
    return first, count, anchors[first], pieces[anchors[first]].view(np.int64), (hashes.of(first, first + count + LENGTH - 1) + count.astype(np.uint64)).view(np.int64)


def _batch(columns: dict, keys: list, sizes: list[int]) -> pa.RecordBatch:
    own = {name: np.repeat(column.to_numpy(zero_copy_only=False), sizes) for name, column in zip(("a", "b"), keys, strict=True)}
    return pa.RecordBatch.from_pydict(own | {k: np.concatenate([np.empty(0, np.int64), *v]).astype(np.int64) for k, v in columns.items()})


def _all_stretches(batches):
    for batch in batches:
        found = [stretches(t.as_py()) for t in batch.column(2)]
        columns = {name: [f[i] for f in found] for i, name in enumerate(("first", "n", "at", "anchor", "bytes"))}
        yield _batch(columns, batch.columns[:2], [len(f[0]) for f in found])


def blocks(text: bytes, runs: list[dict]) -> tuple[np.ndarray, ...]:
    """First window, number of windows, hash of the shared bytes and hash of all
    bytes of every block in stretches.  A block's windows begin at most ``BLOCK`` - 1 bytes
    apart, on a grid that is fixed to the anchor, so equal windows lie in
    blocks with equal shared bytes."""
    first, n, at = (np.array([r[k] for r in runs], dtype=np.int64) for k in ("first", "n", "at"))
    low, high = (at - first - n + 1) // BLOCK, (at - first) // BLOCK
    size = high - low + 1
    run = np.repeat(np.arange(len(runs)), size)
    block = high[run] - np.arange(len(run)) + np.repeat(np.cumsum(size) - size, size)
    shared = at[run] - BLOCK * block  # where the last window of a whole block begins
    start, end = np.maximum(shared - BLOCK + 1, first[run]), np.minimum(shared + 1, (first + n)[run])
    hashes, size = Hashes(text), (end - start).astype(np.uint64)
    return start, end - start, hashes.of(shared, shared + LENGTH - BLOCK + 1).view(np.int64), (hashes.of(start, end + LENGTH - 1) + size).view(np.int64)


def windows(text: bytes, runs: list[dict]) -> tuple[np.ndarray, ...]:
    """Place and two hashes of every window in runs of windows."""
    places = np.concatenate([np.arange(r["first"], r["first"] + r["n"]) for r in runs])
    return places, *(Hashes(text, table).of(places, places + LENGTH).view(np.int64) for table in (0, 1))


def _once_a_text(find, names: tuple[str, ...]):
    """Arrow function applying ``find`` to texts and their runs; copies that
    follow each other are searched once."""

    def apply(batches):
        last = None
        for batch in batches:
            keys, found = list(zip(*(c.to_pylist() for c in batch.columns[:2]), strict=True)), []
            for key, text, runs in zip(keys, batch.column(2), batch.column(3), strict=True):
                found.append(find(text.as_py(), runs.as_py()) if key != last else tuple(np.empty(0, np.int64) for _ in names))
                last = key
            yield _batch({name: [f[i] for f in found] for i, name in enumerate(names)}, batch.columns[:2], [len(f[0]) for f in found])

    return apply


def _removed(text: bytes, runs: list[dict]) -> tuple[int, int, bytes]:
    """Bytes and runs of bytes removed, and the bytes kept."""
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    for r in runs:
        edges[r["first"]] += 1
        edges[r["first"] + r["n"] + LENGTH - 1] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), starts, np.frombuffer(text, np.uint8)[~gone].tobytes()


def without_repeats(docs: DataFrame, text: str = "text", out: str = "kept") -> DataFrame:
    """``docs`` with the struct column ``out``: ``n_removed``, ``n_spans`` and
    the remaining ``bytes`` of ``text`` after removing every byte covered by
    ``LENGTH`` bytes that also begin elsewhere in any document.

    Null counts as empty, and texts shorter than ``LENGTH`` stay whole.
    Equal texts are known by two checksums and judged once; a task's memory
    grows with its longest text only."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keys = {"_a": F.xxhash64(body), "_b": F.crc32(body) * 2**31 + F.length(body) % 2**31}
    texts = docs.select(keys["_a"].alias("a"), keys["_b"].alias("b"), body.alias("body")).where(F.length("body") >= LENGTH)
    found = checkpointed(texts.mapInArrow(_all_stretches, "a long, b long, first long, n long, at long, anchor long, bytes long"), free_shuffles=True)
    place = F.xxhash64("a", "b", "first")
    elsewhere = F.min(place) != F.max(place)

    def settled(found: DataFrame, key: str, twice: Column) -> tuple[DataFrame, DataFrame]:
        """Runs of windows that repeat as a whole, and one example of each run
        that shares ``key`` with different ones."""
        one = F.struct(*[c for c in found.columns if c not in (key, "bytes")])
        kinds = found.groupBy(key, "bytes").agg(twice.alias("twice"), F.min(one).alias("one"))
        several = kinds.groupBy(key).agg(F.count("*").alias("kinds")).where("kinds > 1")
        kinds = checkpointed(kinds.join(several, key, "left").where("twice or kinds > 1"), free_shuffles=True)
        whole = found.join(kinds.where("twice").select(key, "bytes"), [key, "bytes"], "left_semi")
        return whole.select("a", "b", "first", "n"), kinds.where("kinds > 1").select("one.*")

    def searched(runs: DataFrame, find, *names: str) -> DataFrame:
        runs = runs.groupBy("a", "b").agg(F.collect_list(F.struct(*[c for c in runs.columns if c not in "ab"])).alias("runs"))
        schema = "a long, b long, " + ", ".join(f"{name} long" for name in names)
        found = texts.join(runs, ["a", "b"]).select("a", "b", "body", "runs").mapInArrow(_once_a_text(find, names), schema)
        return checkpointed(found, free_shuffles=True)

    whole, unsure = settled(found, "anchor", F.count("*") > 1)
    alike, unsure = settled(searched(unsure, blocks, "first", "n", "shared", "bytes"), "shared", elsewhere)
    single = searched(unsure, windows, "first", "w1", "w2")
    twice = single.groupBy("w1", "w2").agg(elsewhere.alias("twice")).where("twice").select("w1", "w2")
    single = single.join(twice, ["w1", "w2"], "left_semi").select("a", "b", "first", F.lit(1).cast("long").alias("n"))

    runs = whole.unionByName(alike).unionByName(single).distinct().groupBy(F.col("a").alias("_a"), F.col("b").alias("_b"))
    runs = checkpointed(runs.agg(F.collect_list(F.struct("first", "n")).alias("_runs")), free_shuffles=True)

    kept_type = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("bytes", pa.binary())])

    @F.arrow_udf("struct<n_removed:long,n_spans:long,bytes:binary>")
    def cut(bodies: pa.Array, runs: pa.Array) -> pa.Array:
        rows = (_removed(t.as_py(), r.as_py() or []) for t, r in zip(bodies, runs, strict=True))
        return pa.array([dict(zip(("n_removed", "n_spans", "bytes"), row, strict=True)) for row in rows], kept_type)

    return docs.withColumns(keys).join(runs, ["_a", "_b"], "left").withColumn(out, cut(body, F.col("_runs"))).drop("_a", "_b", "_runs")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats text found elsewhere, and a digest
    of what is left."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    size = F.length(F.coalesce("text", F.lit("")).cast("binary")).cast("long")
    return without_repeats(docs).select("doc_id", size.alias("n_bytes"), "kept.n_removed", "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256"))
