"""Finding benchmark passages in documents by a prefix-filtered set join.

Every window of consecutive benchmark words is a set of word shingles that a
document must contain whole.  A set contained whole must share its rarest
shingle, so a necessary prefix of one shingle per window is enough to find
every candidate.  The place of that shingle then fixes where the window would
start and end in the document: windows that would stick out are dropped and
the rest are compared word by word.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tspanel.llm.storage import checkpointed, read

#: Words in a shingle of a window (all words of a shorter window).
SHINGLE = 3
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 8_000_000

#: An odd number that mixes the hashes of neighbouring words.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Lower-cases A-Z and blanks every ASCII character that is not a letter or digit.
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

FOUND_TYPE = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"
FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_AS_WORDS).split()


class Windows(NamedTuple):
    """The different windows of a benchmark block, in arrays of a few bytes an
    entry.  ``text`` holds the words of all items, a space after each."""

    text: bytes
    begins: np.ndarray  # where each window begins in text
    ends: np.ndarray
    n_words: np.ndarray
    offsets: np.ndarray  # of the rarest shingle in its window
    keys: np.ndarray  # hashes of the rarest shingles, ascending
    sizes: list[int]  # words in a shingle
    owners: np.ndarray  # numbers of the items that hold a window, one window after the other
    owned: np.ndarray  # where each window's owners begin
    items: list[str | None]


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    total = np.full(max(len(hashes) - size + 1, 0), size, np.uint64)
    for i in range(size if len(total) else 0):
        total = total * _FACTOR + hashes[i : i + len(total)]
    return total


def _places(keys: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are in the ascending ``keys``, and where they begin there."""
    at = np.searchsorted(keys, found)
    hit = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == found)
    return hit, at[hit]


def _frequency(docs: DataFrame, text: str, keys: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Occurrences in all documents of the shingles with the ascending hashes ``keys``."""
    wanted = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches):
        often = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for t in batch.column(0):
                hashes = hashes_of(words_of(t.as_py()))
                for size in sizes:
                    np.add.at(often, _places(wanted.value, _runs(hashes, size))[1], 1)
        seen = np.flatnonzero(often)
        yield pa.RecordBatch.from_pydict({"shingle": seen, "n": often[seen]})

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(len(keys), np.int64)
    often[counted["shingle"].to_numpy(np.int64)] = counted["n"]
    return often


def _windows(items: list[tuple[str | None, list[bytes]]], window: int, often) -> Windows:
    """The windows of ``items``, which all have words.  ``often`` gives the
    occurrences of shingles by their ascending hashes and sizes."""
    hashes = [hashes_of(words) for _, words in items]
    shingles = [_runs(h, min(SHINGLE, window, len(h))) for h in hashes]
    keys = np.unique(np.concatenate(shingles))
    sizes = sorted({min(SHINGLE, window, len(h)) for h in hashes})
    counts = often(keys, sizes)
    rarity = np.empty(len(keys), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(keys))

    columns, first = [], 0
    for i, (h, s) in enumerate(zip(hashes, shingles, strict=True)):
        size = min(window, len(h))
        per_window = size - min(SHINGLE, size) + 1
        offsets = np.lib.stride_tricks.sliding_window_view(rarity[np.searchsorted(keys, s)], per_window).argmin(axis=1)
        starts = np.arange(len(offsets))
        columns.append((_runs(h, size), first + starts, np.full(len(starts), size), offsets, s[starts + offsets], np.full(len(starts), i)))
        first += len(h)
    whole, starts, n_words, offsets, rarest, owner = (np.concatenate(c) for c in zip(*columns, strict=True))

    # Windows of equal words are kept once, with all the items that hold them, by rarest shingle.
    order = np.lexsort((owner, whole, rarest))
    new = np.flatnonzero(np.diff(whole[order], prepend=~whole[order[:1]]))
    kept = order[new]
    at = np.cumsum([0, *(len(w) + 1 for _, words in items for w in words)])
    text = b"".join(w + b" " for _, words in items for w in words)
    begins, ends = at[starts[kept]], at[starts[kept] + n_words[kept]]
    return Windows(text, begins, ends, n_words[kept].astype(np.int32), offsets[kept].astype(np.int32), rarest[kept], sizes, owner[order].astype(np.int32), np.append(new, len(order)), [i for i, _ in items])


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _search(words: list[bytes], index: Windows) -> tuple[list, set]:
    """Spans of ``words`` that are windows, and the ids of their items."""
    spans, windows, hashes = [], set(), hashes_of(words)
    for size in index.sizes:
        for place, w in zip(*(x.tolist() for x in _places(index.keys, _runs(hashes, size))), strict=True):
            key = index.keys[w]
            while w < len(index.keys) and index.keys[w] == key:
                start = place - int(index.offsets[w])
                end = start + int(index.n_words[w])
                if start >= 0 and end <= len(words) and b" ".join(words[start:end]) == index.text[index.begins[w] : index.ends[w] - 1]:
                    spans.append((start, end))
                    windows.add(w)
                w += 1
    return spans, {index.items[i] for w in windows for i in index.owners[index.owned[w] : index.owned[w + 1]]}


def _searcher(index):
    """Arrow function adding the hits of one benchmark block to those before."""

    @F.arrow_udf(FOUND_TYPE)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for t, earlier in zip(texts, before, strict=True):
            words, earlier = words_of(t.as_py()), earlier.as_py() or {"spans": [], "items": []}
            spans, ids = _search(words, index.value) if index else ([], set())
            spans += [(s["start"], s["end"]) for s in earlier["spans"]]
            rows.append({"n_words": len(words), "spans": _merged(spans), "items": sorted((ids - {None}) | set(earlier["items"]))})
        return pa.array(rows, FOUND)

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, out: str = "hits") -> DataFrame:
    """``docs`` with the struct column ``out``: ``n_words``, ``spans`` (disjoint
    runs ``start``, ``end`` of words covered by benchmark windows) and ``items``
    (sorted ids, as strings, of the items whose windows occur).

    Null and blank texts have no words and no hits; blank items are ignored;
    an item without an id marks words but isn't listed.  The benchmark is
    searched in blocks of about ``BLOCK_BYTES``, one pass over the documents
    each, so its size is not bounded by a task's memory."""
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("words")).where("words is not null")
    n_blocks = 1 + (items.agg(F.sum(F.length("words"))).first()[0] or 0) // BLOCK_BYTES
    block_of = F.pmod(F.xxhash64("item", "words"), F.lit(n_blocks))
    found = docs.withColumn(out, F.lit(None).cast(FOUND_TYPE))
    for k in range(n_blocks):
        block = [(r.item, words_of(bytes(r.words))) for r in items.where(block_of == k).toLocalIterator()]
        block = [(item, words) for item, words in block if words]
        index = context.broadcast(_windows(block, window, partial(_frequency, docs, text))) if block else None
        found = found.withColumn(out, _searcher(index)(F.col(text).cast("binary"), F.col(out)))
        if k + 1 < n_blocks:
            found = checkpointed(found)
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    return benchmark_hits(docs, benchmark, window=window, out="_hits").where("size(_hits.spans) = 0").drop("_hits")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten benchmark words in a row, and
    a digest of the items they come from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "hits.n_words",
        F.expr("aggregate(hits.spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )
