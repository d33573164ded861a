"""Byte-level BPE encoding and decoding by replaying merges over many words.

A task treats the distinct words of a slice of its documents as one corpus.
An inverted index maps every mergeable pair to the positions where it occurs,
and the merges are applied in rank order, each to all of its positions; only
the two neighbours of a merged pair get new index entries.  Encoded words are
remembered between slices, so a frequent word is encoded once per worker.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right
from collections import defaultdict
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.storage import read

#: Splits a text into the words that merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text whose words are merged together.
SLICE_CHARS = 1_200_000
#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Tokens that are decoded at once.
DECODED_TOKENS = 100_000

END, GONE = -1, -2


class Vocabulary:
    """Tokens by rank and the merges they imply: two neighbours merge if their
    concatenation is itself a token, the lowest rank first."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.all_bytes = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        self.lengths = np.fromiter(map(len, self.tokens), dtype=np.int64, count=len(self.tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.of_bytes = np.full((256, 256), -1, dtype=np.int64)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.of_bytes[token[0], token[1]] = rank
        # Rank that two neighbours merge into, by left << 32 | right.
        self.merges: dict[int, int] = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left << 32 | right] = rank
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Token ids of every word (none may be empty) as 32-bit integers."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        starts = np.concatenate(([0], np.cumsum(lengths + 1)))
        raw = np.frombuffer(b"\0".join(words) + b"\0", dtype=np.uint8)
        ids = self.byte_ids[raw]
        ids[starts[1:] - 1] = END
        ranks = np.full(len(raw), -1, dtype=np.int64)
        ranks[:-1] = self.of_bytes[raw[:-1], raw[1:]]
        ranks[starts[1:] - 1] = -1
        ranks[starts[1:] - 2] = -1
        where = np.flatnonzero(ranks >= 0)
        where = where[np.argsort(ranks[where], kind="stable")]
        found, first = np.unique(ranks[where], return_index=True)
        index: dict[int, list[int]] = defaultdict(list)
        places = where.tolist()
        for rank, begin, end in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(places)], strict=False):
            index[rank] = places[begin:end]

        symbol, end_of = ids.tolist(), starts[1:].tolist()
        after = list(range(1, len(symbol) + 1))
        before = list(range(-1, len(symbol) - 1))
        queue = list(index)
        heapify(queue)
        merge_of = self.merges.get
        while queue:
            rank = heappop(queue)
            places = index.pop(rank, None)
            if places is None:
                continue
            places.sort()
            wait_until, waiting = -1, []
            for i in places:
                if i < wait_until:
                    waiting.append(i)
                    continue
                j = after[i]
                if symbol[i] < 0 or symbol[j] < 0 or merge_of(symbol[i] << 32 | symbol[j]) != rank:
                    continue
                symbol[i], symbol[j] = rank, GONE
                k = after[j]
                after[i] = k
                before[k] = i
                lower = False
                h = before[i]
                if h >= 0 and symbol[h] >= 0 and (new := merge_of(symbol[h] << 32 | rank)) is not None:
                    if new not in index:
                        heappush(queue, new)
                    index[new].append(h)
                    lower = new < rank
                if symbol[k] >= 0 and (new := merge_of(rank << 32 | symbol[k])) is not None:
                    if new not in index:
                        heappush(queue, new)
                    index[new].append(i)
                    lower = lower or new < rank
                if lower:  # a better merge arose: the rest of this word waits for it
                    wait_until = end_of[bisect_right(end_of, i)]
            if waiting:
                index[rank] = waiting
                heappush(queue, rank)

        out = np.array(symbol, dtype=np.int32)
        kept = out != GONE
        counts = np.add.reduceat(kept, starts[:-1]) - 1
        out = out[kept & (out != END)]
        ends, raw = (4 * np.cumsum(counts)).tolist(), out.tobytes()
        return [raw[begin:end] for begin, end in zip([0, *ends], ends, strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as 32-bit integers, one after the other."""
        split = [self.split.findall(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(set().union(*split))
        if new:
            found = self.replay([word.encode() for word in new])
            self.known.update(zip(new, found, strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes that ``ids`` stand for."""
        parts = []
        for first in range(0, len(ids), DECODED_TOKENS):
            some = ids[first : first + DECODED_TOKENS]
            lengths = self.lengths[some]
            shift = np.repeat(self.starts[some] + lengths - np.cumsum(lengths), lengths)
            parts.append(self.all_bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(parts)


@lru_cache(maxsize=2)
def vocabulary(rank_lines: bytes) -> Vocabulary:
    return Vocabulary(rank_lines)


def _slices(texts: pa.Array):
    """Lists of texts of about ``SLICE_CHARS`` characters; null becomes empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _encoded(texts: pa.Array, words: Vocabulary) -> pa.Array:
    """Token ids of every text."""
    lengths, parts = [0], []
    for part in _slices(texts):
        found = words.encode(part)
        lengths += [len(ids) // 4 for ids in found]
        parts.append(pa.py_buffer(b"".join(found)))
    ids = pa.concat_arrays([pa.Array.from_buffers(pa.int32(), len(part) // 4, [None, part]) for part in parts] or [pa.array([], pa.int32())])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths, dtype=np.int32)), ids)


def _decoded(arrays: pa.Array, words: Vocabulary) -> pa.Array:
    """Bytes that every array of ids stands for."""
    return pa.array([words.decode(x.values.to_numpy()) if x.is_valid else b"" for x in arrays], pa.binary())


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of column ``text`` in the array column ``ids``.

    ``ranks_path`` names a rank file (base64 token and rank a line), read on
    the driver and sent to the tasks; its size doesn't depend on the data.
    Null and empty texts get an empty array; an existing column ``ids`` is
    replaced; no special tokens are recognised."""
    lines = df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _encoded(texts, vocabulary(lines.value))

    # Marked so that Spark doesn't encode again for every use of the ids.
    return df.withColumn(ids, encoded.asNondeterministic()(F.col(text)))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the array column ``ids`` stands for in the
    binary column ``decoded``; a null array gives empty bytes."""
    lines = df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.arrow_udf("binary")
    def bytes_of(arrays: pa.Array) -> pa.Array:
        return _decoded(arrays, vocabulary(lines.value))

    return df.withColumn(decoded, bytes_of(F.col(ids)))


def round_trip(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the token ids of column ``text`` and the bytes they decode
    to, as :func:`encode` and :func:`decode` give them one after the other, but
    in one pass through Python with one vocabulary in memory."""
    lines = df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        words = vocabulary(lines.value)
        found = _encoded(texts, words)
        return pa.StructArray.from_arrays([found, _decoded(found, words)], names=["ids", "decoded"])

    found = df.withColumn("_both", both.asNondeterministic()(F.col(text)))
    return found.withColumns({ids: F.col("_both.ids"), decoded: F.col("_both.decoded")}).drop("_both")


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every
    document: equal digests show that two tokenisations agree without
    comparing texts."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(documents, ranks_path or default_ranks()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
