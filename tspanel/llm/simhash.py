"""Near-duplicate documents by SimHash, matched through Golay-code keys.

A 64-bit fingerprint is cut into four 16-bit segments.  If two fingerprints
differ in at most three bits, some segment is equal in both while the segment
after it (cyclically) differs in at most one bit: otherwise every equal
segment would be followed by two errors, and three errors can't pay for that
and for the remaining unequal segments.  The second segment is decoded with
the perfect (23, 12) Golay code: one side asks for the codeword nearest to its
segment, the other is filed under the codewords nearest to its segment and to
each of its one-bit neighbours.  A join on both parts finds every pair, and
the bit distance is checked in the join itself.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.components import components
from tspanel.llm.storage import checkpointed, read

#: Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b101011100011
#: The largest bit distance that the keys cover.
MAX_BITS = 3
#: Shingles whose bits are counted at once.
BLOCK = 65_536


def _remainder(words: np.ndarray) -> np.ndarray:
    """Words of 23 bits modulo the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


def _codewords() -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to every 16-bit segment."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    error_of = np.zeros(2048, dtype=np.int64)
    error_of[_remainder(errors)] = errors
    segments = np.arange(65_536, dtype=np.int64)
    return (segments ^ error_of[_remainder(segments)]) >> 11


NEAREST = _codewords()
NEIGHBOURS = np.array([0, *(1 << b for b in range(16))], dtype=np.int64)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text as a signed 64-bit integer.
    ASCII letters are lower-cased and ASCII white space separates words; a
    text of fewer words is one shingle, one without words gives zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, BLOCK):
        some = words[start : min(start + BLOCK, n) + shingle - 1]
        joined = map(b" ".join, zip(*(some[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in joined], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text: str = "text", out: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """``df`` with the SimHash of column ``text`` in the long column ``out``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return df.withColumn(out, simhash(F.col(text).cast("binary")))


def _keys(segment_keys):
    """Arrow function giving each fingerprint's keys, four segments in turn."""

    @F.arrow_udf("array<long>")
    def keys(prints: pa.Array) -> pa.Array:
        bits = prints.to_numpy(zero_copy_only=False).astype(np.int64)
        parts = [bits >> 16 * i & 0xFFFF for i in range(4)]
        found = [(i << 28 | parts[i] << 12)[:, None] | segment_keys(parts[(i + 1) % 4]) for i in range(4)]
        rows = np.concatenate(found, axis=1)
        ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))

    return keys


def near_fingerprints(prints: DataFrame, column: str = "fingerprint", max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most
    ``max_bits`` bits (3 or fewer); a pair may appear in either order and more
    than once.  ``prints`` holds each fingerprint once."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    asked = _keys(lambda part: NEAREST[part][:, None])
    filed = _keys(lambda part: NEAREST[part[:, None] ^ NEIGHBOURS])
    left = prints.select(F.col(column).alias("a"), F.explode(asked(column)).alias("key"))
    right = prints.select(F.col(column).alias("b"), filed(column).alias("keys")).select("b", F.explode(F.array_distinct("keys")).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, (left.key == right.key) & (F.col("a") != F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id among the documents reachable over links
    of at most ``max_bits`` bits.

    Null, empty and blank texts have fingerprint zero and link like any other.
    Rows without an id are grouped too, but never name a group unless all of
    its ids are null.  Copies share a fingerprint, so only distinct
    fingerprints are compared and linked."""
    return _grouped(docs, doc_id, text, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """:func:`near_duplicates` with ``text_key``, a hash of the text, and
    ``root``, a fingerprint that stands for the group."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("text_key", F.xxhash64("text"))
    prints = checkpointed(fingerprints(own, shingle=shingle).select("doc_id", "text_key", "fingerprint"))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_fingerprints(nodes, max_bits=max_bits)).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(named, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the
    smallest ``doc_id`` (null counts as the largest).  Repeated ids don't
    matter: a row is known by its id and its text."""
    groups = _grouped(docs, "doc_id", "text", shingle, max_bits)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("f"))
    same = F.col("doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("text") == F.col("f.text_key"))
    kept = docs.join(first.select("f"), same, "left_semi").withColumn("_text_key", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
