"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Sets are compared through fast similarity sketches.  Rounds of hashing place
every shingle in one bin a round, and a bin keeps its smallest value, earlier
rounds first.  Once there were as many rounds as bins, each further round fills
one bin of its own, so no coordinate of a sketch ever stays empty.  Two sketches
agree in a coordinate about as often as their sets overlap, and the coordinates
are as well concentrated as independent ones.  Sets that agree in a whole band
of coordinates are candidates, and candidates are confirmed on the full sets.

The texts of a group of thousands of near copies are not compared pair by pair.
First every set is compared with one leader, the set of its bands with the
smallest share of shingles that no other set has.  Sets that are still in
different groups are then compared among themselves, but only if they could be
similar: how much of their leader both have, and how many other shingles they
could share at all, bounds what two sets have in common.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tspanel.llm.components import components
from tspanel.llm.storage import checkpointed, read

#: Bands of a sketch and coordinates of a band.  Of the pairs at similarity
#: 0.85, fewer than one in a million agree in no band.
BANDS, ROWS = 32, 6
#: Words of a shingle.
SHINGLE = 3
#: Least similarity of linked documents, in percent.
PERCENT = 85
#: Most sets whose places are sent to every task to fetch their texts (about 32 MB).
SENT_PLACES = 400_000

MIX_A, MIX_B, STEP = (np.uint64(x) for x in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15))


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scattered so that every bit depends on all others."""
    x = (x ^ x >> np.uint64(33)) * MIX_A
    x = (x ^ x >> np.uint64(33)) * MIX_B
    return x ^ x >> np.uint64(33)


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: ASCII letters lower-cased, split at ASCII white space."""
    return (text or b"").lower().split()


def shingle_hashes(words: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash of every distinct shingle, sorted; a text of fewer words is one shingle."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    of_word = {word: xxhash.xxh3_64_intdigest(word) for word in set(words)}
    hashes = np.fromiter(map(of_word.__getitem__, words), dtype=np.uint64, count=len(words))
    n = max(1, len(words) - shingle + 1)
    total = np.full(n, min(len(words), shingle), dtype=np.uint64)
    for k in range(min(len(words), shingle)):
        total = _mixed(total + STEP) + hashes[k : k + n]
    return np.unique(_mixed(total))


def sketch(hashes: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """Fast similarity sketch of a set of at least one hash."""
    empty = np.iinfo(np.uint64).max
    out = np.full(bins, empty, dtype=np.uint64)
    # As many rounds at once as will probably fill all bins.
    at_once = math.ceil(bins * (math.log(bins) + 2) / len(hashes))
    for first in range(0, 2 * bins, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * bins), dtype=np.uint64)[:, None]
        drawn = _mixed(hashes[None, :] + (rounds + np.uint64(1)) * STEP)
        place = np.where(rounds < bins, (drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32), rounds % np.uint64(bins))
        value = rounds << np.uint64(32) | drawn & np.uint64(0xFFFFFFFF)
        np.minimum.at(out, place.ravel().astype(np.int64), value.ravel())
        if out.max() < empty:
            break
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One signed 64-bit key for each band of a sketch."""
    rows = values.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = _mixed(keys + STEP) + rows[:, k]
    return _mixed(keys).view(np.int64)


def similar(a: bytes, b: bytes, shingle: int = SHINGLE, percent: int = PERCENT) -> bool:
    """Whether the shingle sets of two texts overlap by at least ``percent``."""
    sets = []
    for words in (words_of(a), words_of(b)):
        sets.append(set(zip(*(words[k:] for k in range(shingle)), strict=False)) or {tuple(words)})
    shared = len(sets[0] & sets[1])
    return 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared)


def _sketched(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``doc_id``, ``text_key`` (digest of the text), ``node`` (digest of its
    words, null without any), ``n_shingles`` and ``bands`` of every row."""

    @F.arrow_udf("struct<node: binary, n_shingles: long, bands: array<long>>")
    def sketches(texts: pa.Array) -> pa.Array:
        nodes, sizes, keys = [], [], []
        for value in texts:
            words = words_of(value.as_py())
            hashes = shingle_hashes(words, shingle)
            nodes.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
            sizes.append(len(hashes))
            keys.append(band_keys(sketch(hashes)) if words else None)
        columns = [pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, names=["node", "n_shingles", "bands"])

    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return own.select("doc_id", F.xxhash64("text").alias("text_key"), sketches.asNondeterministic()("text").alias("_s")).select("doc_id", "text_key", "_s.*")


def _novelty(texts: DataFrame, shingle: int) -> DataFrame:
    """``node`` and ``novel``, how many of its shingles no other row of
    ``texts`` has; nodes without such shingles are left out."""

    @F.arrow_udf("array<long>")
    def hashes(column: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(words_of(t.as_py()), shingle).view(np.int64) for t in column], pa.list_(pa.int64()))

    places = texts.select("node", F.explode(hashes("text")).alias("h"))
    once = places.groupBy("h").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    return once.groupBy("node").agg(F.count("*").alias("novel"))


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of nodes with their texts ``of_a`` and ``of_b``."""
    left, right = (texts.select(F.col("node").alias(x), F.col("text").alias(f"of_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b")


def _led(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Each node ``a`` compared with its leader ``b``: ``close`` (similar
    enough), ``bits`` (which of the leader's shingles it has) and ``beyond``
    (how many others it has)."""

    @F.arrow_udf("struct<close: boolean, bits: array<long>, beyond: long>")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        close, bits, beyond = [], [], []
        for a, b in zip(left, right, strict=True):
            a, b = a.as_py(), b.as_py()
            own, lead = shingle_hashes(words_of(a), shingle), shingle_hashes(words_of(b), shingle)
            has = np.isin(lead, own, assume_unique=True)
            close.append(similar(a, b, shingle, percent))
            bits.append(np.packbits(np.pad(has, (0, -len(has) % 64))).view(np.int64))
            beyond.append(len(own) - int(has.sum()))
        columns = [pa.array(close, pa.bool_()), pa.array(bits, pa.list_(pa.int64())), pa.array(beyond, pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["close", "bits", "beyond"])

    found = _with_texts(pairs, texts).select("a", "b", compared.asNondeterministic()("of_a", "of_b").alias("_c"))
    return found.select("a", "b", "_c.*")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(a.as_py(), b.as_py(), shingle, percent) for a, b in zip(left, right, strict=True)], pa.bool_())

    return _with_texts(pairs, texts).where(close("of_a", "of_b")).select("a", "b")


def _enough(shared: Column, percent: int) -> Column:
    """Whether sets ``x`` and ``y`` are similar if they share so many shingles."""
    return 100 * shared >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles") - shared)


def _may_match(percent: int) -> Column:
    """Whether sets ``x`` and ``y`` could be similar.

    They share no more than either shares with anybody; with one leader, no
    more than the leader's shingles that both have and the rest of either."""
    anybody = F.least(F.expr("x.n_shingles - x.novel"), F.expr("y.n_shingles - y.novel"))
    rest = F.least(F.expr("x.beyond - x.novel"), F.expr("y.beyond - y.novel"))
    common = F.aggregate(F.zip_with("x.bits", "y.bits", lambda a, b: F.bit_count(a.bitwiseAND(b))), F.lit(0), lambda total, n: total + n)
    return _enough(anybody, percent) & F.when(F.col("x.lead") == F.col("y.lead"), _enough(common + F.greatest(rest, F.lit(0)), percent)).otherwise(True)


def _rooted(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the smallest node linked to each, itself included, as ``root``."""
    return members.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))


def similar_sets(sets: DataFrame, texts_of, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Links ``(a, b)`` that join all nodes of ``sets`` which are connected by
    similar pairs; not every similar pair is among them.

    ``sets`` has ``node``, ``n_shingles`` and ``bands``, one row a node;
    ``texts_of`` gives ``node`` and ``text`` for a table of nodes."""
    filed = sets.select("node", "n_shingles", F.explode("bands").alias("key"))
    met = filed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most").select("key")
    members = checkpointed(filed.join(met, "key"))
    texts = checkpointed(texts_of(members.select("node").distinct()))
    members = members.join(_novelty(texts, shingle), "node", "left").withColumn("novel", F.coalesce("novel", F.lit(0)))
    members = checkpointed(members.where(100 * (F.col("n_shingles") - F.col("novel")) >= percent * F.col("n_shingles")))

    share = (F.col("novel") / F.col("n_shingles")).alias("share")
    leaders = members.groupBy("key").agg(F.min(F.struct(share, "node")).alias("lead"))
    pairs = members.join(leaders, "key").groupBy(F.col("node").alias("a")).agg(F.min("lead")["node"].alias("b"))
    led = checkpointed(_led(pairs, texts, shingle, percent))
    links = led.where("close and a != b").select("a", "b")

    placed = checkpointed(_rooted(members, links))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min(F.struct(share, "node", "root"))["root"].alias("main")).where("low != high")
    views = led.select(F.col("a").alias("node"), F.col("b").alias("lead"), "bits", "beyond")
    mixed = checkpointed(placed.join(mixed.select("key", "main"), "key").join(views, "node"))
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & ((F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
    rest = mixed.where("root != main").alias("x").join(mixed.alias("y"), apart & _may_match(percent))
    more = _confirmed(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), texts, shingle, percent)
    return links.union(more)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set of ``shingle`` words), ``component_id`` (smallest id among the documents
    reachable over pairs that overlap by ``percent`` or more) and ``kept``, true
    where the two ids are equal.

    Texts without words, null ones included, have an empty set and stay alone.
    Texts of the same words are one set and are compared once.  Rows without an
    id are grouped too but name a group only if none of its ids is known.  Very
    long texts are read whole.  Other columns are ignored, whatever their names."""
    sketched = checkpointed(_sketched(docs, doc_id, text, shingle))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    sets = checkpointed(sketched.where("node is not null").groupBy("node").agg(first, F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = checkpointed(sets.join(nodes, "node").select("node", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key")))
        if wanted.count() <= SENT_PLACES:
            wanted = F.broadcast(wanted)  # else all texts would be shuffled to pick a few
        same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key"))
        own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).withColumn("text_key", F.xxhash64("text"))
        return own.join(wanted, same).groupBy("node").agg(F.first("text").alias("text"))

    links = similar_sets(sets, texts_of, shingle, percent)
    rooted = _rooted(sets.select("node", "first"), links)
    names = rooted.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    groups = rooted.join(names, "root").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    return sketched.join(groups, "node", "left").select("doc_id", "n_shingles", own).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
