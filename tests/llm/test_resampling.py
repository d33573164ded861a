"""Feature checksums, weights and the drawn sample against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tspanel.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, shortest, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def test_checksums_of_runs_equal_those_of_their_text():
    for text in ("One two-THREE  été, ÉTÉ 42", "one", " ", "", "x" * 70_000 + " y" * 300, None):
        words, want = features(text, 1, 4)
        n, got = resampling.checksums(None if text is None else text.encode(), 1, 4)
        assert n == len(words) and got.tolist() == [zlib.crc32(f.encode()) for f in want]


def test_sample_equals_plain_draw(spark):
    rng = random.Random(2)
    common, special = [f"w{i}" for i in range(40)], [f"s{i}" for i in range(10)]
    docs = [(i, " ".join(rng.choices(common + special * (i % 4), k=rng.choice([3, 30, 60])))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, docs[1][1]), (None, docs[2][1]), (203, "a b")]
    target = [(1, " ".join(rng.choices(special, k=80))), (2, None)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3)
    got = resampling.resample(df, spark.createDataFrame(target, "item_id long, text string"), words=(1, 2), buckets=50, percent=25, min_words=20).collect()

    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % 50 for t in texts for f in features(t, 1, 2)[1])

    s, t = counts(x for _, x in docs), counts(x for _, x in target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 50) / ((s[b] + 1) * (sum(t.values()) + 50)))) for b in range(50)]
    want = []
    for i, text in docs:
        words, found = features(text, 1, 2)
        weight = sum(gain[zlib.crc32(f.encode()) % 50] for f in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fits = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for k, r in enumerate(fits[: 25 * len(fits) // 100], 1):
        r[5] = k
    order = lambda r: (r[0] is None, r[0])
    assert sorted(map(list, got), key=order) == sorted(want, key=order)
    drawn = [r for r in got if r.rank]
    assert len(drawn) > 5 and sum(r.doc_id % 4 > 1 for r in drawn if r.doc_id is not None) > len(drawn) / 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []


def test_ranks_over_many_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x")).repartition(7)
    got = resampling.ranks(df, F.desc("x")).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 5001)) and all(r["rank"] == 5000 - r.x for r in got)
