"""SimHash groups against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np

from tspanel.llm import simhash


def test_keys_find_every_pair_within_three_bits(spark):
    rng = random.Random(5)
    prints = {0, -1}
    for _ in range(120):
        base = rng.getrandbits(64)
        for bits in (1, 2, 3, 4):
            prints.add(np.uint64(base ^ sum(1 << b for b in rng.sample(range(64), bits))).astype(np.int64).item())
    near = {(a, b) for a in prints for b in prints if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {tuple(r) for r in simhash.near_fingerprints(df).collect()}
    assert near and found | {(b, a) for a, b in found} == near


def test_groups_of_copies_blanks_and_nulls(spark):
    long_text = "one two three four five six seven " * 40
    rows = [(1, long_text, "x"), (2, long_text.upper(), "x"), (3, None, "x"), (4, "", "x"), (5, " \n", "x"), (6, "a quite different text", "x"), (6, "a quite different text", "x"), (None, long_text, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(df).collect()))
    assert got == [(0, 1), (1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6), (6, 6)]
    kept = simhash.without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 6]
    assert simhash.near_duplicates(df.limit(0)).collect() == []


def test_fingerprint_matches_counted_bits(spark):
    text = "Ab cd  EF\tgh é ij"
    words = ["ab", "cd", "ef", "gh", "é", "ij"]
    shingles = spark.createDataFrame([(" ".join(words[i : i + 3]),) for i in range(4)], "s string")
    hashes = [r[0] & (1 << 64) - 1 for r in shingles.selectExpr("xxhash64(s)").collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) & (1 << 64) - 1 == want


def test_different_texts_with_one_id_are_all_kept(spark):
    words = ["red green blue", "one two three four", "ships sail far away today", "quiet rivers bend", "cold iron gates"]
    rows = [(6, words[0], 1), (6, words[1], 2), (None, words[2], 3), (None, words[3], 4), (7, words[4], 5), (7, words[4], 6), (None, words[4], 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, first_id int")
    kept = simhash.without_near_duplicates(df)
    assert kept.columns == df.columns and sorted(r.text for r in kept.collect()) == sorted(words)
