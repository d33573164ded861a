"""Shingle sketches and similarity groups against all pairs of full sets."""

from __future__ import annotations

import random

import numpy as np

from tspanel.llm import minhash


def shingles(text):
    words = (text or "").lower().split()
    return {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(rows):
    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                parent[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((d, len(sets[i]), least[top(i)], d == least[top(i)]) for i, (d, _) in enumerate(rows))


def test_every_coordinate_fills_and_agrees_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 500, 5000):
        values = minhash.sketch(rng.integers(0, 2**63, size).astype(np.uint64))
        assert values.max() < np.iinfo(np.uint64).max
    agreed = []
    for _ in range(60):
        base = rng.integers(0, 2**63, 130).astype(np.uint64)
        agreed.append((minhash.sketch(base[:100]) == minhash.sketch(base[30:])).mean())
    assert abs(np.mean(agreed) - 70 / 130) < 0.02 and np.std(agreed) < 0.06


def test_groups_equal_all_pairs(spark):
    """Chains of edits, a group of many near copies and unrelated texts."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(3000)}"
    rows = []
    for _ in range(12):  # each text differs a little more from the first
        text = [word() for _ in range(80)]
        for _ in range(6):
            rows.append(" ".join(text))
            text[rng.randrange(80)] = word()
    base = [word() for _ in range(60)]
    for _ in range(150):  # many copies of one text, each with edits of its own
        text = list(base)
        for _ in range(rng.randrange(5)):
            text[rng.randrange(60)] = word()
        rows.append(" ".join(text))
    rows += [" ".join(word() for _ in range(rng.randrange(1, 9))) for _ in range(40)] + ["a", "A", "a b", "A  b\n", "a b c", "a b c a b c a b c"]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 5))
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted(map(tuple, got)) == plain_groups(rows)
    assert len({r.component_id for r in got}) < len(rows) - 100


def test_odd_rows(spark):
    long_text = "one two three four five six seven " * 4000
    rows = [(1, None), (2, ""), (3, " \n"), (4, long_text), (4, long_text), (4, "another text with the same id"), (None, long_text.upper()), (None, "no id here at all"), (9, "No id here  at all")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int")
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in minhash.near_duplicates(df).collect()))
    assert got == [(0, 3, 9, False), (0, 7, 4, False), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 4, 4, True), (4, 7, 4, True), (4, 7, 4, True), (9, 3, 9, True)]
    assert minhash.near_duplicates(df.limit(0)).collect() == []
