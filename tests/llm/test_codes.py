"""Vector codes and codebooks against plain comparisons with every entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tspanel.llm import codes


def nearest(entries, parts):
    squared = ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    return squared.argmin(axis=1), squared.min(axis=1)


def test_tree_finds_the_lowest_of_the_nearest_entries():
    rng = np.random.default_rng(3)
    for spread in (2, 5, 400):
        entries, parts = rng.integers(-spread, spread, (64, 4)), rng.integers(-spread, spread, (500, 4))
        entries[40:44] = entries[10:14]
        found = codes.Codebooks(entries[None]).nearest(parts)
        assert [x[:, 0].tolist() for x in found] == [x.tolist() for x in nearest(entries, parts)]


def test_tree_leaves_out_entries():
    rng = np.random.default_rng(4)
    entries = np.concatenate([rng.integers(-9, 9, (16, 4)) + 1000 * k for k in range(4)])
    compared = []
    search = codes.Tree.search
    try:
        codes.Tree.search = lambda self, parts, where, *rest: (compared.append(len(where) * len(self.rows)), search(self, parts, where, *rest))[1]
        codes.Codebooks(entries[None]).nearest(entries)
    finally:
        codes.Tree.search = search
    assert sum(compared) < 0.6 * len(entries) ** 2


def test_codes_and_codebooks_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[200:220] = vectors[0]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    rows += [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, 1)]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>, label int").repartition(5)
    table = df.withColumn("terms", codes.whole_terms(F.col("v"))).where("terms is not null")

    terms = np.floor(vectors.astype(float) * 256).astype(int).reshape(300, 4, 2)
    books = terms[:16].transpose(1, 0, 2).copy()
    for _ in range(2):
        for p in range(4):
            at, _ = nearest(books[p], terms[:, p])
            for e in set(at.tolist()):
                books[p, e] = terms[at == e, p].sum(axis=0) // (at == e).sum()
    found = codes.fit(table, parts=4, entries=16)
    assert (found.entries == books).all()
    assert found.digest() == hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()

    sides = [nearest(books[p], terms[:, p]) for p in range(4)]
    want = {i: ("".join(f"{at[i]:02x}" for at, _ in sides), sum(int(e[i]) for _, e in sides)) for i in range(300)}
    got = codes.with_label_errors(codes.encode(table, found)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == 300
    for r in got:
        assert r.label_error == sum(want[i][1] for i in range(300) if (i % 3 or None) == r.label)


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(7, [1, 2]), (7, [1, 2]), (None, [5, 5])], "vec_id long, terms array<long>")
    books = codes.fit(df, parts=2, entries=64)
    assert books.entries.tolist() == [[[1], [1], [5]], [[2], [2], [5]]]
    assert [r.code for r in codes.encode(df, books).collect()] == ["0000", "0000", "0202"]
    assert codes.fit(df.limit(0)) is None
    with pytest.raises(ValueError, match="equal parts"):
        codes.fit(df, parts=3)
