"""The quality classifier: its class prior, and texts it has not seen."""

from __future__ import annotations

import random

import numpy as np

from tspanel.llm import quality


def test_prior_of_known_mixtures():
    rng = np.random.default_rng(5)
    for prior in (0.2, 0.5, 0.85):
        good, n_good = rng.normal(3, 1, (4000, 2)), int(8000 * prior)
        mixed = np.concatenate([rng.normal(3, 1, (n_good, 2)), rng.normal(-1, 1, (8000 - n_good, 2))])
        assert abs(quality.estimated_prior(good.sum(axis=1), mixed.sum(axis=1)) - prior) < 0.05


def test_learns_without_negative_labels(spark):
    # Texts made up for the test, the bad ones deliberately garbled.
    rng = random.Random(2)
    words = [("".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=60)) + "." if i % 4 else "BUY!!! $$$ " * rng.randint(5, 20) + str(rng.random()) for i in range(800)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (None, "no id"), (5, texts[5])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(800) if i % 4 and i % 3 == 0] + [(None, 1), (2, None)], "doc_id long, quality int")
    weights = quality.learn(docs, labels)
    rows = quality.scored(docs, weights).collect()
    assert len(rows) == 804 and all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= quality.THRESHOLD) == bool(r.doc_id % 4) for r in rows if r.doc_id is not None and r.doc_id < 800]
    assert np.mean(right) > 0.98
    assert quality.learn(docs, labels.limit(0)) is None
    assert quality.good_documents(docs.limit(0), labels).columns == docs.columns
