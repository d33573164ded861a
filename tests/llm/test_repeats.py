"""Repeated strings against a dictionary of all windows."""

from __future__ import annotations

import random
from collections import Counter

from tspanel.llm import repeats


def test_equals_all_windows_compared(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=5)) for _ in range(n))
    shared, line = words(60), words(33)
    texts = [None, "", "short", words(200), words(50) + shared + words(40), shared + words(9), words(20) + shared[7:260] + words(50), "ab " * 300, line, line, line[:199], words(80) + line[3:203], words(30) + "ab " * 90]
    texts += [words(5) + line + words(5) for _ in range(5)]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in bodies for i in range(len(b) - 199))
    got = {r.doc_id: r.kept for r in repeats.without_repeats(df).collect()}
    for i, b in enumerate(bodies):
        gone = {j for p in range(len(b) - 199) if seen[b[p : p + 200]] > 1 for j in range(p, p + 200)}
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].bytes)) == (len(gone), len([j for j in gone if j - 1 not in gone]), bytes(c for j, c in enumerate(b) if j not in gone)), i
