"""Benchmark windows in documents against a search for every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tspanel.llm import decontaminate


def plain(doc: str | None, items: list, window: int) -> tuple[int, set[int], set[str]]:
    words, hit, found = decontaminate.words_of((doc or "").encode()), set(), set()
    for item, text in items:
        mine = decontaminate.words_of((text or "").encode())
        size = min(window, len(mine))
        for s in range(len(mine) - size + 1 if size else 0):
            for d in range(len(words) - size + 1):
                if words[d : d + size] == mine[s : s + size]:
                    hit |= set(range(d, d + size))
                    found |= {item} - {None}
    return len(words), hit, found


@pytest.mark.parametrize("block_bytes", [8_000_000, 400])
def test_hits_equal_a_search_for_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)

    def some(n: int) -> str:  # few words, so that they repeat often
        return " ".join(rng.choice(["a", "b", "c", "Ü", "d4"]) for _ in range(n))

    items = [(f"i{k}", some(rng.choice([1, 2, 3, 5, 9, 12, 30]) + 4 * (k % 3))) for k in range(15)]
    items += [("copy", items[3][1]), (None, some(7)), ("blank", " ?! "), ("null", None)]
    docs = [(k, some(rng.choice([0, 3, 12, 60]))) for k in range(25)] + [(90, None), (91, "x, " * 30 + items[5][1].lower() + "!"), (92, items[3][1] * 2)]
    found = decontaminate.benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), window=6)
    got = {r.doc_id: r.hits for r in found.collect()}
    assert len(got) == len(docs)
    for k, text in docs:
        n, hit, ids = plain(text, items, 6)
        assert (got[k].n_words, got[k]["items"]) == (n, sorted(ids))
        assert {i for s in got[k].spans for i in range(s.start, s.end)} == hit


def test_an_index_needs_few_bytes_a_word():
    """Made-up words that never repeat, the most expensive case."""
    words = [b"w%d" % i for i in range(100_000)]
    index = decontaminate._windows([("a", words)], 10, lambda keys, sizes: np.zeros(len(keys), np.int64))
    assert len(index.text) + sum(x.nbytes for x in index if isinstance(x, np.ndarray)) < 60 * len(words)


def test_no_benchmark_and_no_documents(spark):
    docs, items = (spark.createDataFrame([(1, "one two")], s) for s in ("doc_id long, text string", "item_id long, text string"))
    assert [(r.hits.n_words, r.hits.spans) for r in decontaminate.benchmark_hits(docs, items.limit(0)).collect()] == [(2, [])]
    assert decontaminate.benchmark_hits(docs.limit(0), items).collect() == []
