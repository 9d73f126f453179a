"""Periodic runs against a plain search of every period, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gagetrail.llm import periodic_runs as runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def made_up(rng):
    size = rng.choice([0, 1, 5, 6, 7, 20, 60, 150])
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 5, 50]))}é" for _ in range(size)]
    if size > 8 and rng.random() < 0.6:
        start = rng.randrange(size)
        period = 1 + (size - start) // rng.randint(3, 10)
        words = [words[start + (i - start) % period] if i >= start else w for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("short", [1, 3, 64])
def test_periods_tried_on_all_symbols_or_on_one(monkeypatch, short):
    monkeypatch.setattr(runs, "SHORT", short)
    rng = random.Random(short)
    for _ in range(300):
        texts = [made_up(rng) for _ in range(rng.randint(1, 5))]
        ids = {w: i for i, w in enumerate({w for t in texts for w in t})}
        found = runs.runs_of(np.array([ids[w] for t in texts for w in t], np.int64), np.append(0, np.cumsum([len(t) for t in texts])))
        assert [sorted(found.get(i, [])) for i in range(len(texts))] == [plain_runs(t) for t in texts]


def test_runs_and_what_is_left(spark):
    rng = random.Random(7)
    texts = [made_up(rng) for _ in range(800)] + [["x"] * 5000, ["a", "b", "c"] * 2000 + ["d"]]
    rows = [(i, " \n".join(t), 0) for i, t in enumerate(texts)] + [(-1, None, 0), (-1, " \t ", 0), (None, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        words = texts[r["doc_id"]] if r["doc_id"] not in (None, -1) else []
        expected = plain_runs(words)
        assert sorted(tuple(x) for x in r["runs"]) == expected
        assert [tuple(x) for x in r["runs"]] == sorted((tuple(x) for x in r["runs"]), key=lambda x: (x[0], x[2]))
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert (r["text"], r["n_words"]) == (" ".join(w for i, w in enumerate(words) if i not in gone), len(words))
    assert runs.periodic_runs(docs.limit(0)).count() == 0
