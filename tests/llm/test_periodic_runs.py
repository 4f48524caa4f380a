"""Periodic runs against a search through all periods and positions."""

from __future__ import annotations

import random

import pytest

from verdant.llm.periodic_runs import find_runs


def smallest_period(words: list[str]) -> int:
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:-q] or q == len(words))


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    out, n = [], len(words)
    for q in range(1, n):
        start = 0
        while start < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q) and smallest_period(words[start:end]) == q:
                out.append((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def random_texts() -> list[str]:
    r, texts = random.Random(3), []
    for i in range(300):
        words = r.choices("abc" if i % 2 else "ab", k=r.randrange(40))
        for _ in range(r.randrange(3)):
            unit = r.choices("abcd", k=r.randrange(1, 9))
            words[len(words) // 2 : len(words) // 2] = (unit * r.randrange(2, 9))[: r.randrange(60)]
        texts.append(" \n".join(words))
    return texts


def test_runs_are_those_of_an_exhaustive_search(spark):
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "Ä ä " * 4, "x" * 9000, "spam " * 20_000, *random_texts()]
    rows = [(i, x, "own", "own") for i, x in enumerate(texts)]
    found = find_runs(spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, RUNS string, other string").repartition(3))
    assert found.columns == ["doc_id", "text", "other", "n_words", "runs", "collapsed"]
    got = found.collect()
    assert len(got) == len(texts) + 1
    for r in got:
        words = (texts[r.doc_id] or "").split()
        runs = all_runs(words) if len(words) < 1000 else [(0, 20_000, 1)]
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r.n_words == len(words)


def test_an_empty_table_has_no_rows_and_few_repeats_are_refused(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_runs(none).count() == 0
    with pytest.raises(ValueError):
        find_runs(none, repeats=2)
