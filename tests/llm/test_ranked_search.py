"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from verdant.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def score_all(docs, queries, k):
    counts = [(i, Counter(terms(x))) for i, x in docs]
    sizes = [c.total() for _, c in counts]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        found = []
        for (i, c), n in zip(counts, sizes):
            score = 0
            for t in set(terms(text)) & set(c):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * n * n_docs // n_terms)))
            if score > 0:
                found.append((-score, i is None, i))
        out += [(item, r, i, -s) for r, (s, _, i) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables():
    r = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ["Ka", "ño", "x1", "漢", "B", "é"] for b in "abcdefghij"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [r.choice([" ", "-", "\n\t", "_!"]).join(r.choices(vocabulary, weights, k=int(r.lognormvariate(3, 1.2)))) for _ in range(1500)]
    texts += [None, "", " ,;", "lone", "x1a " * 30_000] + [texts[7]] * 400  # many copies tie
    docs = [(i * 7 % 4001, x) for i, x in enumerate(texts)] + [(None, texts[7]), (14, texts[2])]
    queries = [(i, " ".join(r.choices(vocabulary, k=r.randrange(1, 30)))) for i in range(25)]
    return docs, [*queries, (90, texts[7]), (91, None), (92, "?!"), (93, "unknown"), (94, vocabulary[0]), (None, "lone KAA")]


@pytest.mark.parametrize("block", [1 << 23, 1000])
def test_rankings_match_a_full_scoring(spark, tables, monkeypatch, block):
    docs, queries = tables
    source = spark.createDataFrame([(*x, "own") for x in docs], "doc_id long, text string, SCORE string").repartition(3)
    asked = spark.createDataFrame([(*x, 1) for x in queries], "item_id long, text string, rank int")
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    got = ranked_search.search(source, asked, k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == score_all(docs, queries, 20)


@pytest.mark.parametrize("postings,first", [(1, 1), (5_000, 4), (10**9, 128)])
def test_batches_and_reads_of_any_size_give_the_same_ranking(monkeypatch, postings, first):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first)
    r = np.random.default_rng(1)
    corpus = ranked_search.Corpus(3000, 90_000, r.integers(0, 9, 40))
    tf = r.integers(0, 4, (3000, 40)) * (r.random((3000, 40)) < 0.3)
    n_terms = tf.sum(1) + r.integers(0, 3, 3000)
    queries = [r.choice(40, size, replace=False) for size in (1, 5, 40)]

    def batch(rows):
        held = [np.flatnonzero(tf[i]) for i in rows]
        lists = [pa.array(x, pa.list_(pa.int32())) for x in (held, [tf[i][h] for i, h in zip(rows, held)])]
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(n_terms[rows]), *lists], names=["doc_id", "n_terms", "terms", "tf"])

    found = list(ranked_search.best_of_task((batch(np.arange(i, i + 500)) for i in range(0, 3000, 500)), corpus, queries, 10))
    impact = np.where(tf > 0, corpus.impacts(tf, n_terms[:, None]), 0)
    for (_, scores, ids), own in zip(found, queries, strict=True):
        full = impact[:, own] @ corpus.weights[own]
        best = [i for i in np.lexsort((np.arange(3000), -full))[:10] if full[i] > 0]
        assert (ids.tolist(), scores.tolist()) == (best, full[best].tolist())


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), asked).count() == 0 == ranked_search.search(docs, asked.limit(0)).count()
