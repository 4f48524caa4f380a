"""Ranking quality and item similarity against plain computations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from verdant.operators import similarity
from verdant.plans import recommend


@pytest.fixture(scope="module")
def rated(spark):
    r = np.random.default_rng(4)
    rows = {(u, i): float(r.integers(1, 6)) for u in range(1, 60) for i in r.choice(40, 12, replace=False) + 1}
    rows |= {(60, i): 1.0 + i % 5 for i in range(1, 41)}  # one user rated everything
    rows |= {(u, 7): 4.0 for u in range(1, 61)}  # and everyone one item
    rows |= {(61, 50): 3.0}  # which nobody shares
    table = spark.createDataFrame([(u, int(i), x) for (u, i), x in rows.items()], "user_id int, item_id int, rating double")
    return recommend.with_split(table).repartition(3).cache()


@pytest.mark.parametrize("own_pairs", [4_000_000, 50])
def test_similar_items_match_all_pairs(rated, monkeypatch, own_pairs):
    monkeypatch.setattr(similarity, "USER_PAIRS", own_pairs)
    vectors = defaultdict(dict)
    for r in rated.collect():
        vectors[r.item_id][r.user_id] = r.rating
    expected = []
    for i, x in vectors.items():
        found = []
        for j, y in vectors.items():
            if shared := i != j and x.keys() & y.keys():
                cosine = sum(x[u] * y[u] for u in shared) / math.sqrt(sum(v * v for v in x.values()) * sum(v * v for v in y.values()))
                found.append((-round(cosine, 9), j))
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(found)[:10], 1)]
    assert sorted(map(tuple, similarity.most_similar_items(rated).collect())) == sorted(expected)


def test_more_pairs_of_items_get_more_tasks(rated, monkeypatch):
    usual = similarity.most_similar_items(rated)
    monkeypatch.setattr(similarity, "TASK_PAIRS", 50)
    spread = similarity.most_similar_items(rated)
    pairs = sum(r["count"] * (r["count"] - 1) // 2 for r in rated.groupBy("user_id").count().collect())
    assert spread.rdd.getNumPartitions() == pairs // 50
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, usual.collect()))
