"""Distances between the fields of two tables, against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from verdant.operators.drift import field_drift
from verdant.plans import pages


def expected(a, b):
    """Greatest difference between two cumulative distributions."""
    a, b = (np.sort([v for v in x if v is not None]) for x in (a, b))
    at = np.r_[a, b]
    return float(np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max())


def test_distances_match_plain_computation(spark):
    r = np.random.default_rng(4)
    left = [(float(x), None, "a" if x > 0 else "A") for x in r.standard_normal(400).round(1)] + [(None, None, None)] * 100
    right = [(float(x), 1.0, "a") for x in (r.standard_normal(300) + 0.5).round(1)]
    schema = "x double, y double, c string"
    tables = [spark.createDataFrame(t, schema) for t in (left, right)]
    got = {r.field: r for r in field_drift(*tables, ["x", "y"], ["c"]).collect()}
    swapped = {r.field: r for r in field_drift(*tables[::-1], ["x", "y"], ["c"]).collect()}
    assert got["x"].distance == pytest.approx(expected([r[0] for r in left], [r[0] for r in right]))
    assert got["x"].missing_left == pytest.approx(0.2) and got["x"].missing_right == 0
    assert got["y"].distance is None and got["y"].missing_left == 1
    assert got["c"].distance == pytest.approx(sum(r[2] == "A" for r in left) / 400)
    assert all(swapped[f].distance == pytest.approx(r.distance) for f, r in got.items())


def test_tables_without_rows_have_no_shares(spark):
    some = spark.createDataFrame([(1.0, "a")], "x double, c string")
    for a, b in ((some, some.limit(0)), (some.limit(0), some.limit(0))):
        got = field_drift(a, b, ["x"], ["c"]).collect()
        assert {r.field for r in got} == {"x", "c"} and all(r.distance is None and r.missing_right is None for r in got)


def test_page_drift_has_all_fields(spark, sf001):
    got = pages.page_drift(spark, sf001).collect()
    assert len({r.field for r in got}) == 15 and all(0 <= r.distance <= 1 for r in got)
