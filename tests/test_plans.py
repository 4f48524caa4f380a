"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from verdant.plans import pages, words


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_word_count_reads_only_the_line_column(spark, sf001):
    plan = _plan(words.word_count(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    # Partial aggregation before the shuffle, final after it.
    assert plan.count("HashAggregate") >= 2


def test_page_vectors_never_read_the_page_text(spark, sf001):
    plan = _plan(pages.page_features(spark, sf001))
    assert "boilerplate" not in plan
