"""Page texts: reading their JSON, and labels from hand-computed word odds."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from verdant.plans import pages
from verdant.sources import pages as src
from verdant.sources.tables import read_table


def quoted(text):
    return '"' + text.replace('"', '""') + '"'


def test_text_of_a_page_is_its_title_and_body(spark):
    cases = {
        quoted('{"title":"A \\"b\\"","body":"c\\nd","url":"x"}'): 'A "b" c\nd',
        quoted('{"body":"only"}'): " only",
        quoted('{"title":null,"body":null}'): " ",
        quoted('{"title":"open"'): None,
        quoted('[{"title":"list"}]'): None,
        quoted("plain"): None,
        "?": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "n int, boilerplate string").select("n", src.page_text(F.col("boilerplate")).alias("text"))
    assert [r.text for r in sorted(rows.collect())] == list(cases.values())


def test_labels_follow_the_odds_of_the_words(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = Counter((r.urlid, r.url, round(r.log_odds, 6), r.prediction, r.class_name) for r in pages.text_classify_pages(spark, folder).collect())

    def rows(name, labelled):
        for r in src.classify_records(read_table(spark, folder, name), labelled).where("reason IS NULL").collect():
            text = json.loads(r.raw_boilerplate[1:-1].replace('""', '"'))
            yield r, re.findall(r"[^\W_]+", f"{text.get('title') or ''} {text.get('body') or ''}".lower())

    n, counts = Counter(), {0: Counter(), 1: Counter()}
    for r, words in rows("page_train", True):
        n[int(r.label)] += 1
        counts[int(r.label)].update(words)
    size = len(counts[0] | counts[1])
    expected = Counter()
    for r, words in rows("page_test", False):
        s = [math.log((n[c] + 1) / (n.total() + 2)) for c in (0, 1)]
        for w in words:
            if w in counts[0] or w in counts[1]:
                for c in (0, 1):
                    s[c] += math.log((counts[c][w] + 1) / (counts[c].total() + size))
        one = s[1] > s[0]
        expected[r.urlid, r.url, round(s[1] - s[0], 6), float(one), "evergreen" if one else "ephemeral"] += 1
    assert got == expected and expected


def test_nothing_learnt_leaves_even_odds(spark):
    from verdant.operators import textmodel

    model = textmodel.fit(spark.createDataFrame([], "words array<string>, label double"))
    scored = textmodel.score(spark.createDataFrame([(1, ["a"]), (2, None)], "n int, words array<string>"), model)
    assert sorted(map(tuple, scored.collect())) == [(1, pytest.approx(0)), (2, pytest.approx(0))]
