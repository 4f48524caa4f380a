"""Stages of the corpus pipeline on rows without an id and with repeated ones."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 60) -> str:
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(list("aeionrst"), 6)) for _ in range(n))


def texts_after(spark, stage, rows) -> Counter:
    docs = spark.createDataFrame([(i, x, "en", source, len(x)) for i, x, source in rows], SCHEMA).repartition(3)
    return Counter(r.text for r in stage(spark, docs, "").collect())


def test_a_poor_document_goes_alone(spark):
    fine = [(1, prose(1), "a"), (None, prose(2), "a"), *((i, prose(i), "a") for i in range(3, 40))]
    poor = [(1, "spam " * 300, "a"), (None, "spam " * 300, "a")]
    assert texts_after(spark, corpus_pipeline.drop_poor_documents, fine + poor) == Counter(x for _, x, _ in fine)


def test_shared_lines_leave_documents_without_an_id(spark):
    line = prose(99, 10)
    rows = [(None if i < 3 else i, f"{prose(i)}\n{line}", "a") for i in range(6)]
    assert texts_after(spark, corpus_pipeline.drop_shared_lines, rows) == Counter([*(prose(i) for i in range(5)), rows[5][1]])


def test_one_of_each_group_stays_whatever_the_ids(spark):
    rows = [(7, prose(1), "a"), (7, prose(2), "a"), (None, prose(3), "a"), (None, prose(3), "a"), (9, prose(4) + " x", "a"), (8, prose(4), "a"), (None, prose(4), "a")]
    assert texts_after(spark, corpus_pipeline.keep_one_of_each_group, rows) == Counter(prose(i) for i in range(1, 5))


def test_sources_meet_their_targets_with_documents_without_an_id(spark):
    rows = [(None if i % 3 else i // 9, prose(i, 20), "ab"[i % 2]) for i in range(600)]
    taken = texts_after(spark, corpus_pipeline.mix_to_weights, rows)
    words = Counter()
    for i, x, source in rows:
        words[source] += taken[x] * 20
    assert [words["a"], words["b"]] == pytest.approx([4000, 8000], rel=0.01)
