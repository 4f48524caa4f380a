"""Inputs in which one group or one text holds most of what there is."""

from __future__ import annotations

import time

from verdant.llm import mixing, secret_scan


def test_sources_too_many_to_send_out_give_the_same_mix(spark, monkeypatch):
    rows = [(i, "w " * (1 + i % 40), None if i % 50 == 0 else "big" if i % 3 else f"s{i % 7}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one = sorted(map(tuple, mixing.mix_sources(docs).select("doc_id", "size", "copies").collect()))
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 1)
    assert sorted(map(tuple, mixing.mix_sources(docs).select("doc_id", "size", "copies").collect())) == one and len(one) == 600


def test_a_text_with_many_keys_takes_linear_time(spark):
    # made-up credentials
    def text(n):
        return " ".join(f"token = {i:08d}abcd x7Kq9ZtB4mWv{i:04d}Rk" for i in range(n))

    def seconds(n):
        docs = spark.createDataFrame([(0, text(n))], "doc_id long, text string")
        start = time.perf_counter()
        found = secret_scan.find_secrets(docs).first()
        assert found.n_assign == n and found.n_random == 0 or found.spans.count("random") == n
        return time.perf_counter() - start

    seconds(10)
    assert seconds(16_000) < 4 * seconds(4_000) + 5
