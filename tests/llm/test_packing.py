"""Packed sequences hold every token once, within all limits, and waste little."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verdant.llm.packing import Limits, pack_examples
from verdant.llm.word_ids import with_token_ids

DEFINITION = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def examples(spark, sizes, prompts=None):
    rows = [(i, np.arange(i, i + n, dtype="<u4").tobytes() if n is not None else None, p, "own") for i, (n, p) in enumerate(zip(sizes, prompts or [None] * len(sizes)))]
    return spark.createDataFrame(rows, "doc_id long, token_ids binary, prompt int, PIECES string").repartition(3)


def check(sequences, sizes, prompts, limits):
    """All laws that hold for any packing; returns the lengths of the sequences."""
    covered, lengths = defaultdict(list), []
    for s in sequences:
        ids, at, loss = np.frombuffer(s.token_ids, "<u4"), 0, 0
        for p in s.pieces:
            assert p.offset == at and p.tokens == sizes[p.key] and p.length > 0
            assert ids[at : at + p.length].tolist() == list(range(p.key + p.start, p.key + p.start + p.length))
            covered[p.key] += range(p.start, p.start + p.length)
            loss += max(0, p.start + p.length - max(p.start, prompts[p.key] or 0))
            at += p.length
        assert at == len(ids) <= limits.tokens and len(s.pieces) <= limits.segments and loss <= limits.loss_tokens
        lengths.append(at)
    assert {k: sorted(v) for k, v in covered.items()} == {i: list(range(n)) for i, n in enumerate(sizes) if n}
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    return lengths


def test_documents_fill_sequences_without_padding(spark):
    r = random.Random(0)
    sizes = [None, 0, 1, 2048, 2049, 30_000, *[int(r.lognormvariate(6, 1.5)) for _ in range(2500)], *[3] * 900]
    lengths = check(pack_examples(examples(spark, sizes)).collect(), sizes, [0] * len(sizes), Limits())
    assert all(n & (n - 1) == 0 for n in lengths) and lengths.count(2048) > 0.95 * len(lengths)


def test_instruction_examples_stay_whole_within_three_limits(spark):
    r = random.Random(1)
    sizes = [r.randrange(10, 700) for _ in range(3000)]
    prompts = [r.choice([None, r.randrange(n + 50)]) for n in sizes]
    limits = Limits(tokens=1024, segments=6, loss_tokens=700)
    sequences = pack_examples(examples(spark, sizes, prompts), limits, cut=False, prompt_tokens=F.col("prompt")).collect()
    lengths = check(sequences, sizes, prompts, limits)
    assert all(p.length == p.tokens for s in sequences for p in s.pieces)
    loss = sum(max(0, n - (p or 0)) for n, p in zip(sizes, prompts))
    assert len(lengths) < 1.1 * max(sum(sizes) / 1024, len(sizes) / 6, loss / 700)


def test_an_example_beyond_a_limit_is_cut(spark):
    limits = Limits(tokens=100, segments=2, loss_tokens=10)
    check(pack_examples(examples(spark, [250, 35], [90, None]), limits, cut=False, prompt_tokens=F.col("prompt")).collect(), [250, 35], [90, None], limits)
    with pytest.raises(ValueError):
        pack_examples(examples(spark, [1]), Limits(segments=0))


def test_an_empty_table_gives_no_sequence(spark):
    assert pack_examples(examples(spark, [1]).limit(0)).count() == 0


def test_token_ids_are_those_of_the_library(spark):
    texts = [None, "", " \n", "One two  Two", "Käse é́   　漢字  it's 42 <|endoftext|> a\x1cb", "a" * 5000, "the cat " * 3000, "Ende... İstanbul, ΣΑΣ! Ångström; x2 don't, ?! naïve... ﬁn. ǅ a.b. Ñandú?,"]
    own = Tokenizer.from_str(DEFINITION)
    got = with_token_ids(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), DEFINITION, end_id=1)
    for r in got.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == [*own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
