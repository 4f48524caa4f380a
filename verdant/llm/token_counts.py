"""Count the tokens of whole texts with a two-tier table of pre-token lengths.

Texts are cut at white space the way byte-level BPE cuts them (a word takes one
space before it), so each piece can be encoded by itself.  A first pass counts
the pieces of the whole corpus, each task sending on its most frequent ones
only; the lengths of the overall most frequent are broadcast as one compact
table.  Other pieces are encoded by the tokenizer library once per worker
and remembered in a bounded cache.  No piece is ever shuffled.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from tokenizers import Tokenizer

from verdant.llm.texts import slices, with_text_columns

#: Code points with the Unicode property White_Space, on which tokenizers split.
UNICODE_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f" ?[^{UNICODE_SPACES}]+|[{UNICODE_SPACES}]+(?![^{UNICODE_SPACES}])|[{UNICODE_SPACES}]+")
#: Longer pieces are encoded each time, so that tables and caches stay small.
LONGEST_KEPT = 64
CACHE_PIECES = 1_000_000
TASK_PIECES = 4_096


@cache
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a worker process, on one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_str(definition)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def frequent_pieces(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """The ``size`` most frequent pieces, from the most frequent of every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in (x for batch in batches for x in slices(batch)):
            for text in part.column(0).to_pylist():
                counts.update(PIECE.findall(text))
            if len(counts) > CACHE_PIECES // 4:
                counts = Counter(dict(counts.most_common(CACHE_PIECES // 16)))
        top = [(k, n) for k, n in counts.most_common(TASK_PIECES) if len(k) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["piece", "n"])

    found = docs.select(text_col).dropna().mapInArrow(run, "piece string, n long")
    return [r.piece for r in found.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size).collect()]


class Lengths:
    """Token counts of pieces: the broadcast table first, then this worker's cache."""

    def __init__(self, definition: str, pieces: bytes, ends: np.ndarray, tokens: np.ndarray) -> None:
        starts = [0, *ends[:-1].tolist()]
        self.table = {pieces[a:b].decode(): n for a, b, n in zip(starts, ends.tolist(), tokens.tolist(), strict=True)}
        self.cache: dict[str, int] = {}
        self.tokenizer = tokenizer(definition)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; one with a special token's string goes to the library whole."""
        whole = [i for i, x in enumerate(texts) if any(s in x for s in self.special)]
        pieces = [PIECE.findall(x) for x in texts]
        for i in whole:
            pieces[i] = []
        known = self.table
        missing = {x for own in pieces for x in own if x not in known}
        new = [x for x in missing if x not in self.cache]
        lengths = dict(zip(new, self.encode(new), strict=True))
        if len(self.cache) + len(new) > CACHE_PIECES:
            self.cache = {x: self.cache[x] for x in missing if x in self.cache}
        self.cache.update((k, n) for k, n in lengths.items() if len(k) <= LONGEST_KEPT)
        rest = {x: lengths.get(x) or self.cache[x] for x in missing}
        out = [sum([known[x] if x in known else rest[x] for x in own]) for own in pieces]
        for i, n in zip(whole, self.encode([texts[i] for i in whole]), strict=True):
            out[i] = n
        return out


#: The tables of the run that this worker serves; they outlast a task.
_workers: dict[str, Lengths] = {}


def count_tokens(docs: DataFrame, definition: str, text_col: str = "text", table_size: int = 65_536) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each text.

    ``definition`` is the JSON of a byte-level BPE tokenizer whose pattern lets
    a word take one leading space.  Counts are those of the library without
    begin or end tokens, truncation or padding.  A null text counts as empty:
    0 bytes, 0 tokens.  Rows and other columns are kept; a column named like a
    result is replaced.
    """
    pieces = frequent_pieces(docs, text_col, table_size)
    local = tokenizer(definition)
    packed = [x.encode() for x in pieces]
    tokens = np.array([len(x) for x in local.encode_batch_fast(pieces, add_special_tokens=False)], np.uint16)
    shared = docs.sparkSession.sparkContext.broadcast((definition, b"".join(packed), np.cumsum([len(x) for x in packed], dtype=np.int64), tokens))
    run_id = uuid.uuid4().hex

    def compute(texts: pa.Array) -> list[pa.Array]:
        if run_id not in _workers:
            _workers.clear()
            _workers[run_id] = Lengths(*shared.value)
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(_workers[run_id].count(texts.to_pylist()), pa.int64())]

    return with_text_columns(docs, [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())], compute, text_col)
