"""Encode and decode texts with byte-pair encoding.

A word's symbols form a doubly linked list; a priority queue holds the ranks of
possible merges, lowest first and then leftmost.  Entries whose symbols have
since been merged are skipped when they come up.  Words are merged once per
worker and remembered in a bounded cache.  The library that defines the format
only normalises and splits text here.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from verdant.llm.token_counts import UNICODE_SPACES, tokenizer
from verdant.llm.texts import with_text_columns

UNIT = re.compile(f"[^{UNICODE_SPACES}]+")
#: Entries of each of a worker's two caches, at roughly 200 bytes each.
CACHE_WORDS = 250_000
LONGEST_KEPT = 64


class Codec:
    """A BPE vocabulary with its merges, and this worker's cache of encoded words."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        # The library gets no vocabulary: it only normalises and splits here, and a copy takes as much memory as all else.
        self.library = tokenizer(json.dumps(parts | {"added_tokens": [], "post_processor": None, "model": model | {"vocab": {}, "merges": []}}))
        self.folds = self.library.normalizer is not None and self.library.normalizer.normalize_str("A") == "a"
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocab | self.special).items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, (a, b) in enumerate(x.split(" ") if isinstance(x, str) else x for x in model["merges"]):
            self.merges[self.vocab[a], self.vocab[b]] = rank
            self.merged.append(self.vocab[a + b])
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.units: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to one word's symbols."""
        n, find = len(ids), self.merges.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank, i) for i in range(n - 1) if (rank := find((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= n or find((ids[i], ids[j])) != rank:
                continue  # one of the two symbols has been merged since
            ids[i], ids[j] = self.merged[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := find((ids[i], ids[k]))) is not None:
                    heapq.heappush(queue, (new, i))
            if (h := before[i]) >= 0 and (new := find((ids[h], ids[i]))) is not None:
                heapq.heappush(queue, (new, h))
        return [x for x in ids if x >= 0]

    def word(self, symbols: str) -> list[int]:
        """Ids of one pre-token in the vocabulary's own characters."""
        units = [*symbols[:-1], symbols[-1] + self.suffix]
        return self.merge([i for x in units if (i := self.vocab.get(x)) is not None])

    def unit(self, text: str) -> bytes:
        """Packed ids of a run of text without white space."""
        if text.isascii() and text.isalpha():  # one word, whatever the tokenizer splits on
            words = [text.lower() if self.folds else text]
        else:
            normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
            words = [x for x, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        out = []
        for symbols in words:
            if (ids := self.words.get(symbols)) is None:
                ids = np.array(self.word(symbols), "<u4").tobytes()
                if len(symbols) <= LONGEST_KEPT:
                    self.words[symbols] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special):
            parts = self.split_special.split(text)
            return b"".join(self.special[x].to_bytes(4, "little") if i % 2 else self.encode(x) for i, x in enumerate(parts))
        found, known = UNIT.findall(text), self.units
        for x in set(found).difference(known):
            known[x] = self.unit(x)
        out = b"".join(map(known.__getitem__, found))
        for own in (self.units, self.words):
            if len(own) > CACHE_WORDS:
                own.clear()
        return out

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, joined as the library joins them where the format names no decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def codec(definition: str) -> Codec:
    """The codec of a worker process."""
    return Codec(definition)


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``decoded``.

    ``definition`` is the JSON of a BPE tokenizer that drops white space between
    words.  ``token_ids`` holds little-endian unsigned 32-bit integers, without
    begin or end tokens; special tokens' strings inside a text become their ids.
    ``decoded`` is the text that the ids stand for.  A null text counts as empty:
    no ids, empty text.  All rows are kept, and the columns that ``keep`` names, by
    default all; a column named like a result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def compute(texts: pa.Array) -> list[pa.Array]:
        own = codec(shared.value)
        ids = [own.encode(x) for x in texts.to_pylist()]
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array([own.decode(x) for x in ids], pa.string())]

    fields = [StructField("n_tokens", LongType()), StructField("token_ids", BinaryType()), StructField("decoded", StringType())]
    return with_text_columns(docs, fields, compute, text_col, keep)
