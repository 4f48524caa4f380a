"""Token ids of whole texts, where the tokenizer library sees each distinct word once."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField

from verdant.llm.texts import SPACES, with_text_columns
from verdant.llm.token_counts import tokenizer

#: Words that a worker remembers, at roughly 200 bytes each.
CACHE_WORDS = 600_000
#: Longer words are encoded anew each time.
LONGEST_KEPT = 64
#: Marks that often end a word; tokenizers split them off.
MARKS = ".,;:!?"
#: The characters that byte-level vocabularies use for bytes: printable ones stand for themselves, others follow U+00FF in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}


class WordEncoder:
    """A byte-level tokenizer that drops white space, and this worker's cache of encoded words."""

    def __init__(self, definition: str) -> None:
        self.library = tokenizer(definition)
        self.model = self.library.model
        self.folds = self.normalised(["Ab"]) == ["ab"]
        self.known: dict[str, bytes] = {}

    def normalised(self, words: list[str]) -> list[str]:
        """Words of letters as the tokenizer sees them."""
        return self.library.normalizer.normalize_str(" ".join(words)).split(" ") if self.library.normalizer and words else words

    def letters(self, word: str) -> bytes:
        """Packed ids of a normalised word of letters, which the vocabulary's merges take as it is."""
        symbols = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return np.array([x.id for x in self.model.tokenize(symbols)], "<u4").tobytes()

    def others(self, words: list[str]) -> list[bytes]:
        """Packed ids of any distinct words, by the whole library."""
        new = [x for x in words if x not in self.known]
        ids = {x: np.array(e.ids, "<u4").tobytes() for x, e in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False), strict=True)}
        self.known.update((x, own) for x, own in ids.items() if len(x) <= LONGEST_KEPT)
        return [ids[x] if x in ids else self.known[x] for x in words]

    def tails(self, marks: list[str]) -> list[bytes]:
        """Packed ids of runs of marks, which repeat."""
        distinct = list(set(marks))
        ids = dict(zip(distinct, self.others(distinct), strict=True))
        return [ids[x] for x in marks]

    def words(self, words: list[str]) -> list[bytes]:
        """Packed ids of distinct words: letters and the marks behind them apart, anything else by the whole library."""
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        known, out = self.known, [b""] * len(words)
        cores = [x.rstrip(MARKS) for x in words]
        plain = [i for i, x in enumerate(cores) if x.isalpha()]
        ascii_only = self.folds and [i for i in plain if cores[i].isascii()] or []
        others = [i for i in plain if not cores[i].isascii()] if ascii_only else plain
        normal = [*[cores[i].lower() for i in ascii_only], *self.normalised([cores[i] for i in others])]
        for i, core in zip([*ascii_only, *others], normal, strict=True):
            if (ids := known.get(core)) is None and core.isalpha():
                ids = self.letters(core)
                if len(core) <= LONGEST_KEPT:
                    known[core] = ids
            if ids is not None:
                out[i] = ids
        rest = [i for i, ids in enumerate(out) if not ids]
        marked = [i for i in plain if len(cores[i]) < len(words[i])]
        for i, ids in zip(marked, self.tails([words[i][len(cores[i]) :] for i in marked]), strict=True):
            out[i] += ids
        for i, ids in zip(rest, self.others([words[i] for i in rest]), strict=True):
            out[i] = ids
        return out

    def encode(self, texts: pa.Array, end: bytes) -> list[bytes]:
        """Packed ids of each text, followed by ``end``."""
        lists = pc.ascii_split_whitespace(pc.ascii_trim(texts, characters=SPACES))
        coded = lists.flatten().dictionary_encode()
        distinct = self.words(coded.dictionary.to_pylist())
        ids, sizes = np.frombuffer(b"".join(distinct), "<u4"), np.array([len(x) // 4 for x in distinct], np.int64)
        word = coded.indices.to_numpy()
        ends = np.r_[0, np.cumsum(sizes[word])]
        begins = np.cumsum(sizes) - sizes
        flat = ids[np.repeat(begins[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])].tobytes()
        cuts = (ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()] * 4).tolist()
        return [flat[a:b] + end for a, b in zip(cuts, cuts[1:], strict=False)]


@cache
def encoder(definition: str) -> WordEncoder:
    """The encoder of a worker process."""
    return WordEncoder(definition)


def with_token_ids(docs: DataFrame, definition: str, end_id: int | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: little-endian unsigned 32-bit integers, ``end_id`` last where given.

    ``definition`` is the JSON of a byte-level BPE tokenizer that drops white space
    and parts letters from punctuation.  A null text counts as empty.  Rows and other columns are kept; a
    column named like the result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(encoder(shared.value).encode(texts, end), pa.binary())]

    return with_text_columns(docs, [StructField("token_ids", BinaryType())], compute, text_col)
