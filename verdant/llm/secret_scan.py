"""Find credentials in texts: known formats, and strings that look random.

Patterns find assigned values, access keys and long hexadecimal runs.  Two
character Markov models find the rest: one learns from the values that the
patterns found, the other from ordinary words and identifiers of the same
texts.  A long run of key characters counts as a secret when the first model
explains it better by a clear margin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from verdant.llm.texts import slices, text_buffer, with_text_columns

KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: At 12 random letters and digits the likelihood ratio is clear of that of words; shorter ones are not told apart.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
#: Characters of keys and identifiers: 0 for any other, then one class for each.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CLASSES = np.zeros(256, np.int64)
CLASSES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, len(ALPHABET) + 1)
SIZE = len(ALPHABET) + 1
#: The weight, in pairs, of a model's overall character frequencies.
BACKED = 20

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the patterns find, code points, end exclusive."""
    found: list[Span] = []
    lower = text.lower()
    if any(x in lower for x in NAMES) or not text.isascii():
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def pair_counts(data: np.ndarray) -> np.ndarray:
    """How often each character class follows each; runs of key characters only."""
    classes = CLASSES[data]
    pairs = classes[:-1] * SIZE + classes[1:]
    return np.bincount(pairs[(classes[:-1] > 0) & (classes[1:] > 0)], minlength=SIZE * SIZE)


def learn_models(docs: DataFrame, text_col: str) -> np.ndarray:
    """Log-likelihood ratio, random over ordinary, of every character pair.

    All texts are counted.  Pairs inside found values are labelled random, those
    of words and identifiers too short to be a candidate ordinary; each task sends one small table.  Random strings may also use
    every character evenly, so a table without any found value still tells them
    from words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, secret = np.zeros(SIZE * SIZE, np.int64), np.zeros(SIZE * SIZE, np.int64)
        for part in (x for batch in batches for x in slices(batch)):
            texts = part.column(0).to_pylist()
            unlabelled = " ".join(run for text in texts for run in LONG_RUN.findall(text))
            total += pair_counts(text_buffer(part.column(0))[0]) - pair_counts(np.frombuffer(unlabelled.encode(), np.uint8))
            values = [text[a:b] for text in texts for a, _, b in pattern_spans(text)]
            secret += pair_counts(np.frombuffer(" ".join(x[-64:] for x in values).encode(), np.uint8))
        kept = np.flatnonzero(total + secret)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(total[kept]), pa.array(secret[kept])], names=["pair", "n", "secret"])

    rows = docs.select(text_col).dropna().mapInArrow(run, "pair long, n long, secret long").groupBy("pair").agg(F.sum("n"), F.sum("secret")).collect()
    total, secret = np.zeros(SIZE * SIZE), np.zeros(SIZE * SIZE)
    for pair, n, own in rows:  # at most SIZE * SIZE rows
        total[pair], secret[pair] = n, own

    def transitions(counts: np.ndarray, overall: np.ndarray) -> np.ndarray:
        """Log probability of each next character, leaning on ``overall`` where a pair is rare."""
        table = counts.reshape(SIZE, SIZE)[1:, 1:]
        return np.log((table + BACKED * overall) / (table.sum(1, keepdims=True) + BACKED))

    even = np.full(SIZE - 1, 1 / (SIZE - 1))
    seen = total.reshape(SIZE, SIZE)[1:, 1:].sum(0) + 1
    ratio = np.zeros((SIZE, SIZE))
    # found values are mostly hexadecimal; half of the model stays even over all characters
    random = np.logaddexp(transitions(secret, even), np.log(even)) - np.log(2)
    ratio[1:, 1:] = random - transitions(total, seen / seen.sum())
    return ratio


def find_secrets(docs: DataFrame, text_col: str = "text", margin: float = 20.0) -> DataFrame:
    """``docs`` with ``n_assign``, ``n_access``, ``n_hex``, ``n_random``, ``base_spans`` and ``spans``.

    Spans are ``kind:start:end`` in code points, end exclusive, by start and then
    kind, joined by commas.  ``base_spans`` holds what the patterns find, ``spans``
    also runs of at least 12 key characters, or what is left of them outside those,
    whose log-likelihood ratio reaches ``margin`` (in nats).  A null text counts as empty and has no
    spans.  Rows and other columns are kept; a column named like a result is
    replaced.
    """
    ratio = learn_models(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def random_spans(text: str, known: list[Span]) -> list[Span]:
        found, first = [], 0
        ends = list(accumulate((b for *_, b in known), max))
        for m in LONG_RUN.finditer(text):
            while first < len(known) and ends[first] <= m.start():  # behind this run and all later ones
                first += 1
            classes = CLASSES[np.frombuffer(m[0].encode(), np.uint8)]
            ratios = shared.value[classes[:-1], classes[1:]]
            start = m.start()
            touching = takewhile(lambda span: span[0] < m.end(), islice(known, first, None))
            for a, _, b in [*touching, (m.end(), 0, m.end())]:  # the parts before, between and after known spans
                end = min(a, m.end())
                if end - start > 1 and ratios[start - m.start() : end - m.start() - 1].sum() >= margin:
                    found.append((start, 3, end))
                start = max(start, b)
        return found

    def joined(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)

    def compute(texts: pa.Array) -> list[pa.Array]:
        plain = texts.to_pylist()
        base = [pattern_spans(x) for x in plain]
        every = [sorted(own + random_spans(x, own)) for x, own in zip(plain, base, strict=True)]
        counts = [pa.array([sum(k == kind for _, k, _ in own) for own in every], pa.int64()) for kind in range(len(KINDS))]
        return [*counts, pa.array(map(joined, base), pa.string()), pa.array(map(joined, every), pa.string())]

    fields = [StructField(f"n_{k}", LongType()) for k in KINDS] + [StructField(x, StringType()) for x in ("base_spans", "spans")]
    return with_text_columns(docs, fields, compute, text_col)
