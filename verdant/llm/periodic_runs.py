"""Find stretches of words that repeat themselves, and cut them down to one period.

Comparing a text with itself ``lag`` words earlier gives one diagonal of matches
per lag; a stretch with period ``q`` is a long enough match on the diagonal of
lag ``q``.  Words are read in order, the earlier occurrence of each lengthens the
match on its diagonal, and a diagonal that the next word does not continue ends
there and yields its run at once.

The diagonals are sparse because a word is looked up together with the words
after it: inside a stretch of period ``q`` the latest earlier occurrence of any
``q`` or more successive words lies exactly ``q`` words back.  So for widths 1,
2, 4, ... only the latest occurrence counts, and only for periods above half the
width up to the width.  A text of n words has at most n such occurrences a width,
however often a word comes up; ordinary prose has next to none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from verdant.llm.texts import SPACES, with_text_columns

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the offsets at which each text's words begin and the last ones end."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim(texts, characters=SPACES))
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(words, "")  # a text without words is split into one empty string
    return words.filter(filled), np.r_[0, np.cumsum(filled.to_numpy(zero_copy_only=False))][offsets - offsets[0]]


def earlier_occurrences(words: pa.Array, offsets: np.ndarray, longest_period: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and lags of latest earlier occurrences in the same text, width by width.

    At width ``g`` the ``g`` words from a position on are looked up, and lags
    above ``g / 2`` up to ``g`` returned.
    """
    code = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    n, width = len(code), 1
    rank = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * (n + 1) + code
    live = np.arange(n)
    while len(live) and width < 2 * longest_period:
        order = live[np.argsort(rank[live], kind="stable")]
        same = rank[order[1:]] == rank[order[:-1]]
        at, lag = order[1:][same], (order[1:] - order[:-1])[same]
        near = (lag > width // 2) & (lag <= width)
        yield at[near], lag[near]
        # Words that occur once stay single at every greater width.
        repeated = np.r_[same, False] | np.r_[False, same]
        group = np.full(n + width, -1)
        group[order] = np.where(repeated, np.r_[0, np.cumsum(~same)], -1)
        live = np.sort(order[repeated])
        live = live[group[live + width] >= 0]
        rank[live] = group[live] * (n + 1) + group[live + width]
        width *= 2


def periodic_runs(words: pa.Array, offsets: np.ndarray, least_words: int, repeats: int) -> np.ndarray:
    """``start, length, period`` rows of all runs, with positions in ``words``, by start and then period."""
    found = list(earlier_occurrences(words, offsets, int(np.diff(offsets).max(initial=0)) // repeats))
    if not found:
        return np.zeros((0, 3), np.int64)
    position, lag = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((lag, position))
    runs: list[tuple[int, int, int]] = []
    active: dict[int, list[int]] = {}  # lag: first and last position that match on its diagonal

    def end(q: int, first: int, last: int) -> None:
        length = last - first + (1 << (q - 1).bit_length()) + q
        if length >= max(least_words, repeats * q):
            runs.append((first - q, length, q))

    for i, q in zip(position[order].tolist(), lag[order].tolist(), strict=True):
        for other in [x for x, (_, last) in active.items() if last < i - 1]:
            end(other, *active.pop(other))
        if q in active:
            active[q][1] = i
        else:
            active[q] = [i, i]
    for q, span in active.items():
        end(q, *span)
    rows = np.array(runs, np.int64).reshape(-1, 3)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def find_runs(docs: DataFrame, text_col: str = "text", least_words: int = 6, repeats: int = 4) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    A run is a stretch of words with smallest period ``q`` that neither neighbour
    continues, at least ``least_words`` and ``repeats * q`` words long; ``repeats``
    is 3 or more.  ``runs`` holds ``start`` (from 0), ``length`` and ``period`` in
    words, by start and then period.  ``collapsed`` is the text with one period
    left of every run, its words joined by single spaces.  Words are separated by
    ASCII white space and compared exactly.  A null text counts as empty: no runs,
    empty text.  Rows and other columns are kept; a column named like a result is
    replaced; an empty table gives an empty result.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")

    def compute(texts: pa.Array) -> list[pa.Array]:
        words, offsets = split_words(texts)
        runs = periodic_runs(words, offsets, least_words, repeats)
        text_of = np.searchsorted(offsets, runs[:, 0], "right") - 1
        # +1 where a run's second period begins, -1 behind its last word.
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(depth)[:-1] == 0
        kept_offsets = np.r_[0, np.cumsum(kept)][offsets]
        left = pa.ListArray.from_arrays(pa.array(kept_offsets, pa.int32()), words.filter(pa.array(kept)))
        columns = [pa.array(x) for x in (runs[:, 0] - offsets[text_of], runs[:, 1], runs[:, 2])]
        run_offsets = np.searchsorted(text_of, np.arange(len(texts) + 1))
        listed = pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), pa.StructArray.from_arrays(columns, RUN.names))
        return [pa.array(np.diff(offsets)), listed, pc.binary_join(left, " ")]

    fields = [StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]
    return with_text_columns(docs, fields, compute, text_col)
