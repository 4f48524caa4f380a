"""Remove passages that repeat in another document, byte for byte.

Every string of ``length`` bytes is a suffix cut at that depth.  Suffixes are
dealt by their first digit: the smallest hash among the 16-byte strings that
they contain.  Equal suffixes have equal digits, and neighbouring suffixes mostly
share one, so they travel as one run of text.  Digits that occur in one document
only can hold no repeat; a bitmap of the others, of bounded size, spares those
suffixes the shuffle.  A collision there only lets some pass.

Within a digit, equal runs are grouped first.  Where different runs meet, their
suffixes are sorted by most significant digits of eight bytes each, down to
``length`` and no further; groups of one drop out after every pass.  The groups
that remain are exactly the repeated strings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from verdant.llm.shingles import mix, powers
from verdant.llm.texts import slices, text_buffer, with_text_columns
from verdant.session import cut_lineage

GRAM = 16
SLICE = 1 << 20
#: Text per shard, of which a small part takes part in the sort.
SHARD_BYTES = 16 << 20
MAX_BITS = 30  # 128 MB
SPAN = 1 << 31  # a span is one number: its start times this, plus its length
_VALUES = np.random.default_rng(17).integers(1, 2**63, 256, np.uint64)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Mostly ascending numbers as compressed differences, all first bytes first."""
    steps = np.diff(numbers.astype(np.int64), prepend=0)
    return zstandard.ZstdCompressor(3).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_numbers(values: pd.Series) -> np.ndarray:
    """The joined arrays of a column of packed numbers."""
    expand = zstandard.ZstdDecompressor().decompress
    planes = [np.frombuffer(expand(x), np.uint8).reshape(8, -1) for x in values]
    return np.concatenate([np.cumsum(np.ascontiguousarray(x.T).view(np.int64)) for x in planes])


def first_digits(data: np.ndarray, length: int) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """The first digit of the suffix at each byte, and a function that hashes the text between given bytes."""
    up, down = powers(len(data))
    sums = np.r_[np.uint64(0), np.cumsum(_VALUES[data] * up[: len(data)], dtype=np.uint64)]
    least = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    return least, lambda begin, end: mix((sums[end] - sums[begin]) * down[begin])


def suffix_runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with one first digit: text index, start, count, digit."""
    data, offsets = text_buffer(texts)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least, _ = first_digits(data, length)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + length <= offsets[text + 1]
    first = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])] & inside
    starts = np.flatnonzero(first)
    counts = np.add.reduceat(inside, starts) if len(starts) else starts
    return text[starts], starts - offsets[text[starts]], counts, least[starts]


def mark_shared_digits(docs: DataFrame, length: int, shards: int, bits: int) -> list[tuple[int, bytes]]:
    """Per shard the bitmap of digits that occur in more than one document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, limit=8 * SLICE)):
            digits = []
            for some in slices(part, limit=SLICE):
                text, _, _, digit = suffix_runs(some.column(1), length)
                order = np.lexsort((text, digit))
                text, digit = text[order], digit[order]
                digits.append(digit[np.r_[True, (digit[1:] != digit[:-1]) | (text[1:] != text[:-1])][: len(digit)]])
            found, times = np.unique(np.concatenate(digits), return_counts=True)
            found = np.repeat(found, np.minimum(times, 2))  # two stand for any number
            shard = (found % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            ends = np.cumsum(np.bincount(shard, minlength=shards))
            marks = (found[order] >> np.uint64(32)).astype(np.uint32)
            rows = [(s, pack_numbers(marks[a:b])) for s, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.binary())], names=["shard", "marks"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        marks = np.sort(unpack_numbers(group["marks"]).astype(np.uint32))
        twice = marks[1:][marks[1:] == marks[:-1]]
        seen = np.zeros(1 << bits, bool)
        seen[twice >> np.uint32(32 - bits)] = True
        return pd.DataFrame({"shard": [int(group["shard"].iloc[0])], "seen": [np.packbits(seen).tobytes()]})

    return [tuple(r) for r in docs.mapInArrow(run, "shard long, marks binary").groupBy("shard").applyInPandas(count, "shard long, seen binary").collect()]


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes equal to one of a smaller owner, as indices into ``starts``, by most-significant-digit passes."""
    group, at = np.zeros(len(starts), np.int64), np.arange(len(starts))
    digits = np.lib.stride_tricks.sliding_window_view(data, 8)
    for depth in [*range(0, length - 7, 8), length - 8]:
        digit = np.ascontiguousarray(digits[starts[at] + depth]).view(np.uint64).ravel()
        order = np.lexsort((digit, group))
        at, group, digit = at[order], group[order], digit[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])][: len(at)]
        group = np.cumsum(new) - 1
        alone = np.bincount(group)[group] == 1 if len(at) else np.zeros(0, bool)
        at, group = at[~alone], group[~alone]
    if not len(at):
        return at
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    lowest = np.repeat(np.minimum.reduceat(owner[at], heads), np.diff(np.r_[heads, len(at)]))
    return np.sort(at[owner[at] > lowest])


def sort_shard(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans of a shard's runs that also start in a document with a smaller id."""
    doc, start, count = (unpack_numbers(group[c]) for c in ("docs", "starts", "counts"))
    data = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, group["bytes"])), np.uint8)
    place = np.r_[0, np.cumsum(count + length - 1)]
    digit, run = np.zeros((2, len(doc)), np.uint64)
    cuts = np.flatnonzero(np.diff(place[:-1] // SLICE)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(doc)], strict=True):  # hashes take several times the room of their text
        at = place[a : b + 1] - place[a]
        least, text_hash = first_digits(data[place[a] : place[b]], length)
        digit[a:b], run[a:b] = least[at[:-1]], text_hash(at[:-1], at[1:])
    place = place[:-1]
    order = np.lexsort((doc, run, digit))
    doc, start, count, digit, run, place = (x[order] for x in (doc, start, count, digit, run, place))
    head = np.r_[True, (run[1:] != run[:-1]) | (digit[1:] != digit[:-1])]
    lowest = doc[np.maximum.accumulate(np.where(head, np.arange(len(doc)), 0))]
    later = doc > lowest
    spans = [(doc[later], start[later], start[later] + count[later] + length - 1)]
    # runs of one digit that differ may share some of their suffixes
    heads = np.flatnonzero(head)
    several = np.isin(digit, digit[heads][1:][digit[heads][1:] == digit[heads][:-1]])
    own = np.flatnonzero(several & ~later)
    new = np.r_[True, digit[own][1:] != digit[own][:-1]][: len(own)]
    part = (np.cumsum(count[own]) // SLICE)[np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))]
    for some in np.split(own, np.flatnonzero(np.diff(part)) + 1):  # whole digits, about SLICE suffixes at once
        total = count[some]
        which = np.repeat(some, total)
        step = np.arange(len(which)) - np.repeat(np.cumsum(total) - total, total)
        hit = repeated_suffixes(data, place[which] + step, doc[which], length)
        if len(hit):
            first = np.r_[True, (np.diff(hit) != 1) | (which[hit][1:] != which[hit][:-1])]
            last = np.r_[first[1:], True]
            a, b = hit[first], hit[last]
            spans.append((doc[which[a]], start[which[a]] + step[a], start[which[b]] + step[b] + length))
    return pd.DataFrame({c: np.concatenate(x) for c, x in zip(("_id", "start", "end"), zip(*spans, strict=True), strict=True)})


def drop_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and, in place of the text, ``kept``: the bytes that remain.

    Removes each byte covered by a string of ``length`` bytes (at least 16) that
    also starts in a document with a smaller id, judged on the texts as given.
    Removal may split a character, so ``kept`` is binary.  A null text counts as
    empty.  Rows without an id are kept whole and remove nothing.  Ids are taken
    as unique; a repeated row is treated like its twin.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    bits = max(10, min(MAX_BITS, math.ceil(math.log2(max(2, size / 8)))) - math.ceil(math.log2(shards)))
    seen = docs.sparkSession.sparkContext.broadcast(mark_shared_digits(source, length, shards, bits))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((shards, 1 << max(0, bits - 3)), np.uint8)
        for shard, marks in seen.value:
            table[shard] = np.frombuffer(marks, np.uint8)
        squeeze = zstandard.ZstdCompressor(9).compress
        for part in (x for batch in batches for x in slices(batch, limit=SLICE)):
            text, start, count, digit = suffix_runs(part.column(1), length)
            shard = (digit % np.uint64(shards)).astype(np.int64)
            mark = (digit >> np.uint64(64 - bits)).astype(np.int64)
            shared = np.flatnonzero(table[shard, mark >> 3] >> (7 - (mark & 7)).astype(np.uint8) & 1)
            shared = shared[np.argsort(shard[shared], kind="stable")]
            data, offsets = text_buffer(part.column(1))
            ids = part.column(0).to_numpy()
            cuts = np.flatnonzero(np.r_[True, np.diff(shard[shared]) != 0])[: len(shared)]
            rows = []
            for own in np.split(shared, cuts[1:]) if len(shared) else []:
                begin = offsets[text[own]] + start[own]
                long = count[own] + length - 1
                at = np.repeat(begin - np.cumsum(long) + long, long) + np.arange(long.sum())
                rows.append((int(shard[own[0]]), *map(pack_numbers, (ids[text[own]], start[own], count[own])), squeeze(data[at].tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(x, pa.binary()) for x in columns[1:])], names=["shard", "docs", "starts", "counts", "bytes"])

    dealt = source.mapInArrow(deal, "shard long, docs binary, starts binary, counts binary, bytes binary")
    spans = dealt.groupBy("shard").applyInPandas(lambda x: sort_shard(x, length), "_id long, start long, end long")
    by_doc = cut_lineage(spans.groupBy("_id").agg(F.collect_list(F.col("start") * SPAN + F.col("end") - F.col("start")).alias("_spans")))
    made = ("n_bytes", "n_removed", "n_spans", "kept")
    others = [c for c in docs.columns if c not in (*made, text_col)]

    def pack(texts: pa.Array) -> list[pa.Array]:
        squeeze = zstandard.ZstdCompressor(3).compress
        return [pa.array([squeeze(x.encode()) for x in texts.to_pylist()], pa.binary())]

    # whole texts cross the shuffle to meet their spans: compressed, they take half the disk
    packed = with_text_columns(docs, [StructField("_packed", BinaryType())], pack, text_col, keep=others)
    joined = packed.join(by_doc, F.col(id_col).cast("long") == F.col("_id"), "left").drop("_id")
    joined = joined.select(*others, "_packed", "_spans")
    schema = joined.drop("_packed", "_spans").schema
    for name in made:
        schema = schema.add(name, BinaryType() if name == "kept" else LongType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for part in (x for batch in batches for x in slices(batch, column=-2, limit=SLICE // 2)):
            texts = [expand(x) for x in part.column(part.num_columns - 2).to_pylist()]
            data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
            spans = part.column(part.num_columns - 1)
            row = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, long = np.divmod(spans.flatten().to_numpy(), SPAN)
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, offsets[row] + start, 1)
            np.add.at(change, offsets[row] + start + long, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone & np.r_[True, ~gone[:-1]][: len(gone)]
            begins[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            totals = [np.diff(np.r_[0, np.cumsum(x)][offsets]) for x in (gone, begins)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(np.diff(offsets)), *map(pa.array, totals), pa.array(kept, pa.binary())], names=schema.names)

    return joined.mapInArrow(cut, schema)
