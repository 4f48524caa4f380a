"""Pack examples into training sequences under several limits at once.

An example is a vector: its tokens, one segment, and its tokens that bear loss
(those after the prompt).  A sequence is filled by the dot-product heuristic of
vector bin packing: of the examples that fit, it takes the one whose vector has
the greatest dot product with the room left, each measured as a share of its
limit, so that a limit that runs short attracts examples that need little of it.

Every task packs its own rows from a small pool of waiting examples: nothing is
shuffled, memory doesn't grow with the input, and a repeated task gives the same
sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

#: Examples that wait in a task.
POOL = 512
#: Sequences in one output batch.
BATCH = 256
#: Numbers of one task's sequences begin at its partition times this.
TASK_SEQUENCES = 1 << 33


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` to ``end`` of an example, of which those from ``prompt`` on bear loss."""

    key: Any
    ids: bytes
    start: int
    end: int
    prompt: int

    def size(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.prompt))

    def head(self, tokens: int, loss_tokens: int) -> int:
        """Where the longest beginning within these limits ends."""
        return min(self.end, self.start + tokens, max(self.start, self.prompt) + loss_tokens)


class Packer:
    """The waiting pieces of a task."""

    def __init__(self, limits: Limits, cut: bool) -> None:
        self.limits, self.cut = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64), cut
        self.pieces: list[Piece | None] = [None] * POOL
        self.sizes = np.tile(self.limits + 1, (POOL, 1))  # a free place never fits
        self.free = list(range(POOL))

    def put(self, at: int, piece: Piece | None) -> None:
        self.pieces[at] = piece
        self.sizes[at] = self.limits + 1 if piece is None else piece.size()
        if piece is None:
            self.free.append(at)

    def add(self, key: Any, ids: bytes, prompt: int) -> Iterator[list[Piece]]:
        """Let an example wait, cut where it exceeds a limit by itself; yields the sequences packed to make room."""
        start, end = 0, len(ids) // 4
        while start < end:
            stop = Piece(key, ids, start, end, prompt).head(int(self.limits[0]), int(self.limits[2]))
            piece, start = Piece(key, ids, start, stop, prompt), stop
            if piece.end - piece.start == self.limits[0]:  # fills a sequence by itself
                yield [piece]
                continue
            if not self.free:
                yield from self.pack()
            self.put(self.free.pop(), piece)

    def pack(self) -> Iterator[list[Piece]]:
        """Fill one sequence."""
        room, chosen = self.limits.copy(), []
        while room[0] > 0 and room[1] > 0:
            fits, piece = (self.sizes <= room).all(1), None
            if fits.any():
                at = int(np.argmax(np.where(fits, self.sizes @ (room / self.limits**2), -1.0)))
                piece = self.pieces[at]
                self.put(at, None)
            elif self.cut:
                piece = self.beginning(int(room[0]), int(room[2]))
            if piece is None:
                break
            chosen.append(piece)
            room -= piece.size()
        if self.cut:
            yield from power_parts(chosen, int(self.limits[0]))
        else:
            yield chosen

    def beginning(self, tokens: int, loss_tokens: int) -> Piece | None:
        """Cut from the longest waiting piece what still fits."""
        at = int(np.argmax(np.where(self.sizes[:, 0] > self.limits[0], -1, self.sizes[:, 0])))
        piece = self.pieces[at]
        if piece is None or (stop := piece.head(tokens, loss_tokens)) == piece.start:
            return None
        self.put(at, Piece(piece.key, piece.ids, stop, piece.end, piece.prompt))
        return Piece(piece.key, piece.ids, piece.start, stop, piece.prompt)

    def rest(self) -> Iterator[list[Piece]]:
        while len(self.free) < POOL:
            yield from self.pack()


def power_parts(pieces: list[Piece], limit: int) -> Iterator[list[Piece]]:
    """One full sequence as it is; a shorter one in parts whose sizes are powers of two, largest first."""
    waiting, total = pieces[::-1], sum(p.end - p.start for p in pieces)
    while total:
        room = limit if total >= limit else 1 << (total.bit_length() - 1)
        total -= room
        part: list[Piece] = []
        while room:
            p = waiting.pop()
            stop = min(p.end, p.start + room)
            part.append(Piece(p.key, p.ids, p.start, stop, p.prompt))
            room -= stop - p.start
            if stop < p.end:
                waiting.append(Piece(p.key, p.ids, stop, p.end, p.prompt))
        yield part


def pack_examples(
    examples: DataFrame, limits: Limits = Limits(), cut: bool = True, key_col: str = "doc_id", ids_col: str = "token_ids", prompt_tokens: Column | None = None
) -> DataFrame:
    """Sequences of packed examples: ``sequence_id``, ``token_ids`` and ``pieces``.

    ``ids_col`` holds little-endian unsigned 32-bit token ids; ``prompt_tokens``
    says how many of them come first and bear no loss (null or not given: none).
    ``pieces`` lists in order the example's key as ``key``, its ids before the
    piece as ``start``, ``length``, ``offset`` in the sequence and the example's
    ``tokens``.  Each id lies in exactly one piece.

    An example beyond a limit is cut.  With ``cut`` others are cut too, to fill
    sequences up; what stays shorter is dealt into sequences whose lengths are
    powers of two, so that padding to such lengths adds nothing.  Without it they
    stay whole.  Examples with null or no ids add nothing; rows with equal or null
    keys are separate examples; an empty table gives an empty result.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be 1 or more")
    prompt = F.lit(0) if prompt_tokens is None else F.coalesce(prompt_tokens, F.lit(0))
    source = examples.select(F.col(f"`{key_col}`").alias("key"), F.col(f"`{ids_col}`").alias("ids"), prompt.cast("long").alias("prompt"))
    key_type = source.schema["key"].dataType
    piece = StructType([StructField("key", key_type), *[StructField(c, LongType()) for c in ("start", "length", "offset", "tokens")]])
    schema = StructType([StructField("sequence_id", LongType()), StructField("token_ids", BinaryType()), StructField("pieces", ArrayType(piece))])
    listed = pa.list_(to_arrow_type(piece))

    def batch(first: int, sequences: list[list[Piece]]) -> pa.RecordBatch:
        rows = []
        for own in sequences:
            offsets = np.cumsum([0, *[p.end - p.start for p in own]]).tolist()
            rows.append([{"key": p.key, "start": p.start, "length": p.end - p.start, "offset": at, "tokens": len(p.ids) // 4} for p, at in zip(own, offsets, strict=False)])
        packed = [b"".join(p.ids[4 * p.start : 4 * p.end] for p in own) for own in sequences]
        numbers = pa.array(range(first, first + len(sequences)), pa.int64())
        return pa.RecordBatch.from_arrays([numbers, pa.array(packed, pa.binary()), pa.array(rows, listed)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, ready = Packer(limits, cut), []
        number = TaskContext.get().partitionId() * TASK_SEQUENCES

        def sequences() -> Iterator[list[Piece]]:
            for rows in batches:
                for key, ids, own_prompt in zip(*rows.columns, strict=True):
                    yield from packer.add(key.as_py(), ids.as_py() or b"", own_prompt.as_py())
            yield from packer.rest()

        for sequence in sequences():
            ready.append(sequence)
            if len(ready) == BATCH:
                yield batch(number, ready)
                number, ready = number + BATCH, []
        yield batch(number, ready)

    return source.mapInArrow(run, schema)
