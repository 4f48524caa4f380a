"""Run a function over the texts of a DataFrame, batch by batch, in Arrow form."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: ASCII white space; everything else belongs to a word.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
#: Text handled at once inside a task: bounds the working arrays built from it.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int = -1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text (one row at least)."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    for start, end in zip(starts, np.r_[starts[1:], len(group)], strict=True):
        yield batch.slice(int(start), int(end - start))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each begins and the last ends."""
    flat = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def with_text_columns(
    docs: DataFrame,
    fields: Sequence[StructField],
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append to ``docs`` columns that ``compute`` derives from its texts.

    ``compute`` gets the texts of a slice of rows (nulls as empty strings) and
    returns one Arrow array per field.  ``keep`` names the columns of ``docs``
    to return, all by default; a column that bears a result's name is replaced.
    """
    made = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in made]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    schema = StructType([source.schema[i] for i in range(len(kept))] + list(fields))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker needed
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *compute(part.column(part.num_columns - 1))], names=names)

    return source.mapInArrow(run, schema)
