"""Find near-duplicate embeddings among vectors with the same label.

Equal vectors are one class.  Random hyperplanes give every class one bit each;
the bits of a table form its bucket, and classes that share a bucket in any of
several tables are compared exactly, in double precision.  A pair is counted in
the first table where it meets, so links need no list of pairs: each bucket
returns sums per class and the few edges that connect its members.  A bucket
with many members is compared in blocks, each pair of blocks a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from verdant.llm.components import connected_components
from verdant.session import cut_lineage

#: Classes of a bucket that one task compares with as many others.
BLOCK = 1_024
#: Bucket rows that one group of a task holds, about.
CELL_ROWS = 4_096
#: The chance that a pair right at the threshold shares no bucket.
MISSED = 1e-6


def plan_tables(n: int, threshold: float) -> tuple[int, int]:
    """Bits per table, so that unlike vectors are spread thin, and tables, so that links are found."""
    bits = max(8, min(40, math.ceil(math.log2(max(n, 1))) - 2))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-same))


def unit_vectors(vectors: list) -> np.ndarray:
    """Rows of length one, in double precision."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hyperplane_codes(classes: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """``codes``: the bucket of each class in every table."""
    schema = StructType([*classes.schema.fields, StructField("codes", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, tables), np.int64)
            vectors = [np.asarray(x) for x in batch.column("vector").to_pylist()]
            lengths = np.array([len(x) for x in vectors])
            for n in np.unique(lengths):  # vectors of different lengths never share a bucket
                own = np.flatnonzero(lengths == n)
                planes = np.random.default_rng([seed, int(n)]).standard_normal((int(n), tables * bits))
                sides = (unit_vectors([vectors[i] for i in own]) @ planes > 0).reshape(len(own), tables, bits)
                codes[own] = sides @ (1 << np.arange(bits, dtype=np.int64)) + (int(n) << 42)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], names=schema.names)

    return classes.mapInArrow(run, schema)


def spanning_pairs(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (row, column) of a link matrix that connect whatever its links connect, fewer than rows and columns."""
    pairs = []
    rows, cols = linked.any(1), np.ones(linked.shape[1], bool)
    while rows.any():
        front = np.array([int(rows.argmax())])
        rows[front] = False
        while len(front):
            new = np.flatnonzero(linked[front].any(0) & cols)
            pairs += zip(front[linked[front][:, new].argmax(0)].tolist(), new.tolist(), strict=True)
            cols[new] = False
            front = np.flatnonzero(linked[:, new].any(1) & rows)
            pairs += zip(front.tolist(), new[linked[front][:, new].argmax(1)].tolist(), strict=True) if len(front) else ()
            rows[front] = False
    return pairs


def compare_cell(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the members of each bucket: a sum per class, and edges that connect them."""
    cell = cell.sort_values(["bucket", "i", "j", "part"])
    lengths = cell["vector"].map(len).to_numpy()
    units = np.zeros((len(cell), lengths.max()))
    for n in np.unique(lengths):
        units[lengths == n, :n] = unit_vectors(cell["vector"][lengths == n].tolist())
    codes, ids, copies = np.stack(cell["codes"].tolist()), cell["class_id"].to_numpy(), cell["copies"].to_numpy()
    keys, parts, tables = cell[["bucket", "i", "j"]].to_numpy(), cell["part"].to_numpy(), cell["table"].to_numpy()
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
    sums, edges = [], []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(cell)], strict=True):
        _, i, j = keys[start]
        a = b = slice(start, end)
        if i != j:
            middle = start + int(np.searchsorted(parts[start:end], j))
            a, b = slice(start, middle), slice(middle, end)
        linked = units[a] @ units[b].T >= threshold
        if i == j:
            np.fill_diagonal(linked, False)
        for t in range(int(tables[start])):  # counted in an earlier table
            if not linked.any():
                break
            linked &= codes[a, t][:, None] != codes[b, t][None, :]
        if linked.any():
            sums += zip(ids[a].tolist(), (linked @ copies[b]).tolist(), strict=True)
            if i != j:
                sums += zip(ids[b].tolist(), (linked.T @ copies[a]).tolist(), strict=True)
            edges += [(int(ids[a][x]), int(ids[b][y])) for x, y in spanning_pairs(linked)]
    rows = [(x, None, n) for x, n in sums if n] + [(x, y, 0) for x, y in edges]
    return pd.DataFrame(rows, columns=["a", "b", "n"]).astype({"a": "Int64", "b": "Int64", "n": "int64"})


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    seed: int = 7,
) -> DataFrame:
    """Per vector ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and not null and their cosine
    reaches ``threshold``.  Null, empty and zero vectors and those with null or
    non-finite components link with nothing.  ``component_id`` is the smallest id
    reachable by links; the vector that bears it is kept.  A row without an id is
    returned without a component.
    """
    v = F.col(vector_col)
    kind = vectors.schema[vector_col].dataType.elementType.simpleString()
    finite = F.coalesce(F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))
    usable = finite & F.exists(v, lambda x: x != 0) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
    # -0.0 + 0 is 0.0, so that equal vectors are one key
    key = F.when(usable, F.transform(v, lambda x: (x + F.lit(0).cast(kind)).cast(kind)))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), key.alias("vector"))
    classes = cut_lineage(rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")))
    bits, tables = plan_tables(classes.count(), threshold)
    coded = cut_lineage(hyperplane_codes(classes, bits, tables, seed))

    placed = coded.select("class_id", "label", F.posexplode("codes").alias("table", "code"))
    placed = placed.select("class_id", "table", F.xxhash64("label", "table", "code").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / BLOCK).alias("parts"))
    members = placed.join(shared, "bucket").withColumn("part", F.pmod(F.xxhash64("class_id"), F.col("parts")))
    others = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    paired = others.select("bucket", "table", "class_id", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    cells = max(1, paired.count() // CELL_ROWS)
    full = paired.join(coded, "class_id").withColumn("cell", F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(cells)))
    found = cut_lineage(full.groupBy("cell").applyInPandas(lambda x: compare_cell(x, threshold), "a long, b long, n long"))

    links = found.where("b IS NULL").groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "class_id")
    known = classes.join(links, "class_id", "left").join(groups, "class_id", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"),
    )
    joined = rows.join(known, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
