"""Items alike in who rated them and how: the cosine of their rating vectors over all users.

The sums of rating products come from each user's own list of ratings: every pair
in it adds one product.  Tasks add products up before the shuffle, so what travels
is at most one row per task and pair of items, however many users rated both.  The
pairs of a user with a very long list are dealt over several tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tasks get this module by value, so it need not be installed where they run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pairs of one user that a task takes at a time; a longer list is dealt into parts.
USER_PAIRS = 4_000_000
#: Pairs that a task holds before it adds up their products.
HELD_PAIRS = 4_000_000
#: Pairs of all users' lists for each task, about: longer tables get more tasks, not larger ones.
TASK_PAIRS = 4_000_000


def pair_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, dot`` with ``a < b``, added up within the task, from lists of ``item, rating`` in order of item."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def added_up() -> pa.RecordBatch:
        keys, index = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        dot = np.bincount(index, np.concatenate([p for _, p in held]), len(keys))
        columns = [pa.array(x) for x in ((keys >> 32).astype(np.int32), (keys & 0xFFFFFFFF).astype(np.int32), dot)]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "dot"])

    for batch in batches:
        items, ratings, part, parts = batch.columns
        ends, item, rating = items.offsets.to_numpy(), items.values.to_numpy().astype(np.int64), ratings.values.to_numpy()
        for start, end, p, n in zip(ends[:-1].tolist(), ends[1:].tolist(), part.to_pylist(), parts.to_pylist(), strict=True):
            own, r = item[start:end], rating[start:end]
            first = np.arange(p, end - start, n)
            a = np.repeat(first, end - start - 1 - first)
            b = np.arange(len(a)) - np.repeat(np.cumsum(end - start - 1 - first) - (end - start - 1 - first), end - start - 1 - first) + a + 1
            held.append((own[a] << 32 | own[b], r[a] * r[b]))
            size += len(a)
            if size >= HELD_PAIRS:
                yield added_up()
                held, size = [], 0
    if size:
        yield added_up()


def most_similar_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, similar_item_id, similarity``: the ``k`` most similar items that share a user.

    ``ratings`` has one ``rating`` per ``user_id`` and ``item_id``.  A missing rating
    counts as 0.  Similarities are rounded to 9 decimals; ties go to the lower id.
    An item that shares no user with another has no rows.
    """
    lists = ratings.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("item_id", F.col("rating").cast("double").alias("rating")))).alias("own"))
    n = F.size("own").cast("long")
    parts = (F.lit(1) + F.floor(n * n / (2 * USER_PAIRS))).cast("long")
    # Items lead to more pairs than rows: spread users, and the parts of one user, over all tasks.
    dealt = lists.where(n > 1).select("user_id", F.col("own.item_id").alias("items"), F.col("own.rating").alias("ratings"), parts.alias("parts"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = ratings.groupBy("user_id").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    n_tasks = max(ratings.sparkSession.sparkContext.defaultParallelism * 2, int(pairs // TASK_PAIRS))
    spread = dealt.repartition(n_tasks, "user_id", "part")
    products = spread.select("items", "ratings", "part", "parts").mapInArrow(pair_products, "a int, b int, dot double")
    dots = products.repartition(n_tasks, "a", "b").groupBy("a", "b").agg(F.sum("dot").alias("dot"))

    norms = ratings.groupBy("item_id").agg(F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    both = dots.repartition(n_tasks, "a").join(norms.toDF("a", "of_a"), "a").repartition(n_tasks, "b").join(norms.toDF("b", "of_b"), "b").where("of_a > 0 AND of_b > 0")
    cosine = both.select("a", "b", F.round(F.least(F.col("dot") / F.sqrt(F.col("of_a") * F.col("of_b")), F.lit(1.0)), 9).alias("similarity"))
    sides = F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("similar_item_id")), F.struct(F.col("b").alias("item_id"), F.col("a").alias("similar_item_id")))
    directed = cosine.select(F.inline(sides), "similarity").repartition(n_tasks, "item_id")
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_item_id")
    return directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "similar_item_id", "similarity")
