"""Connected components of a graph given as edges, for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import cut_lineage


#: Edges (16 bytes each) that one task connects by itself; more take the distributed steps.
TASK_EDGES = 1_000_000


def union_edges(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Connect all edges of a partition, each tree rooted in its smallest node."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    for part in parts:
        for a, b in zip(part["a"].tolist(), part["b"].tolist(), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    yield pd.DataFrame({"node": list(root), "component": [find(x) for x in list(root)]}, dtype="int64")


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Up to ``task_edges`` edges are connected by one task.  With more, each step points the larger neighbours of every node to the smallest one,
    then every node and its smaller neighbours to the smallest of those.  The
    number of steps grows with the logarithm of the graph's diameter.  Minima are
    taken before each shuffle, and the joins are plain ones that Spark splits
    where a node has very many neighbours.
    """
    own = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    if own.count() <= task_edges:
        return cut_lineage(own.coalesce(1).mapInPandas(union_edges, "node long, component long"))
    before = None
    while True:
        both = own.union(own.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").union(smallest.select("a", F.col("low").alias("b"))).distinct()
        own = cut_lineage(small)
        # exact sums: the edges only ever change to smaller ends
        state = own.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return own.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
