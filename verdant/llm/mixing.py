"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it.  Among
all rates that give each source its target of words, those closest to one (in
relative entropy) are exponentially tilted: ``rate = min(cap, exp(x * t))`` with
one multiplier ``t`` per source and ``x = size / (size + mean size)``.  Dividing
by the size bounds the tilt, so a source that must shrink keeps long documents
too.  The multipliers solve a convex dual; Newton steps find them for all
sources at once from sums over a table of (source, size, documents).  Rates are
then rounded to whole copies, carrying the error from document to document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.texts import WORD
from verdant.session import cut_lineage

#: Documents rounded together; more are dealt into groups by a hash.
GROUP_DOCS = 512
#: Sources (about 100 bytes each) that are sent to every task; more are shuffled, each in SHARES parts.
BROADCAST_SOURCES, SHARES = 200_000, 64
STEPS = 60
TOLERANCE = 1e-5


def source_targets(sizes: DataFrame, cycle: Sequence[float], cap: float) -> DataFrame:
    """Each source's ``source_size`` and ``target`` words.

    Sources in code point order, null last, take the weights of ``cycle`` in
    turn and share all words.  A target ends at ``cap`` times the source's own
    size; the excess goes to the others by weight.  Sources that are full are
    those with the lowest size per weight, so running sums find the split.
    One row per source passes through one task.
    """
    weights = F.array(*[F.lit(float(x)) for x in cycle])
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.withColumn("weight", F.element_at(weights, (turn % len(cycle) + 1).cast("int")))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = ranked.withColumn("level", level).withColumn("full", cap * F.col("source_size") < F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), cap * F.col("source_size")).otherwise(shared * F.col("weight"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def tilted(t: Column, size: Column, mean: Column, cap: float) -> tuple[Column, Column]:
    """A document's bounded size ``x`` and its rate at multiplier ``t``."""
    x = size / F.greatest(size + mean, F.lit(1.0))
    return x, F.exp(F.least(x * t, F.lit(math.log(cap))))


def solve_tilts(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """The multiplier of each source: where the dual's gradient, words due less words given, is zero.

    The words a source gives grow with its multiplier almost exponentially, so
    the Newton steps are taken on their logarithm.  Every step also narrows a
    bracket around the solution; one that would leave it halves it instead.
    """
    means = sizes.groupBy(F.col("source").alias("_source")).agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    ratio = F.try_divide(F.col("target"), F.col("source_size"))
    top = (1 + F.col("mean")) * math.log(cap) + 1  # there even a document of one word reaches the cap
    start = F.when(ratio >= cap * (1 - 1e-9), top).when(ratio > 0, F.log(ratio) * 1.3).otherwise(0.0)
    state = targets.join(means, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    state = cut_lineage(state.withColumns({"t": start, "low": F.lit(-1e4), "high": top}))
    for _ in range(STEPS):
        own = state.join(sizes.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        x, rate = tilted(F.col("t"), F.col("size"), F.col("mean"), cap)
        words = F.col("size") * F.col("n") * rate
        sums = own.groupBy(*state.columns).agg(F.sum(words).alias("got"), F.sum(F.when(rate < cap * (1 - 1e-12), words * x).otherwise(0.0)).alias("slope"))
        over = F.col("got") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("t")), F.when(over, F.col("t")).otherwise(F.col("high"))
        step = F.col("t") - F.try_divide(F.col("got"), F.col("slope")) * F.log(F.try_divide(F.col("got"), F.col("target")))
        done = F.abs(F.col("got") - F.col("target")) <= TOLERANCE * F.col("target")
        stepped = F.when(done, F.col("t")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        moved = sums.select("source", "source_size", "target", "mean", stepped.alias("t"), low.alias("low"), high.alias("high"), done.alias("done"))
        state = cut_lineage(moved)
        if not state.where("not done").head(1):
            break
        state = state.drop("done")
    return state.select("source", "source_size", "target", "mean", "t")


def round_copies(rates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whole copies of documents given from the largest to the smallest.

    Each takes its rate rounded down or up, whichever keeps the words taken so
    far closer to those due.
    """
    copies, error = np.zeros(len(rates), np.int64), 0.0
    for i, (rate, size) in enumerate(zip(rates.tolist(), sizes.tolist(), strict=True)):
        due = error + rate * size
        low = math.floor(rate + 1e-9)
        copies[i] = low + (rate > low + 1e-9 and due - low * size > size / 2)
        error = due - copies[i] * size
    return copies


def join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their ``source`` in ``sources``, no task getting all rows of a large one."""
    same = F.col("source").eqNullSafe(F.col("_source"))
    if sources.count() <= BROADCAST_SOURCES:
        return rows.join(F.broadcast(sources), same)
    copies = sources.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return rows.withColumn("_own", F.pmod(F.xxhash64("doc_id", "size"), F.lit(SHARES))).join(copies, same & (F.col("_own") == F.col("_share")))


def mix_sources(
    docs: DataFrame,
    cycle: Sequence[float] = (1, 2, 3),
    cap: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    key_col: str | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words due to
    its source), ``rate`` and ``copies``, at most ``cap``.  A null source is a source; a
    null text has no words.  A document without words is taken once.  Rows that
    repeat are mixed like any other.  The same rows give the same copies.
    ``key_col``, a number of its own for each row, comes back with the result and
    tells rows without an id or with a repeated one apart.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    key = [key_col] if key_col else []
    sized = cut_lineage(docs.select(*key, F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")))
    sizes = cut_lineage(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    targets = source_targets(sizes, cycle, cap)
    tilts = solve_tilts(sizes, targets, cap)
    groups = sizes.groupBy("source").agg(F.ceil(F.sum("n") / GROUP_DOCS).alias("groups"))
    known = tilts.join(groups, tilts["source"].eqNullSafe(groups["source"])).select(tilts["source"].alias("_source"), "source_size", "target", "mean", "t", "groups")
    _, rate = tilted(F.col("t"), F.col("size"), F.col("mean"), cap)
    rated = join_sources(sized, cut_lineage(known)).select(
        *key, "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate"),
        F.pmod(F.xxhash64(F.coalesce("doc_id", *key)), F.col("groups")).alias("part"),
    )

    def take(group: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((*[group[c] for c in key], group["doc_id"].fillna(-1), -group["size"]))
        group = group.iloc[order]
        return group.drop(columns="part").assign(copies=round_copies(group["rate"].to_numpy(), group["size"].to_numpy()))

    schema = rated.drop("part").schema.add("copies", "long")
    return rated.groupBy("source", "part").applyInPandas(take, schema)
