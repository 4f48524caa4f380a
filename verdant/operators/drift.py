"""How far the distributions of two tables' fields lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import cut_lineage


def _value_counts(left: DataFrame, right: DataFrame, fields: list[str]) -> DataFrame:
    """``field, value, a, b``: how often each value, NULL included, occurs in either table."""

    def long(df: DataFrame, a: int) -> DataFrame:
        own = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in fields])))
        return own.select("*", F.lit(a).alias("a"), F.lit(1 - a).alias("b"))

    return cut_lineage(long(left, 1).unionByName(long(right, 0)).groupBy("field", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))


def _present(counts: DataFrame) -> DataFrame:
    """Per field the rows with a value and all rows of both tables."""
    return counts.groupBy("field").agg(
        *[F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(c))), F.lit(0)).alias(f"{c}_with") for c in "ab"], *[F.sum(c).alias(f"{c}_all") for c in "ab"]
    )


def _running_counts(counts: DataFrame) -> DataFrame:
    """``field, a, b``: the values up to each value in either table.

    Values are sorted over all tasks; each task adds up its own, and what the tasks
    before it hold is added from a table with one row for each task and field.
    """
    parts = counts.where("value IS NOT NULL").repartitionByRange("field", "value").withColumn("part", F.spark_partition_id())
    parts = cut_lineage(parts)
    before = Window.partitionBy("field").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("field", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    offsets = sums.select("field", "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    within = Window.partitionBy("part", "field").orderBy("value")
    running = parts.select("field", "part", *[F.sum(c).over(within).alias(c) for c in "ab"])
    return running.join(F.broadcast(offsets), ["field", "part"]).select("field", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in "ab"])


def field_drift(left: DataFrame, right: DataFrame, numeric: list[str], categories: list[str]) -> DataFrame:
    """``field, missing_left, missing_right, distance`` for each field; NULL counts as missing.

    The distance of numeric fields is the greatest difference between the two
    cumulative distributions, that of categories half the sum of differences
    between their shares.  It lies within 0 and 1, and is NULL where a table has no
    value.  A table without rows has no share of missing values.
    """
    apart = F.abs(F.col("a") / F.col("a_with") - F.col("b") / F.col("b_with"))
    names = left.sparkSession.createDataFrame([(c,) for c in [*categories, *numeric]], "field string")
    out = []
    for fields, spread, distance in ((categories, lambda x: x.where("value IS NOT NULL"), F.sum(apart) / 2), (numeric, _running_counts, F.max(apart))):
        counts = _value_counts(left, right, fields)
        present = _present(counts)
        distances = spread(counts).join(F.broadcast(present.where("a_with > 0 AND b_with > 0")), "field").groupBy("field").agg(distance.alias("distance"))
        out.append(present.join(distances, "field", "left"))
    missing = [F.when(F.col(f"{c}_all") > 0, 1 - F.col(f"{c}_with") / F.col(f"{c}_all")).alias(name) for c, name in (("a", "missing_left"), ("b", "missing_right"))]
    return names.join(out[0].unionByName(out[1]), "field", "left").select("field", *missing, "distance")
