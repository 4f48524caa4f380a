"""Explicit user-item ratings and the item catalogue.

Ratings are delivered as tab-separated lines ``user, item, rating, time``
(fields after the fourth are ignored); the catalogue as pipe-separated lines
whose first two fields are the item id and its title.  Both readers take whole
lines of text in the files' own encoding, so a line with a bad value is
quarantined as delivered, with a reason, and never fails the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.sources.pages import DECIMAL_PATTERN, INTEGER_PATTERN
from verdant.sources.text import read_lines

MAX_ID = 2147483647  # ids must fit a 32-bit signed integer for ALS
#: UTC text of a timestamp, whatever the session's time zone.
UTC_TEXT = "cast(timestampadd(MICROSECOND, unix_micros(rated_at), timestamp_ntz'1970-01-01 00:00:00') AS string)"


class RatingsLoad(NamedTuple):
    """One current rating per (user, item), and the rejected rows with a reason."""

    valid: DataFrame
    quarantine: DataFrame


def read_rating_files(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Tab-separated rating lines as ``user_id, item_id, rating, rated_at`` and the whole ``line``.

    Ids are whole numbers, ratings decimal numbers; any other text becomes NULL
    and is then quarantined, with its line, by :func:`classify_ratings`.  The time
    is UTC text such as ``2026-03-08 02:30:00.5``, epoch seconds or empty.
    """
    fields = F.split("line", "\t")

    def number(i: int, pattern: str, kind: str) -> Column:
        return F.when(F.get(fields, F.lit(i)).rlike(pattern), F.get(fields, F.lit(i))).try_cast(kind)

    rating, time = number(2, DECIMAL_PATTERN, "double"), F.get(fields, F.lit(3))
    return read_lines(spark, path, encoding).select(
        number(0, INTEGER_PATTERN, "bigint").alias("user_id"),
        number(1, INTEGER_PATTERN, "bigint").alias("item_id"),
        F.when(F.abs(rating) < float("inf"), rating).alias("rating"),
        F.coalesce(
            F.timestamp_seconds(number(3, r"^-?\d{1,11}$", "bigint")), F.concat(time, F.lit("+00:00")).try_cast("timestamp")
        ).alias("rated_at"),
        "line",
    )


def write_rating_files(ratings: DataFrame, path: str) -> None:
    """Write ratings as tab-separated lines (NULLs as empty fields)."""
    ratings.select(
        F.concat_ws(
            "\t",
            F.coalesce(F.col("user_id").cast("string"), F.lit("")),
            F.coalesce(F.col("item_id").cast("string"), F.lit("")),
            F.coalesce(F.col("rating").cast("string"), F.lit("")),
            F.coalesce(F.expr(UTC_TEXT), F.lit("")),
        ).alias("value")
    ).write.text(path)


def classify_ratings(raw: DataFrame) -> DataFrame:
    """Raw ratings, with their ``line`` where there is one, and ``reason``: NULL when the row is usable."""
    def in_range(c: str):
        return F.col(c).isNotNull() & F.col(c).between(1, MAX_ID)

    reason = F.coalesce(
        F.when(~in_range("user_id"), F.lit("user_id missing or outside 1..2147483647")),
        F.when(~in_range("item_id"), F.lit("item_id missing or outside 1..2147483647")),
        F.when(F.col("rating").isNull(), F.lit("unreadable rating")),
    )
    line = [c for c in raw.columns if c == "line"]
    return raw.select("user_id", "item_id", "rating", "rated_at", *line, reason.alias("reason"))


def current_ratings(valid_rows: DataFrame) -> DataFrame:
    """Keep one rating per (user, item): the latest, then the higher rating.

    A NULL time counts as earliest.  The pick is a ``max`` over a struct, so it
    aggregates partially on the map side: a (user, item) pair re-rated many
    times, or an item holding a large share of all rows, never gathers its raw
    rows in one task.
    """
    pick = F.max(
        F.struct(
            F.col("rated_at").isNotNull().alias("has_time"),
            F.col("rated_at").alias("rated_at"),
            F.col("rating").alias("rating"),
        )
    ).alias("pick")
    return (
        valid_rows.groupBy("user_id", "item_id")
        .agg(pick)
        .select(
            F.col("user_id").cast("int").alias("user_id"),
            F.col("item_id").cast("int").alias("item_id"),
            F.col("pick.rating").cast("double").alias("rating"),
            F.col("pick.rated_at").alias("rated_at"),
        )
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Valid, de-duplicated ratings (lazy)."""
    return current_ratings(classify_ratings(raw).filter(F.col("reason").isNull()))


def load_ratings(raw: DataFrame, output_dir: str | None = None) -> RatingsLoad:
    """Clean ratings; with ``output_dir`` write ``clean`` and ``quarantine`` tables."""
    classified = classify_ratings(raw)
    if output_dir is None:
        valid = current_ratings(classified.filter(F.col("reason").isNull()))
        return RatingsLoad(valid, classified.filter(F.col("reason").isNotNull()))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current_ratings(classified.filter(F.col("reason").isNull())).write.parquet(f"{output_dir}/clean")
        classified.filter(F.col("reason").isNotNull()).write.parquet(f"{output_dir}/quarantine")
    finally:
        classified.unpersist()
    spark = raw.sparkSession
    return RatingsLoad(spark.read.parquet(f"{output_dir}/clean"), spark.read.parquet(f"{output_dir}/quarantine"))


# ---------------------------------------------------------------- catalogue


def read_catalog_files(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Pipe-separated catalogue lines as ``item_id, title`` and the whole ``line``; other fields are ignored."""
    fields = F.split("line", r"\|")
    item = F.get(fields, F.lit(0))
    return read_lines(spark, path, encoding).select(
        F.when(item.rlike(INTEGER_PATTERN), item).try_cast("bigint").alias("item_id"),
        F.nullif(F.get(fields, F.lit(1)), F.lit("")).alias("title"),
        "line",
    )


def write_catalog_files(catalog: DataFrame, path: str) -> None:
    """Write catalogue rows as ``id|title|release date|genres`` lines."""
    catalog.select(
        F.concat_ws(
            "|",
            F.col("item_id").cast("string"),
            F.coalesce(F.col("title"), F.lit("")),
            F.coalesce(F.col("release_date"), F.lit("")),
            F.array_join(F.col("genres"), ","),
        ).alias("value")
    ).write.text(path)


def classify_catalog(raw: DataFrame) -> DataFrame:
    """Catalogue rows with ``reason``: the id must be an integer in 1..2^31-1."""
    ok = F.col("item_id").isNotNull() & F.col("item_id").between(1, MAX_ID)
    return raw.withColumn("reason", F.when(~ok, F.lit("item id is not a 32-bit integer")))


def one_title_per_item(rows: DataFrame) -> DataFrame:
    """Greatest non-NULL title per id (code point order), NULL if it has none."""
    return rows.groupBy("item_id").agg(F.max("title").alias("title")).select(
        F.col("item_id").cast("int").alias("item_id"), "title"
    )


def clean_catalog(raw: DataFrame) -> DataFrame:
    """One title per valid item id (lazy)."""
    return one_title_per_item(classify_catalog(raw).filter(F.col("reason").isNull()))


def load_catalog(raw: DataFrame, output_dir: str | None = None) -> RatingsLoad:
    """Clean the catalogue; with ``output_dir`` write ``clean`` and ``quarantine``."""
    classified = classify_catalog(raw)
    valid = one_title_per_item(classified.filter(F.col("reason").isNull()))
    bad = classified.filter(F.col("reason").isNotNull())
    if output_dir is None:
        return RatingsLoad(valid, bad)
    valid.write.parquet(f"{output_dir}/clean")
    bad.write.parquet(f"{output_dir}/quarantine")
    spark = raw.sparkSession
    return RatingsLoad(spark.read.parquet(f"{output_dir}/clean"), spark.read.parquet(f"{output_dir}/quarantine"))
