"""Labelled and unlabelled web-page records, as the tab-separated files hold them.

A record has the fields ``url, urlid, boilerplate, category``, fourteen
numeric fields and, for labelled records, ``label``.  Every field arrives
wrapped in double quotes, with doubled quotes inside.  Cleaning removes every
``"`` from every field; a numeric field reading ``?`` is missing and becomes
0.0, and any other text must be a signed decimal number (plain or with an
exponent).  The label must read ``0`` or ``1``.  Records failing any rule are
quarantined with their raw fields and a reason instead of failing the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fourteen numeric fields, in file order (positions 4-17).
NUMERIC_FIELDS = [
    "link_word_ratio",
    "word_length",
    "image_ratio",
    "tag_ratio",
    "frame_ratio",
    "spelling_ratio",
    "markup_ratio",
    "link_count",
    "body_words",
    "compression",
    "front_page",
    "embed_ratio",
    "domain_link",
    "news_flag",
]
LEADING_FIELDS = ["url", "urlid", "boilerplate", "category"]
LABEL = "label"
MISSING = "?"

# A signed decimal number, plain or with an exponent: 12, -0.5, .5, 1.2e-05.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

_CORRUPT = "_malformed"


def raw_fields(labelled: bool) -> list[str]:
    return LEADING_FIELDS + NUMERIC_FIELDS + ([LABEL] if labelled else [])


def cleaned_columns(labelled: bool) -> list[str]:
    return ["url", "urlid", "category"] + NUMERIC_FIELDS + ([LABEL] if labelled else [])


def read_page_files(spark: SparkSession, path: str | list[str], labelled: bool) -> DataFrame:
    """Read tab-separated page files with an explicit all-string schema.

    One header line is dropped per file.  Quotes are not interpreted, so the
    fields keep their raw text.  A line with too few or too many fields gets
    its raw text in ``_malformed``.
    """
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in raw_fields(labelled)]
        + [T.StructField(_CORRUPT, T.StringType())]
    )
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(path)
    )


def _strip(c: str) -> Column:
    return F.translate(F.col(c).cast("string"), '"', "")


def _numeric(c: str) -> tuple[Column, Column]:
    """(value, is_bad) of a numeric field after quote removal."""
    text = _strip(c)
    ok = (text == MISSING) | text.rlike(DECIMAL_PATTERN)
    value = F.when(text == MISSING, F.lit(0.0)).otherwise(F.expr(f"try_cast(translate({c}, '\"', '') AS double)"))
    return value, ~F.coalesce(ok, F.lit(False))


class PageLoad(NamedTuple):
    """Cleaned valid records and quarantined raw records with a reason."""

    valid: DataFrame
    quarantine: DataFrame


def page_text(boilerplate: Column) -> Column:
    """Title, a space and body of a page's quoted JSON text; NULL where it isn't a JSON object."""
    json = F.replace(F.regexp_replace(boilerplate, '^"|"$', ""), F.lit('""'), F.lit('"'))
    fields = F.from_json(json, "title string, body string, _broken string", {"columnNameOfCorruptRecord": "_broken"})
    text = F.concat_ws(" ", F.coalesce(fields["title"], F.lit("")), F.coalesce(fields["body"], F.lit("")))
    return F.when(json.rlike(r"^\s*\{") & fields["_broken"].isNull(), text)


def classify_records(raw: DataFrame, labelled: bool) -> DataFrame:
    """Cleaned columns, the raw fields, the raw line if it could not be split, and ``reason`` (NULL when valid)."""
    fields = raw_fields(labelled)
    checks: list[Column] = []
    line = F.lit(None).cast("string")
    if _CORRUPT in raw.columns:
        line = F.col(_CORRUPT)
        checks.append(F.when(F.col(_CORRUPT).isNotNull(), F.lit("wrong number of fields")))
    urlid_text = _strip("urlid")
    checks.append(
        F.when(~F.coalesce(urlid_text.rlike(INTEGER_PATTERN), F.lit(False)), F.lit("unreadable urlid"))
    )
    cleaned = {
        "url": _strip("url"),
        "urlid": F.expr("try_cast(translate(cast(urlid AS string), '\"', '') AS bigint)"),
        "category": _strip("category"),
    }
    for c in NUMERIC_FIELDS:
        value, bad = _numeric(c)
        cleaned[c] = value
        checks.append(F.when(bad, F.lit(f"unreadable number in {c}")))
    if labelled:
        label_text = _strip(LABEL)
        cleaned[LABEL] = F.when(label_text == "1", F.lit(1.0)).when(label_text == "0", F.lit(0.0))
        checks.append(F.when(~F.coalesce(label_text.isin("0", "1"), F.lit(False)), F.lit("label not 0 or 1")))
    checks.append(F.when(F.col("url").isNull() | F.col("category").isNull(), F.lit("missing field")))
    reason = F.coalesce(*checks)
    return raw.select(
        *[cleaned[c].alias(c) for c in cleaned_columns(labelled)],
        *[F.col(c).cast("string").alias(f"raw_{c}") for c in fields],
        line.alias("raw_line"),
        reason.alias("reason"),
    )


def split_records(classified: DataFrame, labelled: bool) -> PageLoad:
    """Separate a ``classify_records`` result into valid and quarantined rows."""
    valid = classified.filter(F.col("reason").isNull()).select(*cleaned_columns(labelled))
    raw_cols = [c for c in classified.columns if c.startswith("raw_")]
    quarantine = classified.filter(F.col("reason").isNotNull()).select(
        *[F.col(c).alias(c[len("raw_"):]) for c in raw_cols], "reason"
    )
    return PageLoad(valid, quarantine)


def clean_pages(raw: DataFrame, labelled: bool) -> DataFrame:
    """Valid cleaned records only (lazy; nothing is written)."""
    return split_records(classify_records(raw, labelled), labelled).valid


def load_pages(raw: DataFrame, labelled: bool, output_dir: str | None = None) -> PageLoad:
    """Clean and validate raw records; optionally write both outcomes.

    With ``output_dir`` the valid rows go to ``<output_dir>/clean`` and the
    quarantined ones to ``<output_dir>/quarantine`` (Parquet).  The input is
    classified once and kept on executors (memory, then disk) for the two
    writes; the returned frames read the written tables.
    """
    classified = classify_records(raw, labelled)
    if output_dir is None:
        return split_records(classified, labelled)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = split_records(classified, labelled)
        parts.valid.write.parquet(f"{output_dir}/clean")
        parts.quarantine.write.parquet(f"{output_dir}/quarantine")
    finally:
        classified.unpersist()
    spark = raw.sparkSession
    return PageLoad(spark.read.parquet(f"{output_dir}/clean"), spark.read.parquet(f"{output_dir}/quarantine"))


def write_page_files(raw: DataFrame, path: str, labelled: bool) -> None:
    """Write raw records as tab-separated files, one header line per file."""
    (
        raw.select(*[F.col(c).cast("string") for c in raw_fields(labelled)])
        .write.option("sep", "\t")
        .option("header", "true")
        .option("quote", "\u0000")
        .option("escapeQuotes", "false")
        .csv(path)
    )
