"""Word counting over a table of text lines.

Every operator takes a DataFrame with a string ``line`` column and stays in
built-in column expressions, so the whole chain runs inside whole-stage
codegen.  Counting aggregates partially on the map side before the shuffle,
which keeps very frequent words (``the`` is about a tenth of all tokens) from
piling up in one reducer: each map task ships one partial count per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.tokens import split_tokens

# log2 of the bucket count of the HyperLogLog sketches behind approximate
# distinct counts: 2^16 buckets give a relative standard error near 0.4%.
HLL_LG_K = 16


def tokenize_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per token: ``line_id``, 0-based ``position``, ``token``."""
    return lines.select(
        F.col(id_col).alias("line_id"),
        F.posexplode(split_tokens(F.col(line_col))).alias("position", "token"),
    )


def tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``word`` row per token occurrence (no positions)."""
    return lines.select(F.explode(split_tokens(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word string, count bigint``: occurrences of each distinct token."""
    return tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Render counts as the text lines ``(word,count)`` of the word-count output."""
    return counts.select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("count").cast("string"), F.lit(")")).alias("line")
    )


def text_profile(lines: DataFrame) -> DataFrame:
    """Lines, files, tokens, distinct words, empty tokens and blank lines, one row.

    One scan: each line explodes into its tokens (``explode_outer`` keeps lines
    without tokens as one NULL row), so line-level and token-level counts come
    from the same aggregate.
    """
    exploded = lines.select(
        "file_name",
        F.posexplode_outer(split_tokens(F.col("line"))).alias("position", "token"),
    )
    first_row_of_line = F.col("position").isNull() | (F.col("position") == 0)
    return exploded.agg(
        F.count_if(first_row_of_line).cast("bigint").alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.count("token").alias("n_tokens"),
        F.count_distinct("token").alias("n_words"),
        F.count_if(F.col("token") == "").cast("bigint").alias("n_empty_tokens"),
        F.count_if(F.col("position").isNull()).cast("bigint").alias("n_blank_lines"),
    )


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """HyperLogLog estimate of the distinct values of ``col``.

    The sketch is a compact binary aggregation buffer merged across tasks, so
    the estimate costs one pass and no shuffle of the values themselves.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def vocabulary_size_approx(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact token count and a HyperLogLog estimate of the distinct words."""
    agg = tokens(lines).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        approx_distinct("word", lg_k).alias("approx"),
    )
    return agg.select("n_tokens", F.least("approx", "n_tokens").alias("n_words_approx"))
