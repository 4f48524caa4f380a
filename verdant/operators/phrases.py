"""Neighbouring words that stand together far more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.tokens import letter_words
from verdant.operators.lookup import attach
from verdant.session import cut_lineage

#: The 0.1% point of the chi-squared distribution with one degree of freedom.
LEAST_SCORE = 10.83


def _cell(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """A cell's part of the log-likelihood ratio."""
    expected = row.cast("double") * column / total
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def phrases(lines: DataFrame, min_count: int = 5, line_col: str = "line") -> DataFrame:
    """``first_word, second_word, n_together, n_first, n_second, score``: pairs of neighbouring words that attract each other.

    Pairs are counted within a line, lower-cased.  ``n_first`` and ``n_second``
    count all pairs with that first or second word, and ``score`` is the
    log-likelihood ratio of the 2 x 2 table that these counts form.  Pairs that
    occur less than ``min_count`` times, or not more often than chance, are left out.
    Empty and null lines hold no pairs.

    Pairs are counted before any shuffle, and the counts of a frequent word are sent
    to its pairs, which stay spread over all tasks.
    """
    words = lines.select(letter_words(F.col(line_col)).alias("w")).where(F.size("w") > 1)
    neighbours = F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("first_word"), F.slice("w", 2, F.size("w") - 1).alias("second_word"))
    pairs = cut_lineage(words.select(F.inline(neighbours)).toDF("first_word", "second_word").groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n_together")))
    total = F.lit(pairs.agg(F.sum("n_together")).first()[0] or 0)
    found = pairs.where(F.col("n_together") >= min_count)
    for word, count in (("first_word", "n_first"), ("second_word", "n_second")):
        found = attach(found, cut_lineage(pairs.groupBy(word).agg(F.sum("n_together").alias(count))), word)
    both, first, second = F.col("n_together"), F.col("n_first"), F.col("n_second")
    score = 2 * (
        _cell(both, first, second, total)
        + _cell(first - both, first, total - second, total)
        + _cell(second - both, total - first, second, total)
        + _cell(total - first - second + both, total - first, total - second, total)
    )
    above_chance = both.cast("decimal(38,0)") * total > first.cast("decimal(38,0)") * second
    return found.where(above_chance).select("first_word", "second_word", "n_together", "n_first", "n_second", score.alias("score")).where(F.col("score") >= LEAST_SCORE)
