"""The words that set each document of a collection apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.tokens import letter_words
from verdant.operators.lookup import attach
from verdant.session import cut_lineage


def keywords(lines: DataFrame, k: int = 10, group_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """``group_col, rank, word, n_in_file, n_files, weight``: each file's ``k`` heaviest words.

    A word weighs its occurrences in the file times ``ln(files / files that hold
    it)``, rounded to 9 decimals; ties go to the lower code points.  Words with
    weight 0, such as those in every file, are left out.

    Lines are counted by file and word before any shuffle, words that most files
    hold don't pile up in one task, and tasks pass on only a file's best words.
    """
    files = lines.agg(F.count_distinct(group_col)).first()[0]
    words = lines.select(group_col, F.explode(letter_words(F.col(line_col))).alias("word"))
    counts = cut_lineage(words.groupBy(group_col, "word").agg(F.count(F.lit(1)).alias("n_in_file")))
    spread = cut_lineage(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")))
    weight = F.round(F.col("n_in_file") * F.log(F.lit(float(files)) / F.col("n_files")), 9)
    weighed = attach(counts, spread, "word").withColumn("weight", weight).where("weight > 0")
    order = Window.partitionBy(group_col).orderBy(F.desc("weight"), "word")
    return weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(group_col, "rank", "word", "n_in_file", "n_files", "weight")
