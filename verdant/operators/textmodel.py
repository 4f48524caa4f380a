"""Two-class naive Bayes over words, kept as a table of each word's log odds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.lookup import attach
from verdant.session import cut_lineage


def fit(texts: DataFrame) -> DataFrame:
    """``word, log_odds`` for class 1 against class 0; the row without a word holds the classes' own odds.

    ``texts`` has ``words``, an array or NULL, and ``label``, 1.0 or 0.0.  Counts are
    smoothed by 1, both of words and of rows.
    """
    rows = texts.groupBy("label").count().collect()
    n = {int(r["label"]): r["count"] for r in rows}
    one = F.col("label") == 1.0
    words = texts.select("label", F.explode("words").alias("word")).groupBy("word")
    counts = cut_lineage(words.agg(F.count_if(one).alias("n1"), F.count_if(~one).alias("n0")))
    total = counts.agg(F.coalesce(F.sum("n1"), F.lit(0)).alias("n1"), F.coalesce(F.sum("n0"), F.lit(0)).alias("n0"), F.count(F.lit(1)).alias("words")).first()
    shift = math.log((total.n0 + total.words) / (total.n1 + total.words)) if total.words else 0.0
    weights = counts.select("word", (F.log((F.col("n1") + 1) / (F.col("n0") + 1)) + shift).alias("log_odds"))
    prior = math.log((n.get(1, 0) + 1) / (n.get(0, 0) + 1))
    return texts.sparkSession.createDataFrame([(None, prior)], "word string, log_odds double").unionByName(weights)


def score(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``texts`` without ``words`` but with ``log_odds``: above 0 means class 1.

    Words that the model doesn't know count for nothing; a text without words gets
    the classes' own odds.  Every row is scored, repeats included.
    """
    prior = model.where("word IS NULL").first()["log_odds"]
    kept = [c for c in texts.columns if c != "words"]
    rows = cut_lineage(texts.withColumn("_row", F.monotonically_increasing_id()))
    words = rows.select("_row", *kept, F.explode_outer("words").alias("word")).groupBy("_row", *kept, "word").agg(F.count(F.lit(1)).alias("_n"))
    weighed = attach(words, model.where("word IS NOT NULL"), "word").groupBy("_row", *kept)
    return weighed.agg((F.coalesce(F.sum(F.col("_n") * F.col("log_odds")), F.lit(0.0)) + prior).alias("log_odds")).drop("_row")
