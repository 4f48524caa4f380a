"""Recommendation from explicit ratings: cleaning, profiling, ALS and top-k.

Queries read the ``ratings`` and ``item_catalog`` tables.  The ``*_job``
functions do the same work from the delivered files (tab-separated rating
lines, pipe-separated catalogue lines) and write every table they produce.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.splits import TEST, TRAIN, VALIDATION, split_name
from verdant.operators import factorization as als
from verdant.operators.lookup import attach
from verdant.operators.similarity import most_similar_items
from verdant.operators.trials import best_trial, grid
from verdant.operators.words import approx_distinct
from verdant.session import cut_lineage, run_dir
from verdant.sources import ratings as src
from verdant.sources.tables import read_table

SEED = 42
RANK, ITERATIONS, LAMBDA = 5, 10, 0.1  # the serving model
USER, ITEM, TOP_K = 196, 100, 10  # default single-user and single-item requests
# Tuning grid: rank x iterations x lambda (last fastest).
TUNE_RANKS = [7, 9, 11]
TUNE_ITERATIONS = [10, 15, 20]
TUNE_LAMBDAS = [0.01, 0.05, 0.1]
# Ratings before this instant train the item-mean baseline; later ones test it.
BASELINE_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.clean_ratings(read_table(spark, tables_dir, "ratings"))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.clean_catalog(read_table(spark, tables_dir, "item_catalog").select("item_id", "title"))


def with_split(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    key = F.concat_ws(":", F.col("user_id").cast("string"), F.col("item_id").cast("string"))
    return ratings.withColumn("split", split_name(key, seed))


# ------------------------------------------------------------- loading


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rating per (user, item); writes clean and quarantine tables."""
    out = run_dir(spark, "load_ratings")
    return src.load_ratings(read_table(spark, tables_dir, "ratings"), out).valid


def load_rating_files_job(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Read tab-separated rating lines; write ``clean`` and ``quarantine``; return the clean ratings."""
    return src.load_ratings(src.read_rating_files(spark, path), output_dir).valid


def load_catalog_files_job(spark: SparkSession, path: str, output_dir: str, encoding: str = "UTF-8") -> DataFrame:
    """Read pipe-separated catalogue lines; write ``clean`` and ``quarantine``; return one title per item."""
    return src.load_catalog(src.read_catalog_files(spark, path, encoding), output_dir).valid


def import_ratings_job(
    spark: SparkSession, ratings_path: str, catalog_path: str, output_dir: str, ratings_encoding: str = "UTF-8", catalog_encoding: str = "UTF-8"
) -> DataFrame:
    """Import rating and catalogue files as one table of current ratings with titles.

    Writes ``ratings`` and ``catalog`` (each with ``clean`` and ``quarantine``,
    where rejected lines keep their whole text) and ``titled``, which is returned.
    """
    ratings = src.load_ratings(src.read_rating_files(spark, ratings_path, ratings_encoding), f"{output_dir}/ratings").valid
    catalog = src.load_catalog(src.read_catalog_files(spark, catalog_path, catalog_encoding), f"{output_dir}/catalog").valid
    titled = _with_titles(ratings, catalog).select("user_id", "item_id", "rating", "rated_at", "title")
    titled.write.parquet(f"{output_dir}/titled")
    return spark.read.parquet(f"{output_dir}/titled")


def ratings_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rating rows as delivered, with the reason."""
    return src.load_ratings(read_table(spark, tables_dir, "ratings")).quarantine


def load_item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One title per item id; writes clean and quarantine tables."""
    out = run_dir(spark, "load_item_catalog")
    return src.load_catalog(read_table(spark, tables_dir, "item_catalog").select("item_id", "title"), out).valid


def profile(raw: DataFrame) -> DataFrame:
    """Rows read, ratings kept, distinct users and items kept, in one scan.

    Raw rows are grouped by (user, item) once -- the same grouping that keeps
    one rating per pair -- so the row count and the kept counts come from one
    shuffle, partially aggregated on the map side.
    """
    classified = src.classify_ratings(raw)
    per_pair = classified.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_read"), F.count_if(F.col("reason").isNull()).alias("n_ok")
    )
    kept = F.col("n_ok") > 0
    return per_pair.agg(
        F.coalesce(F.sum("n_read"), F.lit(0)).cast("bigint").alias("n_rows_read"),
        F.count_if(kept).cast("bigint").alias("n_ratings"),
        F.count_distinct(F.when(kept, F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(kept, F.col("item_id"))).alias("n_items"),
    )


def ratings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, ratings kept, and distinct users and items among them."""
    return profile(read_table(spark, tables_dir, "ratings"))


def ratings_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rating count with HyperLogLog estimates of distinct users and items."""
    agg = _ratings(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        approx_distinct("user_id").alias("u"),
        approx_distinct("item_id").alias("i"),
    )
    return agg.select(
        "n_ratings",
        F.least("u", "n_ratings").alias("n_users_approx"),
        F.least("i", "n_ratings").alias("n_items_approx"),
    )


def item_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per item with its title and share of all ratings, to spot hot items.

    Counts aggregate partially per task, so a hot item costs one partial row
    per task; the total is one scalar computed first.
    """
    ratings = cut_lineage(_ratings(spark, tables_dir).select("item_id"))
    total = ratings.count()
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return _with_titles(counts, _catalog(spark, tables_dir)).select(
        "item_id", "title", "n_ratings", (F.col("n_ratings") / F.lit(float(max(total, 1)))).alias("share")
    )


def ratings_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Train / validation / test per rating, by a seeded hash of the (user, item) pair."""
    return with_split(_ratings(spark, tables_dir), seed).select("user_id", "item_id", "split")


def item_mean_baseline(ratings: DataFrame, cutoff: dt.datetime = BASELINE_CUTOFF) -> DataFrame:
    """RMSE of predicting each later rating by its item's earlier mean.

    Both periods are reduced to per-item sums before they meet, so the join is
    item table to item table and a hot item costs one row, not a skewed
    partition.  Squared errors expand into sums:
    ``sum (r - m)^2 = sum r^2 - 2 m sum r + n m^2``.
    """
    ts = F.col("rated_at")
    before = ts < F.lit(cutoff)
    after = ts >= F.lit(cutoff)
    per_item = ratings.groupBy("item_id").agg(
        F.sum(F.when(before, F.col("rating"))).alias("t_sum"),
        F.count(F.when(before, F.lit(1))).alias("t_n"),
        F.count(F.when(after, F.lit(1))).alias("e_n"),
        F.sum(F.when(after, F.col("rating"))).alias("e_sum"),
        F.sum(F.when(after, F.col("rating") * F.col("rating"))).alias("e_sq"),
    )
    mean = F.col("t_sum") / F.col("t_n")
    scored = F.col("t_n") > 0
    sse_item = F.col("e_sq") - 2 * mean * F.col("e_sum") + F.col("e_n") * mean * mean
    totals = per_item.agg(
        F.sum("t_sum").alias("t_sum"),
        F.sum("t_n").alias("t_n"),
        F.coalesce(F.sum("e_n"), F.lit(0)).cast("bigint").alias("n_total"),
        F.sum("e_sum").alias("e_sum"),
        F.sum("e_sq").alias("e_sq"),
        F.sum(F.when(scored & (F.col("e_n") > 0), sse_item)).alias("sse"),
        F.coalesce(F.sum(F.when(scored, F.col("e_n")).otherwise(0)), F.lit(0)).cast("bigint").alias("n_scored"),
    )
    g = F.col("t_sum") / F.col("t_n")
    sse_global = F.col("e_sq") - 2 * g * F.col("e_sum") + F.col("n_total") * g * g
    return totals.select(
        F.when(F.col("n_scored") > 0, F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.col("n_scored"))).alias("rmse"),
        F.when(
            F.col("n_total") > 0, F.sqrt(F.greatest(F.coalesce(F.col("sse"), F.lit(0.0)), F.lit(0.0)) / F.col("n_total"))
        ).alias("rmse_all_rows"),
        "n_scored",
        "n_total",
        F.when((F.col("n_total") > 0) & (F.col("t_n") > 0), F.sqrt(F.greatest(sse_global, F.lit(0.0)) / F.col("n_total"))).alias(
            "global_mean_rmse"
        ),
    )


def item_mean_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-item mean predictor scored on ratings from the cutoff on."""
    return item_mean_baseline(_ratings(spark, tables_dir))


# ------------------------------------------------------------------- ALS


def _split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(with_split(_ratings(spark, tables_dir)))


def _fit(ratings: DataFrame, rank: int = RANK, iterations: int = ITERATIONS, reg: float = LAMBDA):
    """Fit one model; return it with its wall time in milliseconds."""
    start = time.perf_counter()
    model = als.fit(ratings, rank, iterations, reg, SEED)
    return model, int(round((time.perf_counter() - start) * 1000))


def als_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-5 user and item factors of all cleaned ratings."""
    model, _ = _fit(cut_lineage(_ratings(spark, tables_dir)))
    return als.factor_table(model)


def als_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation ratings with predictions of a model fitted on train; unknown ids drop out."""
    rated = _split_ratings(spark, tables_dir)
    model, _ = _fit(rated.filter(F.col("split") == TRAIN))
    valid = rated.filter(F.col("split") == VALIDATION).select("user_id", "item_id", "rating")
    return als.score_pairs(model, valid, how="inner")


def als_evaluate(
    spark: SparkSession, tables_dir: str, rank: int = RANK, iterations: int = ITERATIONS, reg: float = LAMBDA
) -> DataFrame:
    """One timed fit on train and its validation RMSE with coverage."""
    rated = _split_ratings(spark, tables_dir)
    model, ms = _fit(rated.filter(F.col("split") == TRAIN), rank, iterations, reg)
    summary = als.evaluate(model, rated.filter(F.col("split") == VALIDATION))
    return summary.select(
        F.lit(rank).alias("rank"),
        F.lit(iterations).alias("iterations"),
        F.lit(float(reg)).alias("lambda"),
        "rmse",
        "rmse_all_rows",
        "n_scored",
        "n_total",
        F.lit(ms).cast("bigint").alias("train_ms"),
    )


ALS_TRIAL_SCHEMA = (
    "trial int, rank int, iterations int, lambda double, rmse double, rmse_all_rows double, "
    "n_scored bigint, n_total bigint, train_ms bigint, is_best boolean"
)


def tune_als(
    rated: DataFrame,
    output_dir: str,
    ranks=TUNE_RANKS,
    iterations=TUNE_ITERATIONS,
    lambdas=TUNE_LAMBDAS,
    seed: int = SEED,
) -> tuple[list[dict], dict, als.FactorModel]:
    """Grid search on train, scored by validation RMSE; returns ``(trials, best, model)``.

    All (rank, lambda) settings advance together, and shorter trials are
    snapshots of the longest run.  The best setting is then fitted again on the
    train split.  Writes ``trials`` and ``model`` under ``output_dir``; the
    returned model is the one read back from there.
    """
    spark = rated.sparkSession
    train = cut_lineage(rated.filter(F.col("split") == TRAIN))
    valid = rated.filter(F.col("split") == VALIDATION)
    pairs = [als.Setting(r, float(lam)) for r, lam in grid(ranks, lambdas)]
    run = als.fit_grid(train, pairs, list(iterations), seed)
    scores = {t: als.evaluate_grid(run, t, valid) for t in iterations}
    trials = []
    for k, (r, it, lam) in enumerate(grid(ranks, iterations, lambdas)):
        summary = scores[it][pairs.index(als.Setting(r, float(lam)))]
        trials.append({"trial": k, "rank": r, "iterations": it, "lambda": float(lam), "train_ms": run.elapsed_ms[it], **summary})
    winner = best_trial([t["rmse"] for t in trials], higher_is_better=False, ties_to_later=False)
    for t in trials:
        t["is_best"] = t["trial"] == winner
    best = trials[winner]
    als_trial_table(spark, trials).write.parquet(f"{output_dir}/trials")
    als.save_model(als.fit(train, best["rank"], best["iterations"], best["lambda"], seed), f"{output_dir}/model")
    return trials, best, als.load_model(spark, f"{output_dir}/model")


def als_trial_table(spark: SparkSession, trials: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in ALS_TRIAL_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(t[c] for c in cols) for t in trials], ALS_TRIAL_SCHEMA)


def als_tune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 27-trial ALS grid with validation RMSE; the best is refitted on train and saved."""
    trials, _, _ = tune_als(_split_ratings(spark, tables_dir), run_dir(spark, "als_tune"))
    return als_trial_table(spark, trials)


def als_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split RMSE, with coverage, of the tuned model refitted on train."""
    rated = _split_ratings(spark, tables_dir)
    _, _, model = tune_als(rated, run_dir(spark, "als_holdout"))
    return als.evaluate(model, rated.filter(F.col("split") == TEST))


def tune_and_test(rated: DataFrame, output_dir: str) -> DataFrame:
    """The best setting with its validation and test RMSE; writes what :func:`tune_als` writes."""
    _, best, model = tune_als(rated, output_dir)
    test = als.evaluate(model, rated.filter(F.col("split") == TEST))
    return test.select(
        F.lit(best["rank"]).alias("best_rank"),
        F.lit(best["iterations"]).alias("best_iterations"),
        F.lit(best["lambda"]).alias("best_lambda"),
        F.lit(best["rmse"]).cast("double").alias("validation_rmse"),
        F.col("rmse").alias("test_rmse"),
        F.col("rmse_all_rows").alias("test_rmse_all_rows"),
        F.col("n_scored").alias("n_test_scored"),
        F.col("n_total").alias("n_test"),
    )


# ----------------------------------------------------------------- top-k


def _with_titles(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    return attach(recs, catalog, "item_id")


def recommend_items(model, catalog: DataFrame, user_id: int = USER, k: int = TOP_K) -> DataFrame:
    """``rank, item_id, title, score`` for one user; no rows for an unknown user."""
    vector = als.factor_of(model.userFactors, user_id)
    if vector is None:
        spark = catalog.sparkSession
        return spark.createDataFrame([], "rank int, item_id int, title string, score double")
    top = als.top_for_vector(model.itemFactors, vector, "item_id", k)
    return _with_titles(top, catalog).select("rank", "item_id", "title", "score").orderBy("rank")


def recommend_users(model, catalog: DataFrame, item_id: int = ITEM, k: int = TOP_K) -> DataFrame:
    """``rank, user_id, title, score`` for one item; no rows for an unknown item."""
    vector = als.factor_of(model.itemFactors, item_id)
    if vector is None:
        spark = catalog.sparkSession
        return spark.createDataFrame([], "rank int, user_id int, title string, score double")
    top = als.top_for_vector(model.userFactors, vector, "user_id", k).withColumn("item_id", F.lit(int(item_id)))
    return _with_titles(top, catalog).select("rank", "user_id", "title", "score").orderBy("rank")


def _serving_model(spark: SparkSession, tables_dir: str):
    return _fit(cut_lineage(_ratings(spark, tables_dir)))[0]


def recommend_items_all_users(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top-k items with titles for every user of the serving model."""
    recs = als.recommend_items_for_all(_serving_model(spark, tables_dir), k)
    return _with_titles(recs, _catalog(spark, tables_dir)).select("user_id", "rank", "item_id", "title", "score")


def recommend_users_all_items(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top-k users for every item of the serving model, with the item's title."""
    recs = als.recommend_users_for_all(_serving_model(spark, tables_dir), k)
    return _with_titles(recs, _catalog(spark, tables_dir)).select("item_id", "rank", "user_id", "title", "score")


LIKED = 4  # a test rating from here on counts as liked


def ranking_quality(model: als.FactorModel, rated: DataFrame, k: int = TOP_K) -> DataFrame:
    """How well each user's ``k`` best new items match what the user liked in the test split.

    New items are those that the user rated in neither train nor validation.  One
    row per user with a train rating and a liked item: ``items`` best first,
    ``n_liked``, ``n_hits`` and ``ndcg``, the discounted gain of the hits divided
    by that of a perfect list.
    """
    per_user = rated.groupBy("user_id").agg(
        F.count_if(F.col("split") == TRAIN).alias("n_train"),
        F.collect_set(F.when(F.col("split") != TEST, F.col("item_id"))).alias("excluded"),
        F.collect_set(F.when((F.col("split") == TEST) & (F.col("rating") >= LIKED), F.col("item_id"))).alias("liked"),
    )
    users = cut_lineage(per_user.filter((F.col("n_train") > 0) & (F.size("liked") > 0)))
    ranked = als.recommend_new_items(model, users, k).groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("ranked"))
    listed = users.join(ranked, "user_id", "left").select("user_id", "liked", F.coalesce("ranked.item_id", F.array().cast("array<int>")).alias("items"))

    def gain(places):
        return F.aggregate(places, F.lit(0.0), lambda total, place: total + 1 / F.log2(place + 1.0))

    hits = F.filter(F.transform("items", lambda item, i: F.when(F.array_contains("liked", item), i + 1)), lambda place: place.isNotNull())
    best = F.sequence(F.lit(1), F.least(F.lit(k), F.size("liked")))
    return listed.select(
        "user_id", "items", F.size("liked").cast("bigint").alias("n_liked"), F.size(hits).cast("bigint").alias("n_hits"), (gain(hits) / gain(best)).alias("ndcg")
    )


def ranking_quality_job(rated: DataFrame, model_dir: str, output_dir: str, k: int = TOP_K) -> DataFrame:
    """Rank with a model that an earlier run saved.

    Writes ``users``, which is returned, and ``summary`` with the number of users
    and their mean ``ndcg``.
    """
    spark = rated.sparkSession
    ranking_quality(als.load_model(spark, model_dir), rated, k).write.parquet(f"{output_dir}/users")
    users = spark.read.parquet(f"{output_dir}/users")
    users.agg(F.count(F.lit(1)).alias("n_users"), F.avg("ndcg").alias("mean_ndcg")).write.parquet(f"{output_dir}/summary")
    return users


def tuned_ranking_quality(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Tune and save a model, then rank with the saved one and compare with the test split."""
    rated, out = _split_ratings(spark, tables_dir), run_dir(spark, "tuned_ranking")
    tune_als(rated, out)
    return ranking_quality_job(rated, f"{out}/model", f"{out}/quality", k)


def new_user_items(model: als.FactorModel, ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best unrated items of users who joined after the model was fitted, from their first ratings."""
    users = cut_lineage(als.fold_in_users(model, ratings, LAMBDA))
    own = ratings.groupBy("user_id").agg(F.collect_list("item_id").alias("excluded"))
    return als.recommend_new_items(als.FactorModel(model.rank, users, model.itemFactors), own, k)


def recommend_new_users(spark: SparkSession, tables_dir: str, fit_time: dt.datetime = BASELINE_CUTOFF, k: int = TOP_K) -> DataFrame:
    """Fit and save a model of the ratings before ``fit_time``; serve later users with the saved one, without another fit."""
    rated, path = cut_lineage(_ratings(spark, tables_dir)), f"{run_dir(spark, 'new_users')}/model"
    is_old = F.col("rated_at").isNull() | (F.col("rated_at") < F.lit(fit_time))
    model, _ = _fit(rated.where(is_old))
    als.save_model(model, path)
    new = rated.join(rated.where(is_old).select("user_id").distinct(), "user_id", "left_anti")
    found = new_user_items(als.load_model(spark, path), new, k)
    return _with_titles(found, _catalog(spark, tables_dir)).select("user_id", "rank", "item_id", "title", "score")


def similar_items(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """For every item the ``k`` items most alike in who rated them and how, with titles."""
    alike = most_similar_items(_ratings(spark, tables_dir), k)
    titles = _catalog(spark, tables_dir).withColumnRenamed("item_id", "similar_item_id")
    return attach(alike, titles, "similar_item_id").select("item_id", "rank", "similar_item_id", "title", "similarity")


# ------------------------------------------------------------ end-to-end jobs


def _load_files(spark: SparkSession, ratings_path: str, catalog_path: str, output_dir: str, encoding: str):
    raw = src.read_rating_files(spark, ratings_path)
    ratings = src.load_ratings(raw, f"{output_dir}/ratings").valid
    catalog = src.load_catalog(src.read_catalog_files(spark, catalog_path, encoding), f"{output_dir}/catalog").valid
    profile(raw).write.parquet(f"{output_dir}/profile")
    return ratings, catalog


def recommend_for_user_job(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output_dir: str,
    user_id: int = USER,
    k: int = TOP_K,
    catalog_encoding: str = "UTF-8",
) -> DataFrame:
    """Fit the serving model from the files and write the user's top-k items.

    Writes ``ratings/`` and ``catalog/`` (clean and quarantine), ``profile``
    and ``recommendations`` under ``output_dir``; returns the recommendations.
    """
    ratings, catalog = _load_files(spark, ratings_path, catalog_path, output_dir, catalog_encoding)
    model, _ = _fit(cut_lineage(ratings))
    recommend_items(model, catalog, user_id, k).write.parquet(f"{output_dir}/recommendations")
    return spark.read.parquet(f"{output_dir}/recommendations").orderBy("rank")


def recommend_for_item_job(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output_dir: str,
    item_id: int = ITEM,
    k: int = TOP_K,
    catalog_encoding: str = "UTF-8",
) -> DataFrame:
    """Fit the serving model from the files and write the item's top-k users."""
    ratings, catalog = _load_files(spark, ratings_path, catalog_path, output_dir, catalog_encoding)
    model, _ = _fit(cut_lineage(ratings))
    recommend_users(model, catalog, item_id, k).write.parquet(f"{output_dir}/recommendations")
    return spark.read.parquet(f"{output_dir}/recommendations").orderBy("rank")


def als_tune_and_test_job(
    spark: SparkSession, ratings_path: str, catalog_path: str, output_dir: str, catalog_encoding: str = "UTF-8"
) -> DataFrame:
    """Tune ALS from the files, refit on train, and write the test RMSE.

    Writes ``ratings/``, ``catalog/``, ``profile``, ``trials``, ``model`` and ``result``.
    """
    ratings, _ = _load_files(spark, ratings_path, catalog_path, output_dir, catalog_encoding)
    rated = cut_lineage(with_split(ratings))
    tune_and_test(rated, output_dir).write.parquet(f"{output_dir}/result")
    return spark.read.parquet(f"{output_dir}/result")


# -------------------------------------------------------- equivalent SQL
# DuckDB statements over the tables registered as views under their names,
# stating the same results independently; tests compare the queries with them.

CURRENT_RATINGS_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(item_id AS INTEGER) AS item_id,
       CAST(rating AS DOUBLE) AS rating, rated_at AT TIME ZONE 'UTC' AS rated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY (rated_at IS NOT NULL) DESC, rated_at DESC, rating DESC) AS rn
  FROM ratings
  WHERE rating IS NOT NULL AND user_id BETWEEN 1 AND 2147483647 AND item_id BETWEEN 1 AND 2147483647
)
WHERE rn = 1
"""

CATALOG_TITLES_SQL = """
SELECT CAST(item_id AS INTEGER) AS item_id, max(title) AS title
FROM item_catalog WHERE item_id BETWEEN 1 AND 2147483647 GROUP BY item_id
"""

RATINGS_COUNTS_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ratings) AS n_rows_read,
       CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT item_id) AS BIGINT) AS n_items
FROM ({CURRENT_RATINGS_SQL})
"""

PAIR_SPLIT_SQL = f"""
SELECT user_id, item_id,
       CASE WHEN b < 8 THEN 'train' WHEN b = 8 THEN 'validation' ELSE 'test' END AS split
FROM (
  SELECT user_id, item_id,
         ('0x' || substr(md5('{SEED}:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)), 1, 8))::BIGINT % 10 AS b
  FROM ({CURRENT_RATINGS_SQL})
)
"""

ITEM_MEAN_BASELINE_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}),
train AS (SELECT * FROM r WHERE rated_at < TIMESTAMP '2026-07-01 00:00:00'),
eval AS (SELECT * FROM r WHERE rated_at >= TIMESTAMP '2026-07-01 00:00:00'),
means AS (SELECT item_id, avg(rating) AS m FROM train GROUP BY item_id),
g AS (SELECT avg(rating) AS g FROM train),
e AS (SELECT eval.rating, means.m FROM eval LEFT JOIN means USING (item_id))
SELECT CASE WHEN count(m) > 0 THEN sqrt(sum((m - rating) ^ 2) / count(m)) END AS rmse,
       CASE WHEN count(*) > 0 THEN sqrt(coalesce(sum((m - rating) ^ 2), 0) / count(*)) END AS rmse_all_rows,
       CAST(count(m) AS BIGINT) AS n_scored,
       CAST(count(*) AS BIGINT) AS n_total,
       CASE WHEN count(*) > 0 THEN sqrt(sum(((SELECT g FROM g) - rating) ^ 2) / count(*)) END AS global_mean_rmse
FROM e
"""

ITEM_RATING_COUNTS_SQL = f"""
WITH r AS ({CURRENT_RATINGS_SQL}),
c AS (SELECT item_id, count(*) AS n FROM r GROUP BY item_id),
t AS (SELECT count(*) AS total FROM r)
SELECT c.item_id, cat.title, CAST(c.n AS BIGINT) AS n_ratings, c.n / t.total AS share
FROM c LEFT JOIN ({CATALOG_TITLES_SQL}) cat ON c.item_id = cat.item_id, t
"""

REJECTED_RATINGS_SQL = """
SELECT * FROM (
  SELECT user_id, item_id, rating, rated_at AT TIME ZONE 'UTC' AS rated_at,
         CASE WHEN user_id IS NULL OR user_id NOT BETWEEN 1 AND 2147483647
                THEN 'user_id missing or outside 1..2147483647'
              WHEN item_id IS NULL OR item_id NOT BETWEEN 1 AND 2147483647
                THEN 'item_id missing or outside 1..2147483647'
              WHEN rating IS NULL THEN 'unreadable rating' END AS reason
  FROM ratings
) WHERE reason IS NOT NULL
"""
