"""Web-page classification: evergreen (1) or ephemeral (0).

Queries read the ``page_train`` (labelled) and ``page_test`` (to score)
tables, whose columns hold the raw field text of the tab-separated files.  The
``*_job`` functions run the same work end to end from the files themselves and
write every table a data team keeps: cleaned and quarantined records, the trial
table, the hold-out metric and the predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.splits import TEST, TRAIN, VALIDATION, split_name
from verdant.functions.tokens import letter_words
from verdant.operators import features as feat
from verdant.operators import metrics, sgd, textmodel, tree
from verdant.operators.drift import field_drift
from verdant.operators.trials import best_trial, grid
from verdant.session import cut_lineage, run_dir
from verdant.sources import pages as src
from verdant.sources.tables import read_table

SEED = 42
CLASS_NAMES = ("ephemeral", "evergreen")  # names of predictions 0.0 and 1.0

# Decision-tree grid: impurity x maximum depth x maximum bins (last fastest).
TREE_IMPURITIES = ["gini", "entropy"]
TREE_DEPTHS = [3, 5, 10, 15, 20]
TREE_BINS = [3, 5, 10, 50, 100]
# Logistic SGD grid: iterations x step size x mini-batch fraction (last fastest).
SGD_ITERATIONS = [5, 10, 20, 60]
SGD_STEPS = [10.0, 50.0, 100.0]
SGD_FRACTIONS = [0.5, 0.8, 1.0]


def class_name(prediction: F.Column) -> F.Column:
    return F.when(prediction == 1.0, F.lit(CLASS_NAMES[1])).otherwise(F.lit(CLASS_NAMES[0]))


# ------------------------------------------------------------ preparation


@dataclass
class Prepared:
    """Cleaned pages, the fitted dictionary and split-tagged vectors."""

    train_pages: DataFrame
    test_pages: DataFrame
    dictionary: feat.CategoryDictionary
    vectors: DataFrame  # urlid, url, label, features, split, row_key

    def part(self, *names: str) -> DataFrame:
        return self.vectors.filter(F.col("split").isin(*names))

    def test_vectors(self) -> DataFrame:
        return feat.with_features(self.test_pages, self.dictionary, ["urlid", "url"])


def prepare(train_pages: DataFrame, test_pages: DataFrame, seed: int = SEED, materialise: bool = True) -> Prepared:
    """Fit the category dictionary and build split-tagged labelled vectors.

    ``row_key`` identifies each row (repeats included) for mini-batch
    sampling; the vectors are checkpointed so the key, and every later scan
    of the tuning loops, stays the same.
    """
    dictionary = feat.fit_categories(train_pages)
    vectors = feat.with_features(train_pages, dictionary, ["urlid", "url", "label"]).select(
        "*", split_name(F.col("url"), seed).alias("split"), F.monotonically_increasing_id().alias("row_key")
    )
    if materialise:
        vectors = cut_lineage(vectors)
    return Prepared(train_pages, test_pages, dictionary, vectors)


def _pages(spark: SparkSession, tables_dir: str, name: str, labelled: bool) -> DataFrame:
    return src.clean_pages(read_table(spark, tables_dir, name), labelled)


def _prepared(spark: SparkSession, tables_dir: str, materialise: bool = True) -> Prepared:
    return prepare(
        _pages(spark, tables_dir, "page_train", True),
        _pages(spark, tables_dir, "page_test", False),
        materialise=materialise,
    )


# ------------------------------------------------------- loading queries


def load_page_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean labelled records; writes the clean and quarantine tables of the run."""
    out = run_dir(spark, "load_page_train")
    return src.load_pages(read_table(spark, tables_dir, "page_train"), True, out).valid


def load_page_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records to score; writes the clean and quarantine tables of the run."""
    out = run_dir(spark, "load_page_test")
    return src.load_pages(read_table(spark, tables_dir, "page_test"), False, out).valid


def load_page_files_job(spark: SparkSession, path: str, labelled: bool, output_dir: str) -> DataFrame:
    """Read page records from tab-separated files; write ``clean`` and ``quarantine``; return the clean rows."""
    return src.load_pages(src.read_page_files(spark, path, labelled), labelled, output_dir).valid


def record_counts(raw: DataFrame, labelled: bool, source: str) -> DataFrame:
    classified = src.classify_records(raw, labelled)
    ok = F.col("reason").isNull()
    return classified.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok).cast("bigint").alias("n_valid"),
        F.count_if(~ok).cast("bigint").alias("n_invalid"),
        F.count_distinct(F.when(ok, F.col("urlid"))).alias("n_distinct_urlid"),
    )


def page_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept and rejected, and distinct urlids kept, per input."""
    return record_counts(read_table(spark, tables_dir, "page_train"), True, "page_train").unionByName(
        record_counts(read_table(spark, tables_dir, "page_test"), False, "page_test")
    )


def _delivered_values(raw: DataFrame, labelled: bool) -> DataFrame:
    """Category and numeric fields of the valid records, NULL where they were delivered as missing."""
    valid = src.classify_records(raw, labelled).where("reason IS NULL")
    return valid.select(*[F.when(F.translate(f"raw_{c}", '"', "") != src.MISSING, F.col(c)).alias(c) for c in ["category", *src.NUMERIC_FIELDS]])


def page_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each field of the pages to score has moved away from the labelled pages."""
    labelled, to_score = (_delivered_values(read_table(spark, tables_dir, t), known) for t, known in (("page_train", True), ("page_test", False)))
    drift = field_drift(labelled, to_score, list(src.NUMERIC_FIELDS), ["category"])
    return drift.withColumnsRenamed({"missing_left": "missing_train", "missing_right": "missing_test"})


def page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected page records of both inputs: identifying raw fields and the reason."""

    def rejected(name: str, labelled: bool) -> DataFrame:
        q = src.split_records(src.classify_records(read_table(spark, tables_dir, name), labelled), labelled).quarantine
        return q.select(F.lit(name).alias("source"), "urlid", "url", "category", "reason")

    return rejected("page_train", True).unionByName(rejected("page_test", False))


def page_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based index of each labelled category, in code-point order."""
    pages = _pages(spark, tables_dir, "page_train", True)
    return feat.fit_categories(pages).table(spark)


def page_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled vectors: K one-hot slots, then the 14 numeric fields."""
    pages = _pages(spark, tables_dir, "page_train", True)
    return feat.with_features(pages, feat.fit_categories(pages), ["urlid", "url", "label"])


def page_test_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of pages to score, encoded with the labelled dictionary."""
    train = _pages(spark, tables_dir, "page_train", True)
    test = _pages(spark, tables_dir, "page_test", False)
    return feat.with_features(test, feat.fit_categories(train), ["urlid", "url"])


def page_unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of pages to score that no labelled page has, with counts."""
    train = _pages(spark, tables_dir, "page_train", True).select("category").distinct()
    test = _pages(spark, tables_dir, "page_test", False)
    return test.groupBy("category").agg(F.count(F.lit(1)).alias("n_rows")).join(train, "category", "left_anti")


def page_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Train / validation / test per labelled row, by a seeded hash of the url."""
    pages = _pages(spark, tables_dir, "page_train", True)
    return pages.select("urlid", "url", split_name(F.col("url"), seed).alias("split"))


def page_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-slot mean, sample deviation and row count of the labelled vectors."""
    pages = _pages(spark, tables_dir, "page_train", True)
    dictionary = feat.fit_categories(pages)
    return feat.fit_scaler(feat.with_features(pages, dictionary, ["label"]), dictionary.width, dictionary.size).table(spark)


def page_standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled vectors with every slot z-scored over all labelled rows."""
    pages = _pages(spark, tables_dir, "page_train", True)
    dictionary = feat.fit_categories(pages)
    vectors = feat.with_features(pages, dictionary, ["urlid", "url", "label"])
    scaler = feat.fit_scaler(vectors, dictionary.width, dictionary.size)
    return feat.standard_scale(vectors, scaler, ["urlid", "url", "label"])


def page_test_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` pages to score with the smallest urlid."""
    return _pages(spark, tables_dir, "page_test", False).select("urlid", "url", "category").orderBy("urlid").limit(n)


def hard_label_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-label AUC of the news flag taken as a 0/1 prediction of the label."""
    pages = _pages(spark, tables_dir, "page_train", True)
    return metrics.hard_label_auc(
        pages.select("label", F.when(F.col("news_flag") == 1.0, 1.0).otherwise(0.0).alias("prediction"))
    )


def score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score AUC of the link/word ratio taken as a score of the label."""
    pages = _pages(spark, tables_dir, "page_train", True)
    return metrics.score_auc(pages.select("label", F.col("link_word_ratio").alias("score")))


# ------------------------------------------------------ logistic regression


def _scaled(vectors: DataFrame, scaler: feat.ScalerModel, keep: list[str]) -> DataFrame:
    return feat.standard_scale(vectors, scaler, keep)


def sgd_weights_table(spark: SparkSession, model: sgd.LinearModel) -> DataFrame:
    return spark.createDataFrame(list(enumerate(model.weights)), "slot int, weight double")


def _all_rows_model(
    spark: SparkSession, tables_dir: str, iterations: int, step: float, fraction: float
) -> tuple[sgd.LinearModel, feat.ScalerModel, feat.CategoryDictionary]:
    prep = _prepared(spark, tables_dir)
    width = prep.dictionary.width
    scaler = feat.fit_scaler(prep.vectors, width, prep.dictionary.size)
    scaled = cut_lineage(_scaled(prep.vectors, scaler, ["label", "row_key"]))
    model = sgd.fit_sgd(scaled, width, iterations, step, fraction, SEED)
    return model, scaler, prep.dictionary


def logreg_sgd_weights(spark: SparkSession, tables_dir: str, iterations: int = 5, step: float = 10.0) -> DataFrame:
    """Full-batch SGD weights on all z-scored labelled vectors, one row per slot."""
    model, _, _ = _all_rows_model(spark, tables_dir, iterations, step, 1.0)
    return sgd_weights_table(spark, model)


def logreg_sgd_minibatch(
    spark: SparkSession, tables_dir: str, iterations: int = 5, step: float = 10.0, fractions=(0.5, 0.8)
) -> DataFrame:
    """Mini-batch SGD weights for each sampling fraction, one row per fraction and slot."""
    prep = _prepared(spark, tables_dir)
    width = prep.dictionary.width
    scaler = feat.fit_scaler(prep.vectors, width, prep.dictionary.size)
    scaled = cut_lineage(_scaled(prep.vectors, scaler, ["label", "row_key"]))
    paths = sgd.sgd_paths(scaled, width, [(step, f) for f in fractions], [iterations], SEED)
    rows = [
        (float(f), j, float(w)) for f, path in zip(fractions, paths) for j, w in enumerate(path[iterations][0])
    ]
    return spark.createDataFrame(rows, "mini_batch_fraction double, slot int, weight double")


def logreg_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every page to score with the default full-batch weights."""
    model, scaler, dictionary = _all_rows_model(spark, tables_dir, 5, 10.0, 1.0)
    test = feat.with_features(_pages(spark, tables_dir, "page_test", False), dictionary, ["urlid", "url"])
    scaled = _scaled(test, scaler, ["urlid", "url"])
    m = model.margin(F.col("features"))
    return scaled.select(
        "urlid",
        "url",
        m.alias("margin"),
        F.when(m > 0, 1.0).otherwise(0.0).alias("prediction"),
    ).withColumn("class_name", class_name(F.col("prediction")))


@dataclass
class LogregTuning:
    trials: list[dict]
    best: dict
    model: sgd.LinearModel  # refit on train + validation
    scaler: feat.ScalerModel  # fitted on train + validation


def tune_logreg(
    prep: Prepared,
    iterations=SGD_ITERATIONS,
    steps=SGD_STEPS,
    fractions=SGD_FRACTIONS,
    seed: int = SEED,
    refit: bool = True,
) -> LogregTuning:
    """Grid-search SGD settings on train, score on validation, refit the best."""
    width = prep.dictionary.width
    train = prep.part(TRAIN)
    scaler = feat.fit_scaler(train, width, prep.dictionary.size)
    train_scaled = cut_lineage(_scaled(train, scaler, ["label", "row_key"]))
    valid_scaled = _scaled(prep.part(VALIDATION), scaler, ["label"])
    settings = grid(steps, fractions)
    paths = sgd.sgd_paths(train_scaled, width, settings, list(iterations), seed)
    trials, models = [], []
    for n_iter, step, fraction in grid(iterations, steps, fractions):
        weights, seconds = paths[settings.index((step, fraction))][n_iter]
        models.append(sgd.LinearModel(weights))
        trials.append(
            {
                "trial": len(trials),
                "num_iterations": n_iter,
                "step_size": float(step),
                "mini_batch_fraction": float(fraction),
                "train_ms": int(round(seconds * 1000)),
            }
        )
    for t, counts in zip(trials, sgd.confusion_many(valid_scaled, models)):
        t["auc"] = sgd.hard_auc(counts)
    winner = best_trial([t["auc"] for t in trials], higher_is_better=True, ties_to_later=True)
    for t in trials:
        t["is_best"] = t["trial"] == winner
    best = trials[winner]
    model, refit_scaler = models[winner], scaler
    if refit:
        fit_rows = prep.part(TRAIN, VALIDATION)
        refit_scaler = feat.fit_scaler(fit_rows, width, prep.dictionary.size)
        fit_scaled = cut_lineage(_scaled(fit_rows, refit_scaler, ["label", "row_key"]))
        model = sgd.fit_sgd(
            fit_scaled, width, best["num_iterations"], best["step_size"], best["mini_batch_fraction"], seed
        )
    return LogregTuning(trials, best, model, refit_scaler)


LOGREG_TRIAL_SCHEMA = (
    "trial int, num_iterations int, step_size double, mini_batch_fraction double, "
    "auc double, train_ms bigint, is_best boolean"
)


def logreg_trial_table(spark: SparkSession, trials: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in LOGREG_TRIAL_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(t[c] for c in cols) for t in trials], LOGREG_TRIAL_SCHEMA)


def logreg_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One timed fit (5 iterations, step 10, all rows) scored on validation."""
    prep = _prepared(spark, tables_dir)
    tuning = tune_logreg(prep, iterations=[5], steps=[10.0], fractions=[1.0], refit=False)
    t = tuning.trials[0]
    return spark.createDataFrame(
        [(t["num_iterations"], t["step_size"], t["mini_batch_fraction"], t["auc"], t["train_ms"])],
        "num_iterations int, step_size double, mini_batch_fraction double, auc double, train_ms bigint",
    )


def logreg_tune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 36-trial SGD grid with validation AUC; the best is refitted."""
    tuning = tune_logreg(_prepared(spark, tables_dir))
    return logreg_trial_table(spark, tuning.trials)


def _linear_holdout(prep: Prepared, model: sgd.LinearModel, scaler: feat.ScalerModel) -> DataFrame:
    test = _scaled(prep.part(TEST), scaler, ["label"])
    scored = test.select("label", model.prediction(F.col("features")).alias("prediction"))
    return holdout_table(scored)


def holdout_table(scored: DataFrame) -> DataFrame:
    """``auc, n_test, n_positive`` of 0/1 predictions on the test rows."""
    h = metrics.hard_label_auc(scored)
    return h.select("auc", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), F.col("n_pos").alias("n_positive"))


def logreg_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-label test AUC of the tuned and refitted logistic model."""
    prep = _prepared(spark, tables_dir)
    tuning = tune_logreg(prep)
    return _linear_holdout(prep, tuning.model, tuning.scaler)


def _linear_predictions(prep: Prepared, model: sgd.LinearModel, scaler: feat.ScalerModel) -> DataFrame:
    scaled = _scaled(prep.test_vectors(), scaler, ["urlid", "url"])
    p = model.prediction(F.col("features"))
    return scaled.select("urlid", "url", p.alias("prediction"), class_name(p).alias("class_name"))


# ----------------------------------------------------------- decision tree


@dataclass
class TreeTuning:
    trials: list[dict]
    best: dict
    model: DecisionTreeClassificationModel  # refitted on train + validation


def tune_trees(
    prep: Prepared,
    impurities=TREE_IMPURITIES,
    depths=TREE_DEPTHS,
    bins=TREE_BINS,
    seed: int = SEED,
    parallelism: int = 8,
    refit: bool = True,
) -> TreeTuning:
    """Fit every grid setting on train, score on validation, refit the best."""
    train = tree.as_ml_input(prep.part(TRAIN).select("label", "features")).cache()
    valid = tree.as_ml_input(prep.part(VALIDATION).select("label", "features"))
    settings = grid(impurities, depths, bins)
    try:
        fitted = tree.fit_many(train, settings, seed, parallelism)
    finally:
        train.unpersist()
    counts = tree.confusion_of_models([m for m, _ in fitted], valid)
    trials = []
    for k, ((imp, depth, nbins), (_, ms), c) in enumerate(zip(settings, fitted, counts)):
        trials.append(
            {"trial": k, "impurity": imp, "max_depth": depth, "max_bins": nbins, "auc": sgd.hard_auc(c), "train_ms": ms}
        )
    winner = best_trial([t["auc"] for t in trials], higher_is_better=True, ties_to_later=True)
    for t in trials:
        t["is_best"] = t["trial"] == winner
    best = trials[winner]
    model = fitted[winner][0]
    if refit:
        fit_rows = tree.as_ml_input(prep.part(TRAIN, VALIDATION).select("label", "features"))
        model, _ = tree.fit_tree(fit_rows, best["impurity"], best["max_depth"], best["max_bins"], seed)
    return TreeTuning(trials, best, model)


TREE_TRIAL_SCHEMA = "trial int, impurity string, max_depth int, max_bins int, auc double, train_ms bigint, is_best boolean"


def tree_trial_table(spark: SparkSession, trials: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in TREE_TRIAL_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(t[c] for c in cols) for t in trials], TREE_TRIAL_SCHEMA)


def tree_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tree (entropy, depth 10, 10 bins) fitted on train, with its prediction per train row."""
    prep = _prepared(spark, tables_dir)
    train = tree.as_ml_input(prep.part(TRAIN))
    model, _ = tree.fit_tree(train, "entropy", 10, 10, SEED)
    return tree.predict(model, train).select("urlid", "url", "label", "prediction")


def tree_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One timed tree fit (entropy, depth 10, 10 bins) scored on validation."""
    prep = _prepared(spark, tables_dir)
    train = tree.as_ml_input(prep.part(TRAIN))
    valid = tree.as_ml_input(prep.part(VALIDATION))
    model, ms = tree.fit_tree(train, "entropy", 10, 10, SEED)
    c = tree.confusion_of_models([model], valid)[0]
    return spark.createDataFrame(
        [("entropy", 10, 10, sgd.hard_auc(c), ms, train.count(), c["n_pos"] + c["n_neg"])],
        "impurity string, max_depth int, max_bins int, auc double, train_ms bigint, n_train bigint, n_validation bigint",
    )


def tree_tune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50-trial tree grid with validation AUC; the best is refitted and saved beside the trial table."""
    tuning, out = tune_trees(_prepared(spark, tables_dir)), run_dir(spark, "tree_tune")
    tuning.model.save(f"{out}/model")
    trials = tree_trial_table(spark, tuning.trials)
    trials.write.parquet(f"{out}/trials")
    return trials


def tree_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages to score, classified by a tree (entropy, depth 10, 10 bins) fitted on train + validation."""
    prep = _prepared(spark, tables_dir)
    model, _ = tree.fit_tree(tree.as_ml_input(prep.part(TRAIN, VALIDATION)), "entropy", 10, 10, SEED)
    return _tree_predictions(prep, model)


def _tree_predictions(prep: Prepared, model) -> DataFrame:
    scored = tree.predict(model, tree.as_ml_input(prep.test_vectors()))
    return scored.select("urlid", "url", "prediction", class_name(F.col("prediction")).alias("class_name"))


def _tree_holdout(prep: Prepared, model) -> DataFrame:
    scored = tree.predict(model, tree.as_ml_input(prep.part(TEST)))
    return holdout_table(scored.select("label", "prediction"))


def tree_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard-label test AUC of the tuned and refitted tree."""
    prep = _prepared(spark, tables_dir)
    tuning = tune_trees(prep)
    return _tree_holdout(prep, tuning.model)


# ------------------------------------------------------------ end-to-end jobs


def _load_inputs(spark: SparkSession, train_path: str, test_path: str, output_dir: str) -> Prepared:
    train = src.load_pages(src.read_page_files(spark, train_path, True), True, f"{output_dir}/page_train").valid
    test = src.load_pages(src.read_page_files(spark, test_path, False), False, f"{output_dir}/page_test").valid
    return prepare(train, test)


def classify_pages_tree_job(spark: SparkSession, train_path: str, test_path: str, output_dir: str) -> DataFrame:
    """Tune, refit and apply a decision tree, from the tab-separated files.

    Writes under ``output_dir``: ``page_train/`` and ``page_test/`` (``clean``
    and ``quarantine`` each), ``trials``, ``model``, ``holdout`` and ``predictions``.
    Returns the predictions.
    """
    prep = _load_inputs(spark, train_path, test_path, output_dir)
    tuning = tune_trees(prep)
    tree_trial_table(spark, tuning.trials).write.parquet(f"{output_dir}/trials")
    tuning.model.save(f"{output_dir}/model")
    model = DecisionTreeClassificationModel.load(f"{output_dir}/model")
    _tree_holdout(prep, model).write.parquet(f"{output_dir}/holdout")
    _tree_predictions(prep, model).write.parquet(f"{output_dir}/predictions")
    return spark.read.parquet(f"{output_dir}/predictions")


def classify_pages_logreg_job(spark: SparkSession, train_path: str, test_path: str, output_dir: str) -> DataFrame:
    """Tune, refit and apply SGD logistic regression, from the tab-separated files.

    Writes the same tables as :func:`classify_pages_tree_job`, but no model.
    """
    prep = _load_inputs(spark, train_path, test_path, output_dir)
    tuning = tune_logreg(prep)
    logreg_trial_table(spark, tuning.trials).write.parquet(f"{output_dir}/trials")
    _linear_holdout(prep, tuning.model, tuning.scaler).write.parquet(f"{output_dir}/holdout")
    _linear_predictions(prep, tuning.model, tuning.scaler).write.parquet(f"{output_dir}/predictions")
    return spark.read.parquet(f"{output_dir}/predictions")



# ------------------------------------------------------------- page texts


def _page_words(raw: DataFrame, labelled: bool) -> DataFrame:
    """Valid records with the words of title and body."""
    ok = src.classify_records(raw, labelled).filter("reason IS NULL")
    return ok.select("urlid", "url", *["label"] * labelled, letter_words(src.page_text(F.col("raw_boilerplate"))).alias("words"))


def classify_page_texts(train: DataFrame, test: DataFrame, output_dir: str) -> DataFrame:
    """Learn words' log odds from labelled raw records and label the others by their text.

    Writes ``model`` (``word, log_odds``) and ``predictions``, which is returned.
    """
    spark = train.sparkSession
    textmodel.fit(_page_words(train, True)).write.parquet(f"{output_dir}/model")
    scored = textmodel.score(_page_words(test, False), spark.read.parquet(f"{output_dir}/model"))
    labelled = scored.withColumn("prediction", F.when(F.col("log_odds") > 0, 1.0).otherwise(0.0))
    labelled.select("*", class_name(F.col("prediction")).alias("class_name")).write.parquet(f"{output_dir}/predictions")
    return spark.read.parquet(f"{output_dir}/predictions")


def text_classify_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every unlabelled page by the words of its title and body."""
    train, test = (read_table(spark, tables_dir, name) for name in ("page_train", "page_test"))
    return classify_page_texts(train, test, run_dir(spark, "text_classify"))


# -------------------------------------------------------- equivalent SQL
# DuckDB statements over the tables registered as views under their names,
# stating the same results independently; tests compare the queries with them.


def _clean_pages_sql(table: str, labelled: bool) -> str:
    """Valid records of ``table`` with cleaned, typed columns."""

    def strip(c: str) -> str:
        return f"replace(CAST({c} AS VARCHAR), '\"', '')"

    numeric_ok = " AND ".join(
        f"({strip(c)} = '?' OR regexp_matches({strip(c)}, '{src.DECIMAL_PATTERN}'))" for c in src.NUMERIC_FIELDS
    )
    numeric = ", ".join(
        f"CASE WHEN {strip(c)} = '?' THEN 0.0 ELSE TRY_CAST({strip(c)} AS DOUBLE) END AS {c}" for c in src.NUMERIC_FIELDS
    )
    label = f", CAST({strip('label')} AS DOUBLE) AS label" if labelled else ""
    label_ok = f" AND {strip('label')} IN ('0', '1')" if labelled else ""
    return (
        f"SELECT {strip('url')} AS url, CAST(urlid AS BIGINT) AS urlid, {strip('category')} AS category, "
        f"{numeric}{label} FROM {table} WHERE {numeric_ok}{label_ok}"
    )


CLEAN_PAGE_TRAIN_SQL = _clean_pages_sql("page_train", True)
CLEAN_PAGE_TEST_SQL = _clean_pages_sql("page_test", False)

PAGE_RECORD_COUNTS_SQL = f"""
SELECT 'page_train' AS source, (SELECT CAST(count(*) AS BIGINT) FROM page_train) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_valid,
       (SELECT CAST(count(*) AS BIGINT) FROM page_train) - CAST(count(*) AS BIGINT) AS n_invalid,
       CAST(count(DISTINCT urlid) AS BIGINT) AS n_distinct_urlid
FROM ({CLEAN_PAGE_TRAIN_SQL})
UNION ALL
SELECT 'page_test', (SELECT CAST(count(*) AS BIGINT) FROM page_test), CAST(count(*) AS BIGINT),
       (SELECT CAST(count(*) AS BIGINT) FROM page_test) - CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT urlid) AS BIGINT)
FROM ({CLEAN_PAGE_TEST_SQL})
"""

CATEGORY_INDEX_SQL = f"""
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_index
FROM (SELECT DISTINCT category FROM ({CLEAN_PAGE_TRAIN_SQL}))
"""

_CATEGORIES_SQL = f"SELECT list(category ORDER BY category) AS cats FROM (SELECT DISTINCT category FROM ({CLEAN_PAGE_TRAIN_SQL}))"
_NUMERIC_LIST_SQL = "[" + ", ".join(f"v.{c}" for c in src.NUMERIC_FIELDS) + "]"

LABELLED_VECTORS_SQL = f"""
SELECT v.urlid, v.url, v.label,
       list_concat(list_transform(d.cats, lambda c: CASE WHEN c = v.category THEN 1.0 ELSE 0.0 END), {_NUMERIC_LIST_SQL}) AS features
FROM ({CLEAN_PAGE_TRAIN_SQL}) v, ({_CATEGORIES_SQL}) d
"""

SCORING_VECTORS_SQL = f"""
SELECT v.urlid, v.url,
       list_concat(list_transform(d.cats, lambda c: CASE WHEN c = v.category THEN 1.0 ELSE 0.0 END), {_NUMERIC_LIST_SQL}) AS features
FROM ({CLEAN_PAGE_TEST_SQL}) v, ({_CATEGORIES_SQL}) d
"""

UNSEEN_CATEGORIES_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS n_rows FROM ({CLEAN_PAGE_TEST_SQL})
WHERE category NOT IN (SELECT category FROM ({CLEAN_PAGE_TRAIN_SQL}))
GROUP BY category
"""

URL_SPLIT_SQL = f"""
SELECT urlid, url,
       CASE WHEN b < 8 THEN 'train' WHEN b = 8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT urlid, url, ('0x' || substr(md5('{SEED}:' || url), 1, 8))::BIGINT % 10 AS b FROM ({CLEAN_PAGE_TRAIN_SQL}))
"""

SLOT_STATS_SQL = f"""
WITH s AS (
  SELECT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS slot, unnest(features) AS x
  FROM ({LABELLED_VECTORS_SQL})
)
SELECT slot, avg(x) AS mean, stddev_samp(x) AS std, CAST(count(*) AS BIGINT) AS n FROM s GROUP BY slot
"""

FIRST_PAGES_TO_SCORE_SQL = f"""
SELECT urlid, url, category FROM ({CLEAN_PAGE_TEST_SQL}) ORDER BY urlid LIMIT 20
"""

NEWS_FLAG_AUC_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         count(*) FILTER (WHERE label = 1 AND news_flag = 1.0) AS tp,
         count(*) FILTER (WHERE label = 0 AND news_flag <> 1.0) AS tn
  FROM ({CLEAN_PAGE_TRAIN_SQL})
)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN (tp / n_pos + tn / n_neg) / 2 END AS auc,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS tpr,
       CASE WHEN n_neg > 0 THEN tn / n_neg END AS tnr,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM c
"""

LINK_RATIO_AUC_SQL = f"""
WITH g AS (
  SELECT link_word_ratio AS s, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM ({CLEAN_PAGE_TRAIN_SQL}) GROUP BY 1
), c AS (
  SELECT p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g
)
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc,
       CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg
FROM c
"""


def _rejected_pages_sql(table: str, labelled: bool) -> str:
    """Rejected records of ``table`` with the first failing rule as the reason."""

    def strip(c: str) -> str:
        return f"replace(CAST({c} AS VARCHAR), '\"', '')"

    checks = [
        f"WHEN NOT coalesce({strip(c)} = '?' OR regexp_matches({strip(c)}, '{src.DECIMAL_PATTERN}'), false) "
        f"THEN 'unreadable number in {c}'"
        for c in src.NUMERIC_FIELDS
    ]
    if labelled:
        checks.append(f"WHEN NOT coalesce({strip('label')} IN ('0', '1'), false) THEN 'label not 0 or 1'")
    checks.append("WHEN url IS NULL OR category IS NULL THEN 'missing field'")
    reason = "CASE " + " ".join(checks) + " END"
    return (
        f"SELECT '{table}' AS source, CAST(urlid AS VARCHAR) AS urlid, url, category, reason "
        f"FROM (SELECT *, {reason} AS reason FROM {table}) WHERE reason IS NOT NULL"
    )


REJECTED_PAGES_SQL = _rejected_pages_sql("page_train", True) + " UNION ALL " + _rejected_pages_sql("page_test", False)
