"""Two-class decision trees on page vectors, fitted with ``pyspark.ml``.

Every slot is passed as a continuous feature (the vector carries no
categorical metadata), so one-hot slots split at a threshold like any other
number.  A grid of fits runs in a small thread pool over one cached training
table; Spark schedules the concurrent jobs.  All fitted models are then scored
on the validation rows in one pass, each adding its prediction column.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators.metrics import confusion_aggs

VECTOR = "_vector"


def as_ml_input(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Add the ``VectorUDT`` column ``pyspark.ml`` expects."""
    return df.withColumn(VECTOR, array_to_vector(F.col(features_col)))


def fit_tree(
    train: DataFrame, impurity: str, max_depth: int, max_bins: int, seed: int = 42
) -> tuple[DecisionTreeClassificationModel, int]:
    """Fit one tree on ``train`` (which has ``label`` and ``_vector``); return it and its fit time in ms."""
    estimator = DecisionTreeClassifier(
        featuresCol=VECTOR,
        labelCol="label",
        impurity=impurity,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=max_depth > 10,
        checkpointInterval=10,
    )
    start = time.perf_counter()
    model = estimator.fit(train)
    return model, int(round((time.perf_counter() - start) * 1000))


def fit_many(
    train: DataFrame, settings: list[tuple[str, int, int]], seed: int = 42, parallelism: int = 4
) -> list[tuple[DecisionTreeClassificationModel, int]]:
    """Fit one tree per ``(impurity, depth, bins)`` setting, a few at a time."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(fit_tree, train, imp, depth, bins, seed) for imp, depth, bins in settings]
        return [f.result() for f in futures]


def predict(model: DecisionTreeClassificationModel, df: DataFrame, column: str = "prediction") -> DataFrame:
    """Add the 0/1 ``column`` predicted by ``model`` (``df`` has ``_vector``)."""
    m = model.copy()
    m.setPredictionCol(column).setRawPredictionCol("").setProbabilityCol("")
    return m.transform(df)


def confusion_of_models(models: list[DecisionTreeClassificationModel], df: DataFrame) -> list[dict]:
    """Confusion counts of every model on ``df``, from one aggregate."""
    scored = df.select("label", VECTOR)
    for k, m in enumerate(models):
        scored = predict(m, scored, f"_p{k}")
    aggs = []
    for k in range(len(models)):
        aggs += confusion_aggs(F.col(f"_p{k}"), F.col("label"), suffix=f"_{k}")
    row = scored.agg(*aggs).first()
    return [
        {"n_pos": row[f"n_pos_{k}"], "n_neg": row[f"n_neg_{k}"], "tp": row[f"tp_{k}"], "tn": row[f"tn_{k}"]}
        for k in range(len(models))
    ]
