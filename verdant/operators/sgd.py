"""Logistic regression by (mini-batch) gradient descent over DataFrames.

Model: weights ``w`` with no intercept and no regularisation, starting at
zero.  Step ``t = 1, 2, ...`` samples each row with probability ``fraction``
(every row when it is 1.0), and, when the sample is not empty, sets

    w <- w - (step / sqrt(t)) * mean over sampled rows of (sigmoid(w.x) - y) * x

From the second applied update on, a run stops after the first update whose
change has norm below ``0.001 * max(|w|, 1)``.  A class is predicted 1 only
when ``w.x > 0``.

Each step is one pass over the (checkpointed) training table with
``mapInPandas``: every partition turns its rows into a NumPy matrix and returns
the partial gradient sums and sample sizes of all settings at once, one small
row per partition, which the driver adds up -- the shape of MLlib's tree
aggregate.  Weights travel in the task closure, so the plan is the same at
every step and nothing is recompiled.  A tuning grid advances all its
(step, fraction) settings in the same pass, and because the sample of step
``t`` depends only on the seed, ``t`` and the row key, a run of ``T``
iterations is a prefix of any longer run: the whole grid costs as many passes
as its longest run.
"""

from __future__ import annotations

import math
import sys
import time
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.operators.features import constants

CONVERGENCE_TOL = 0.001

# The per-partition functions below run in Python workers; shipping this
# module by value lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LinearModel:
    """Weights of a margin ``w.x``; class 1 when the margin is above 0."""

    weights: tuple[float, ...]

    def margin(self, features: Column) -> Column:
        return margin(self.weights, features)

    def prediction(self, features: Column) -> Column:
        return F.when(self.margin(features) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def margin(weights: tuple[float, ...] | list[float], features: Column) -> Column:
    products = F.zip_with(features, constants(weights), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def sample_uniform(seed: int, step: int, keys: np.ndarray) -> np.ndarray:
    """A uniform value in [0, 1) per (seed, step, row key): SplitMix64 of the triple."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = x + np.uint64((seed * 0x100000001B3 + step * 0x2545F4914F6CDD1D) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return (x >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def _matrix(pdf: pd.DataFrame, col: str, width: int) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, width))
    return np.stack(pdf[col].to_numpy()).astype(np.float64, copy=False).reshape(len(pdf), width)


def _gradient_pass(
    train: DataFrame, weights: np.ndarray, fractions: np.ndarray, seed: int, step: int,
    features_col: str, label_col: str, key_col: str | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Gradient sums (settings x width) and sample sizes of one step."""
    n_set, width = weights.shape

    def partial(batches):
        g = np.zeros((n_set, width))
        n = np.zeros(n_set)
        for pdf in batches:
            x = _matrix(pdf, "x", width)
            y = pdf["y"].to_numpy(dtype=np.float64)
            with np.errstate(over="ignore"):
                err = 1.0 / (1.0 + np.exp(-(x @ weights.T))) - y[:, None]
            if key_col is not None:
                u = sample_uniform(seed, step, pdf["k"].to_numpy())
                inside = u[:, None] < fractions[None, :]
                err = np.where(inside, err, 0.0)
                n += inside.sum(axis=0)
            else:
                n += len(pdf)
            g += err.T @ x
        yield pd.DataFrame({"n": [n.tolist()], "g": [g.ravel().tolist()]})

    cols = [F.col(features_col).alias("x"), F.col(label_col).cast("double").alias("y")]
    if key_col is not None:
        cols.append(F.col(key_col).alias("k"))
    rows = train.select(*cols).mapInPandas(partial, "n array<double>, g array<double>").collect()
    g_total = np.zeros((n_set, width))
    n_total = np.zeros(n_set)
    for r in rows:
        n_total += np.asarray(r["n"])
        g_total += np.asarray(r["g"]).reshape(n_set, width)
    return g_total, n_total


@dataclass
class _Run:
    step: float
    fraction: float
    weights: list[float]
    updates: int = 0
    converged: bool = False
    stopped_at: int | None = None
    snapshots: dict[int, tuple[tuple[float, ...], float]] = field(default_factory=dict)


def _norm(v: list[float]) -> float:
    return math.sqrt(sum(x * x for x in v))


def sgd_paths(
    train: DataFrame,
    width: int,
    settings: list[tuple[float, float]],
    checkpoints: list[int],
    seed: int = 42,
    features_col: str = "features",
    label_col: str = "label",
    key_col: str = "row_key",
) -> list[dict[int, tuple[tuple[float, ...], float]]]:
    """Run every ``(step, fraction)`` setting for ``max(checkpoints)`` steps.

    Returns, per setting, ``{T: (weights after T steps, elapsed seconds)}`` for
    each ``T`` in ``checkpoints``; a run that stopped early keeps its final
    weights for every later ``T``.  ``train`` should be checkpointed or cached:
    it is scanned once per step.  ``key_col`` is needed only when a fraction
    is below 1.
    """
    max_iter = max(checkpoints)
    runs = [_Run(step=s, fraction=f, weights=[0.0] * width) for s, f in settings]
    sampled = any(f < 1.0 for _, f in settings)
    start = time.perf_counter()
    for t in range(1, max_iter + 1):
        active = [i for i, r in enumerate(runs) if not r.converged]
        if not active:
            break
        weights = np.array([runs[i].weights for i in active], dtype=np.float64).reshape(len(active), width)
        fractions = np.array([runs[i].fraction for i in active], dtype=np.float64)
        g, n = _gradient_pass(
            train, weights, fractions, seed, t, features_col, label_col, key_col if sampled else None
        )
        for a, i in enumerate(active):
            r = runs[i]
            if n[a] > 0:
                rate = r.step / math.sqrt(t)
                new = [float(w - rate * (g[a, j] / n[a])) for j, w in enumerate(r.weights)]
                delta = _norm([x - y for x, y in zip(new, r.weights)])
                r.weights = new
                r.updates += 1
                if r.updates >= 2 and delta < CONVERGENCE_TOL * max(_norm(new), 1.0):
                    r.converged = True
                    r.stopped_at = t
        elapsed = time.perf_counter() - start
        for r in runs:
            if t in checkpoints and t not in r.snapshots:
                r.snapshots[t] = (tuple(r.weights), elapsed)
            if r.converged:
                for c in checkpoints:
                    if c >= t and c not in r.snapshots:
                        r.snapshots[c] = (tuple(r.weights), elapsed)
    elapsed = time.perf_counter() - start
    for r in runs:
        for c in checkpoints:
            r.snapshots.setdefault(c, (tuple(r.weights), elapsed))
    return [r.snapshots for r in runs]


def fit_sgd(
    train: DataFrame,
    width: int,
    iterations: int = 5,
    step: float = 10.0,
    fraction: float = 1.0,
    seed: int = 42,
) -> LinearModel:
    """Fit one model; see :func:`sgd_paths`."""
    paths = sgd_paths(train, width, [(step, fraction)], [iterations], seed)
    return LinearModel(paths[0][iterations][0])


def confusion_many(df: DataFrame, models: list[LinearModel], features_col: str = "features") -> list[dict]:
    """Confusion counts of many linear models in one pass over ``df``."""
    if not models:
        return []
    w = np.array([m.weights for m in models], dtype=np.float64)
    k, width = w.shape

    def partial(batches):
        tp = np.zeros(k)
        tn = np.zeros(k)
        pos = neg = 0
        for pdf in batches:
            x = _matrix(pdf, "x", width)
            y = pdf["y"].to_numpy(dtype=np.float64)
            positive = (x @ w.T) > 0
            tp += (positive & (y == 1.0)[:, None]).sum(axis=0)
            tn += (~positive & (y == 0.0)[:, None]).sum(axis=0)
            pos += int((y == 1.0).sum())
            neg += int((y == 0.0).sum())
        yield pd.DataFrame({"pos": [pos], "neg": [neg], "tp": [tp.tolist()], "tn": [tn.tolist()]})

    rows = (
        df.select(F.col(features_col).alias("x"), F.col("label").cast("double").alias("y"))
        .mapInPandas(partial, "pos bigint, neg bigint, tp array<double>, tn array<double>")
        .collect()
    )
    pos = sum(r["pos"] for r in rows)
    neg = sum(r["neg"] for r in rows)
    tp = np.sum([r["tp"] for r in rows], axis=0) if rows else np.zeros(k)
    tn = np.sum([r["tn"] for r in rows], axis=0) if rows else np.zeros(k)
    return [{"n_pos": pos, "n_neg": neg, "tp": int(tp[i]), "tn": int(tn[i])} for i in range(k)]


def hard_auc(counts: dict) -> float | None:
    """(TPR + TNR) / 2 from confusion counts; None when a class is missing."""
    if not counts["n_pos"] or not counts["n_neg"]:
        return None
    return (counts["tp"] / counts["n_pos"] + counts["tn"] / counts["n_neg"]) / 2.0
