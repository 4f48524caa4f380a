"""Feature vectors of page records: one-hot category slots, then numerics.

The category dictionary is a fitted model parameter: the distinct cleaned
categories of the labelled rows, indexed 0..K-1 in code-point order.  Pages get
their index by a join with it, and expressions over the vectors keep one size
for any number of categories.

Vectors are ``array<double>`` columns; models that need ``VectorUDT`` get it
through ``array_to_vector`` at the last step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.sources.pages import NUMERIC_FIELDS

# Largest dictionary (rows of a category and its index) broadcast to every task.
MAX_BROADCAST_ROWS = 500_000


def constants(values: Sequence[float]) -> Column:
    """Numbers as one constant array; a literal for each would make plans as long as the vectors."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


@dataclass(frozen=True)
class CategoryDictionary:
    """Sorted distinct categories; the position of a category is its index."""

    categories: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.categories)

    @property
    def width(self) -> int:
        return self.size + len(NUMERIC_FIELDS)

    def table(self, spark: SparkSession) -> DataFrame:
        """``category, category_index`` rows."""
        return spark.createDataFrame([(c, i) for i, c in enumerate(self.categories)], "category string, category_index int")


def fit_categories(pages: DataFrame) -> CategoryDictionary:
    """Learn the category dictionary from cleaned labelled pages."""
    # Python orders str by code point, matching Spark's binary string order.
    return CategoryDictionary(tuple(sorted(r["category"] for r in pages.select("category").distinct().collect())))


def with_features(pages: DataFrame, dictionary: CategoryDictionary, keep: list[str]) -> DataFrame:
    """Project ``keep`` columns plus the ``features`` vector: K one-hot slots, then the 14 numeric fields.

    An unseen category gives all-zero one-hot slots.
    """
    table, k, i = dictionary.table(pages.sparkSession), dictionary.size, F.col("category_index")
    zero, one = F.lit(0.0), F.array(F.lit(1.0))
    hot = F.concat(F.array_repeat(zero, i), one, F.array_repeat(zero, F.lit(k - 1) - i))
    one_hot = F.when(i.isNull(), F.array_repeat(zero, k)).otherwise(hot)
    numbers = F.array(*[F.col(c).cast("double") for c in NUMERIC_FIELDS])
    indexed = pages.join(F.broadcast(table) if k <= MAX_BROADCAST_ROWS else table, "category", "left")
    return indexed.select(*keep, F.concat(one_hot, numbers).alias("features"))


# ------------------------------------------------------------------ scaling


@dataclass(frozen=True)
class ScalerModel:
    """Per-slot mean and sample standard deviation (n - 1)."""

    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]
    n: int

    def scale(self, features: Column) -> Column:
        """Z-score every slot; a zero or undefined deviation gives 0.0."""
        means, stds = constants([m or 0.0 for m in self.means]), constants([s or 0.0 for s in self.stds])
        return F.transform(features, lambda x, j: F.when(stds[j] == 0.0, 0.0).otherwise((x - means[j]) / stds[j]))

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per slot: ``slot, mean, std, n``."""
        rows = [(j, m, s, self.n) for j, (m, s) in enumerate(zip(self.means, self.stds, strict=True))]
        return spark.createDataFrame(rows, "slot int, mean double, std double, n bigint")


def fit_scaler(vectors: DataFrame, width: int, one_hot: int = 0) -> ScalerModel:
    """Fit a :class:`ScalerModel` to vectors whose first ``one_hot`` slots are one-hot.

    Those slots follow from how often each is set; only the others are averaged.
    """
    x, others = F.col("features"), range(one_hot, width)
    sums = vectors.agg(F.count(F.lit(1)), *[f(x[j]) for f in (F.avg, F.stddev_samp) for j in others]).first()
    n, means, stds = sums[0], sums[1 : 1 + len(others)], sums[1 + len(others) :]
    slot = F.array_position(F.slice(x, 1, one_hot), F.lit(1.0))
    times = dict(map(tuple, vectors.groupBy(slot).count().collect())) if one_hot else {}
    counts = [times.get(j + 1, 0) for j in range(one_hot)]
    return ScalerModel(
        (*[c / n if n else None for c in counts], *means),
        (*[math.sqrt(c * (n - c) / (n * (n - 1))) if n > 1 else None for c in counts], *stds),
        n,
    )


def standard_scale(vectors: DataFrame, scaler: ScalerModel, keep: list[str]) -> DataFrame:
    return vectors.select(*keep, scaler.scale(F.col("features")).alias("features"))
