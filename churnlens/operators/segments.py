"""Segments of similar subscribers: k-means over tenure and charges.

Starting centres are searched on a grid: rows in the same small cell count as
one weighted point, so many starts cost little however many rows there are. The
best start is then refined on all rows, one small aggregation a pass.
"""

from __future__ import annotations

import numpy as np

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import is_exactly, nan_to_null
from churnlens.schema import KEY, NUMERIC_TESTED, POSITIVE, TARGET

CELLS_PER_DEVIATION = 16
STARTS = 8


def measures() -> list[Column]:
    """Tenure, monthly and total charges; missing ones count as 0."""
    return [F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in NUMERIC_TESTED]


def fit_measure_scaling(rows: DataFrame) -> list[tuple[float, float]]:
    """(mean, population deviation) of each measure over all rows; a constant has deviation 1."""
    row = rows.select(*measures()).agg(*[f(c) for c in NUMERIC_TESTED for f in (F.avg, F.stddev_pop)]).first()
    return [(mean or 0.0, deviation or 1.0) for mean, deviation in zip(row[::2], row[1::2])]


def scaled(scaling: list[tuple[float, float]]) -> list[Column]:
    return [(value - mean) / deviation for value, (mean, deviation) in zip(measures(), scaling)]


def nearest_centre(values: list[Column], centres: np.ndarray) -> Column:
    """Index of the nearest centre, ties to the first."""
    distances = [sum(((v - float(c)) * (v - float(c)) for v, c in zip(values, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(distances)]))["i"]


def starting_centres(points: DataFrame, k: int) -> np.ndarray:
    """The best of several k-means fits over grid cells of `points` (columns z0, z1, ...), or all distinct points if few."""
    columns = points.columns
    cells = (points.groupBy(*[F.round(F.col(c) * CELLS_PER_DEVIATION).alias(f"cell_{c}") for c in columns])
             .agg(F.count(F.lit(1)).cast("double").alias("rows"), *[F.avg(c).alias(c) for c in columns])
             .select("rows", F.array(*columns).alias("features")).cache())
    if cells.count() <= k:  # the rows are few or nearly equal: work on distinct points
        cells.unpersist()
        cells = points.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("rows")).select(
            "rows", F.array(*columns).alias("features")).cache()
        few = cells.limit(k + 1).collect()
        if len(few) <= k:
            return np.array(sorted(r["features"] for r in few)).reshape(-1, len(columns))
    vectors = cells.withColumn("features", array_to_vector("features"))
    fits = [KMeans(k=k, seed=seed, weightCol="rows", maxIter=50, tol=1e-6).fit(vectors) for seed in range(STARTS)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    cells.unpersist()
    return np.array(best.clusterCenters())


def fit_segments(rows: DataFrame, scaling: list[tuple[float, float]], k: int = 4, max_passes: int = 100) -> np.ndarray:
    """Scaled centres of at most k segments, each the mean of the rows nearest to it."""
    columns = [f"z{i}" for i in range(len(scaling))]
    points = rows.select(*[value.alias(c) for c, value in zip(columns, scaled(scaling))]).cache()
    centres = starting_centres(points, k)
    for _ in range(max_passes if len(centres) else 0):
        means = (points.groupBy(nearest_centre([F.col(c) for c in columns], centres).alias("i"))
                 .agg(*[F.avg(c).alias(c) for c in columns]).collect())
        moved = centres.copy()
        for row in means:
            moved[row["i"]] = [row[c] for c in columns]
        done = np.abs(moved - centres).max() < 1e-9
        centres = moved
        if done:
            break
    points.unpersist()
    return centres


def assign_segments(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Key, label, measures and segment of each row; `centres` is the stored table of one earlier fit.

    That table holds a row per segment: its number, its scaled centre, and the scaling's means and deviations.
    """
    stored = centres.orderBy("segment").collect()
    if not stored:
        return rows.select(KEY, TARGET, *measures(), F.lit(None).cast("int").alias("segment"))
    scaling = list(zip(stored[0]["means"], stored[0]["deviations"]))
    nearest = nearest_centre(scaled(scaling), np.array([r["centre"] for r in stored]))
    numbers = F.array(*[F.lit(r["segment"]) for r in stored])
    return rows.select(KEY, TARGET, *measures(), F.get(numbers, nearest).alias("segment"))


def summarize_segments(assigned: DataFrame) -> DataFrame:
    """Size, means, monthly revenue and churn rate of each segment."""
    return assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg("tenure").alias("mean_tenure"),
        F.avg("MonthlyCharges").alias("mean_monthly_charges"), F.avg("TotalCharges").alias("mean_total_charges"),
        F.sum("MonthlyCharges").alias("monthly_revenue"),
        F.avg(is_exactly(TARGET, POSITIVE).cast("double")).alias("churn_rate"))
