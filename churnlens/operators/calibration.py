"""Scores corrected to the churn rate that was observed at each of their levels."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """Per model, the never falling function of its score that fits the labels best by least squares.

    Rows are first counted per distinct score, so a common score costs one row. A
    fitted function holds one value per step. With 0/1 labels the steps' rates are
    growing fractions of whole counts, so n rows have at most about n^(2/3) steps.
    """
    levels = (scored.groupBy("model", "churn_probability")
              .agg(F.count(F.lit(1)).cast("double").alias("subscribers"), F.avg("label").alias("churn_rate")))
    isotonic = IsotonicRegression(featuresCol="churn_probability", labelCol="churn_rate", weightCol="subscribers")
    names = [r["model"] for r in scored.select("model").distinct().collect()]
    return {name: isotonic.fit(levels.filter(F.col("model") == name)) for name in sorted(names)}


def calibrate(scored: DataFrame, fitted: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """`scored` with calibrated_probability; each row is looked up in its model's steps, without a join."""
    parts = [function.setPredictionCol("calibrated_probability").transform(scored.filter(F.col("model") == name))
             for name, function in fitted.items()]
    return reduce(DataFrame.unionByName, parts or [scored.withColumn("calibrated_probability", F.lit(None).cast("double"))])


def calibrated_levels(calibrated: DataFrame) -> DataFrame:
    """Per model and distinct score: rows, observed churn rate and calibrated probability."""
    return calibrated.groupBy("model", "churn_probability").agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg("label").alias("churn_rate"),
        F.max("calibrated_probability").alias("calibrated_probability"))
