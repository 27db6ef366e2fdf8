"""Which subscribers need a new churn score, by the feed's latest state and the scores at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schema import KEY


def current_scores(risk_scores: DataFrame, model: str) -> DataFrame:
    """Per key, scored_at and churn_probability of the model's greatest run; copies are one."""
    newest = F.max(F.struct("run_id", "scored_at", "churn_probability")).alias("r")
    return (risk_scores.filter(F.col("model") == model).groupBy(KEY).agg(newest)
            .select(KEY, "r.scored_at", "r.churn_probability"))


def due_subscribers(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Latest feed records whose subscriber has no score ('unscored') or newer data than it ('stale').

    Adds `reason` and `old_probability`. A score without a probability counts as none.
    """
    old = current.withColumnRenamed("churn_probability", "old_probability")
    reason = (F.when(F.col("old_probability").isNull(), "unscored")
              .when(F.col("received_at") > F.col("scored_at"), "stale"))
    return latest.join(old, KEY, "left").withColumn("reason", reason).filter("reason IS NOT NULL").drop("scored_at")
