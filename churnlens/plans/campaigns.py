"""Jobs behind retention campaigns: whom to address together, and whom to offer a longer contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import is_exactly, nan_to_null
from churnlens.operators import models, segments
from churnlens.plans import modeling
from churnlens.plans.modeling import Workspace
from churnlens.schema import KEY, TARGET

MONTHLY = "Month-to-month"
CENTRES = "segment_centres"


def segment_features(ws: Workspace, k: int = 4) -> DataFrame:
    """Group the stored feature rows into k segments, numbered from the highest churn rate.

    Stores the centres with their scaling, by which `assign_segments` places later
    subscribers, and the segment of every row. Returns one row per segment.
    """
    rows = modeling.read_features(ws)
    scaling = segments.fit_measure_scaling(rows)
    centres = segments.fit_segments(rows, scaling, k)
    means, deviations = map(list, zip(*scaling))
    schema = "segment int, centre array<double>, means array<double>, deviations array<double>"

    def table(order):
        return ws.spark.createDataFrame(
            [(number, centres[i].tolist(), means, deviations) for number, i in enumerate(order, 1)], schema)

    unordered = segments.summarize_segments(segments.assign_segments(rows, table(range(len(centres)))))
    by_churn = [r["segment"] - 1 for r in unordered.orderBy(F.desc("churn_rate"), "segment").collect() if r["segment"]]
    ws.store.write(CENTRES, table(by_churn))
    ws.store.write("subscriber_segments", segments.assign_segments(rows, ws.store.read(CENTRES)))
    return segments.summarize_segments(ws.store.read("subscriber_segments"))


def segment_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, revenue and churn of four segments of subscribers with similar tenure and charges."""
    ws, _ = modeling._features_from_tables(spark, tables_dir, "segment_subscribers")
    return segment_features(ws)


def upgrade_effect(ws: Workspace) -> DataFrame:
    """Churn probability of each retained month-to-month subscriber, as is and under a longer contract.

    Uses the saved logistic model; without one it fails and names the job that
    trains it. monthly_revenue_kept is the monthly charge times the greatest fall
    in probability that an offer could bring.
    """
    fitted, _ = models.load_model(ws.spark, ws.model_path(models.LOGISTIC))
    rows = modeling.read_features(ws).filter(is_exactly(TARGET, "No") & is_exactly("Contract", MONTHLY))
    chances = {"churn_probability": MONTHLY, "one_year_probability": "One year", "two_year_probability": "Two year"}
    for name, contract in chances.items():
        offered = rows.withColumns({"Contract": F.lit(contract), "is_month_to_month": F.lit(int(contract == MONTHLY))})
        rows = models.positive_probability(fitted, offered).withColumnRenamed("score", name).drop("prediction")
    saved = F.col("churn_probability") - F.least(*chances)
    return rows.select(KEY, "MonthlyCharges", *chances, (nan_to_null("MonthlyCharges") * saved).alias("monthly_revenue_kept"))
