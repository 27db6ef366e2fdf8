"""How long subscribers stay: retention curves and the revenue still to expect.

Both work on one row per contract and tenure month. Tenure counts months, so
these tables stay small however many subscribers there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import is_exactly, nan_to_null
from churnlens.schema import KEY, POSITIVE, TARGET


def retention_curve(subscribers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share retained after each tenure month, per contract.

    A churned row left in its tenure month; a retained one is known up to its
    tenure month only. Rows without a valid tenure or label are left out.
    """
    months = (subscribers.filter((F.col("tenure") >= 0) & F.col(TARGET).isin(POSITIVE, "No"))
              .groupBy("Contract", "tenure")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_exactly(TARGET, POSITIVE)).alias("churned")))
    by_month = Window.partitionBy("Contract").orderBy("tenure")
    at_risk = F.sum("rows").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stayed = F.col("at_risk") - F.col("churned")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A product as a sum of logarithms; from a month in which all leave, the share is 0.
    share = (F.when(F.min(stayed).over(earlier) == 0, 0.0)
             .otherwise(F.exp(F.sum(F.when(stayed > 0, F.log(stayed / F.col("at_risk")))).over(earlier))))
    return months.withColumn("at_risk", at_risk).select(
        "Contract", "tenure", F.col("at_risk").cast("long").alias("at_risk"), F.col("churned").cast("long").alias("churned"),
        share.alias("retained_share"))


def expected_months(curve: DataFrame) -> DataFrame:
    """Per contract and listed tenure: months a subscriber of that tenure will still stay, up to the last listed one.

    The share of a month that isn't listed is that of the last listed month before it.
    """
    by_month = Window.partitionBy("Contract").orderBy("tenure")
    width = F.lead("tenure").over(by_month) - F.col("tenure")  # months for which this share holds
    later = by_month.rowsBetween(1, Window.unboundedFollowing)
    own = F.coalesce(F.col("width") - 1, F.lit(0))
    # The last listed month counts itself only.
    area = F.col("retained_share") * F.coalesce("width", F.lit(1))
    return (curve.withColumn("width", width).withColumn("area", area)
            .withColumn("after", F.coalesce(F.sum("area").over(later), F.lit(0.0)))
            .select("Contract", "tenure", F.when(F.col("width").isNull(), 0.0).otherwise(
                own + F.try_divide("after", "retained_share")).alias("expected_months")))


def expected_revenue(subscribers: DataFrame, billing: DataFrame) -> DataFrame:
    """Months and revenue still to expect of each current subscriber with a billing row."""
    months = expected_months(retention_curve(subscribers)).select(
        F.col("Contract").alias("_contract"), F.col("tenure").alias("_tenure"), "expected_months")
    current = (subscribers.filter(is_exactly(TARGET, "No") & (F.col("tenure") >= 0))
               .select(KEY, "Contract", "tenure").join(billing.select(KEY, "MonthlyCharges"), KEY))
    return (current.join(months, F.col("Contract").eqNullSafe(F.col("_contract")) & (F.col("tenure") == F.col("_tenure")))
            .select(KEY, "Contract", "tenure", "MonthlyCharges", "expected_months",
                    (nan_to_null("MonthlyCharges") * F.col("expected_months")).alias("expected_revenue")))
