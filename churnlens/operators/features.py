"""Derived churn features: seven column expressions added to the joined record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import flag, is_exactly, nan_to_null, tenure_bucket
from churnlens.operators.reports import service_count
from churnlens.schema import FEATURE_TABLE_COLUMNS


def derive_features(df: DataFrame) -> DataFrame:
    """Add tenure_bucket, num_services, avg_charge_per_service, charge_to_tenure_ratio,
    is_month_to_month, has_internet and senior_and_alone; keep every row.

    Text tests are exact; NULL arithmetic gives NULL, never NaN.
    """
    total = nan_to_null("TotalCharges")
    return df.withColumns({
        "tenure_bucket": tenure_bucket("tenure"),
        "num_services": service_count().cast("int"),
    }).withColumns({
        "avg_charge_per_service": nan_to_null("MonthlyCharges") / (F.col("num_services") + 1),
        "charge_to_tenure_ratio": F.when(F.col("tenure") > 0, total / F.col("tenure")),
        "is_month_to_month": flag("Contract", "Month-to-month"),
        "has_internet": F.when(is_exactly("InternetService", "No"), 0).otherwise(1),
        "senior_and_alone": (F.coalesce(F.col("SeniorCitizen") == 1, F.lit(False))
                             & is_exactly("Partner", "No") & is_exactly("Dependents", "No")).cast("int"),
    })


def feature_table(denormalized: DataFrame) -> DataFrame:
    """The 21 joined columns followed by the seven derived features."""
    return derive_features(denormalized).select(*FEATURE_TABLE_COLUMNS)
