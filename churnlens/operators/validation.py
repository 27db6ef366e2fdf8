"""Validation of feed records against the export's schema, with a reason per rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.feed import distinct_records
from churnlens.schema import CATEGORY_LEVELS, KEY

# Rule names in reporting order.
RULES = ["bad_key", "bad_category", "bad_number", "bad_total"]
KEY_PATTERN = r"^[0-9]{4}-[A-Z]{5}\z"
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
CATEGORY_ORDER = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "Churn",
]


def _not_true(c: Column) -> Column:
    return ~F.coalesce(c, F.lit(False))


def rule_columns() -> dict[str, Column]:
    """Each rule as a boolean column that is true when the record breaks it."""
    bad_key = _not_true(F.col(KEY).rlike(KEY_PATTERN))
    bad_category = reduce(lambda a, b: a | b, [
        _not_true(F.col(c).isin(CATEGORY_LEVELS[c])) for c in CATEGORY_ORDER])
    bad_number = (_not_true(F.col("SeniorCitizen").isin(0, 1))
                  | _not_true(F.col("tenure").between(0, 72))
                  | _not_true(~F.isnan("MonthlyCharges") & (F.col("MonthlyCharges") > 0)))
    trimmed = F.trim(F.col("TotalCharges"))
    total_ok = (F.when(F.col("tenure") == 0, trimmed == "")
                .otherwise(trimmed.rlike(DECIMAL_PATTERN)))
    bad_total = F.col("tenure").between(0, 72) & _not_true(total_ok)
    return {"bad_key": bad_key, "bad_category": bad_category, "bad_number": bad_number,
            "bad_total": F.coalesce(bad_total, F.lit(False))}


def with_reasons(feed: DataFrame) -> DataFrame:
    """Distinct records with `reasons`: the names of the rules each breaks, in order."""
    rules = rule_columns()
    names = F.array(*[F.when(rules[r], F.lit(r)) for r in RULES])
    return distinct_records(feed).withColumn("reasons", F.filter(names, lambda x: x.isNotNull()))


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined records with reasons); together all distinct records."""
    checked = with_reasons(feed)
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.filter(F.size("reasons") > 0)
    return clean, quarantined


def validation_summary(feed: DataFrame) -> DataFrame:
    """Records failing each rule and records passing all, as five rows."""
    rules = rule_columns()
    d = distinct_records(feed)
    counts = d.agg(*[F.count_if(rules[r]).alias(r) for r in RULES],
                   F.count_if(~reduce(lambda a, b: a | b, rules.values())).alias("passed"))
    names = RULES + ["passed"]
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(n).alias("rule"),
                                           F.col(n).alias("records")) for i, n in enumerate(names)]))
    return counts.select(stacked.alias("s")).select(
        "s.rule", F.col("s.records").cast("long").alias("records"))
