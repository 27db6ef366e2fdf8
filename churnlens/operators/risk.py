"""Dashboard datasets over deployed churn scores.

Scores are the latest non-NULL score per subscriber of one model. Subscriber
attributes come from every subscriber row of the key, so repeated rows repeat
the score; those repeats are carried as per-key row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import money_sum, round_money, tenure_bucket
from churnlens.operators.evaluation import latest_scores
from churnlens.schema import KEY

DASHBOARD_MODEL = "logistic_regression"
DASHBOARD_THRESHOLD = 0.5


def dashboard_scores(risk_scores: DataFrame, subscribers: DataFrame,
                     model: str = DASHBOARD_MODEL, threshold: float = DASHBOARD_THRESHOLD) -> DataFrame:
    """(customerID, churn_probability, predicted) for the dashboard model; >= threshold churns."""
    latest = latest_scores(risk_scores.filter(F.col("model") == model), subscribers)
    return latest.select(KEY, "churn_probability",
                         (F.col("churn_probability") >= threshold).alias("predicted"))


def _kpis(rows, probability_sum, predicted):
    return [F.sum(rows).cast("long").alias("rows"),
            (F.sum(probability_sum) / F.sum(rows)).alias("avg_churn_probability"),
            F.coalesce(F.sum(predicted), F.lit(0)).cast("long").alias("predicted_churners")]


def risk_kpis(scores: DataFrame) -> DataFrame:
    """Scored subscribers, mean probability and predicted churners, as one row."""
    return scores.agg(F.count(F.lit(1)).alias("subscribers"),
                      F.avg("churn_probability").alias("avg_churn_probability"),
                      F.count_if("predicted").alias("predicted_churners"))


def risk_by_contract(scores: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per contract: joined rows, mean probability and predicted churners."""
    per_key = subscribers.groupBy(KEY, "Contract").agg(F.count(F.lit(1)).alias("n"))
    j = scores.join(per_key, KEY)
    return j.groupBy("Contract").agg(*_kpis(
        F.col("n"), F.col("n") * F.col("churn_probability"),
        F.when(F.col("predicted"), F.col("n")).otherwise(0))).orderBy(F.asc_nulls_first("Contract"))


def top_at_risk(scores: DataFrame, subscribers: DataFrame, billing: DataFrame, k: int = 100) -> DataFrame:
    """The k joined rows of highest probability, then customerID.

    Each scored key yields at least one joined row, so the first k rows come
    from the first k keys; only those keys are joined to their attributes.
    """
    top_keys = scores.orderBy(F.desc("churn_probability"), KEY).limit(k)
    # At most k rows: a bounded broadcast side.
    top_keys = F.broadcast(top_keys.select(KEY, "churn_probability"))
    charges = billing.select(KEY, "MonthlyCharges").join(top_keys.select(KEY), KEY, "left_semi")
    rows = (top_keys.join(subscribers.select(KEY, "tenure", "Contract"), KEY)
            .join(charges, KEY, "left"))
    return (rows.orderBy(F.desc("churn_probability"), KEY).limit(k)
            .select(KEY, "tenure", "MonthlyCharges", "Contract", "churn_probability"))


DEFAULT_SLICE = {
    "tenure_buckets": ["0-1yr", "1-2yr"],
    "internet_services": ["Fiber optic"],
    "payment_methods": ["Electronic check"],
}


def sliced_risk_kpis(scores: DataFrame, subscribers: DataFrame, service_lines: DataFrame,
                     tenure_buckets=None, internet_services=None, payment_methods=None) -> DataFrame:
    """Dashboard figures over joined rows inside the chosen slices (NULL never matches)."""
    tenure_buckets = DEFAULT_SLICE["tenure_buckets"] if tenure_buckets is None else tenure_buckets
    internet_services = (DEFAULT_SLICE["internet_services"] if internet_services is None
                         else internet_services)
    payment_methods = DEFAULT_SLICE["payment_methods"] if payment_methods is None else payment_methods
    s = (subscribers.filter(tenure_bucket("tenure").isin(list(tenure_buckets))
                            & F.col("PaymentMethod").isin(list(payment_methods)))
         .groupBy(KEY).agg(F.count(F.lit(1)).alias("ns")))
    v = (service_lines.filter(F.col("InternetService").isin(list(internet_services)))
         .groupBy(KEY).agg(F.count(F.lit(1)).alias("nv")))
    j = scores.join(s, KEY).join(v, KEY).withColumn("n", F.col("ns") * F.col("nv"))
    return j.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        (F.sum(F.col("n") * F.col("churn_probability")) / F.sum("n")).alias("avg_churn_probability"),
        F.coalesce(F.sum(F.when(F.col("predicted"), F.col("n")).otherwise(0)), F.lit(0))
        .cast("long").alias("predicted_churners"))


def predicted_revenue_at_risk(scores: DataFrame, subscribers: DataFrame, billing: DataFrame) -> DataFrame:
    """Monthly and annualized revenue of predicted churners' joined rows per payment method."""
    churners = scores.filter("predicted").select(KEY)
    s = subscribers.groupBy(KEY, "PaymentMethod").agg(F.count(F.lit(1)).alias("ns"))
    b = billing.groupBy(KEY).agg(F.count(F.lit(1)).alias("nb"), money_sum("MonthlyCharges").alias("rev"))
    j = churners.join(s, KEY).join(b, KEY)
    out = j.groupBy("PaymentMethod").agg(
        F.sum(F.col("ns") * F.col("nb")).cast("long").alias("predicted_churners"),
        F.sum(F.col("ns") * F.col("rev")).alias("rev"))
    return out.select("PaymentMethod", "predicted_churners",
                      round_money("rev").alias("monthly_revenue_at_risk"),
                      round_money(F.col("rev") * 12).alias("annualized_revenue_at_risk")).orderBy(
        F.desc_nulls_last("monthly_revenue_at_risk"))
