"""Churn reports and data-quality audits over the three subscriber tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import joins, quality, reports
from churnlens.sources.tables import Tables


def churn_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber count, share of all subscribers and monthly revenue per churn value."""
    t = Tables(spark, tables_dir)
    return reports.churn_overview(t.subscribers, t.billing_accounts)


def churn_by_contract_internet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per contract type and internet service over the three-way join."""
    t = Tables(spark, tables_dir)
    return reports.churn_by_contract_internet(t.subscribers, t.service_lines, t.billing_accounts)


def churn_by_tenure_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per tenure cohort, in cohort order."""
    return reports.churn_by_tenure_cohort(Tables(spark, tables_dir).subscribers)


def cohort_churn_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate per tenure cohort within each contract type."""
    return reports.cohort_churn_by_contract(Tables(spark, tables_dir).subscribers)


def charge_rank_in_contract(spark: SparkSession, tables_dir: str, limit: int = 30) -> DataFrame:
    """Subscribers ranked by monthly charge within contract; the first thirty rows."""
    t = Tables(spark, tables_dir)
    return reports.charge_rank_in_contract(t.subscribers, t.billing_accounts, limit)


def cumulative_revenue_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers and running monthly revenue by tenure month."""
    t = Tables(spark, tables_dir)
    return reports.cumulative_revenue_by_tenure(t.subscribers, t.billing_accounts)


def revenue_at_risk_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and annualized revenue of churned subscribers by payment method."""
    t = Tables(spark, tables_dir)
    return reports.revenue_at_risk_by_payment(t.subscribers, t.billing_accounts)


def churn_by_service_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate and mean monthly charge by number of add-on services."""
    t = Tables(spark, tables_dir)
    return reports.churn_by_service_count(t.subscribers, t.service_lines, t.billing_accounts)


def approx_charge_quantiles_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly charges per contract."""
    t = Tables(spark, tables_dir)
    return reports.approx_charge_quantiles_by_contract(t.subscribers, t.billing_accounts)


def denormalized_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat subscriber record rebuilt from the three tables."""
    t = Tables(spark, tables_dir)
    return joins.denormalize(t.subscribers, t.service_lines, t.billing_accounts)


def services_missing_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber rows without a service row."""
    t = Tables(spark, tables_dir)
    return quality.services_missing_subscribers(t.subscribers, t.service_lines)


def billing_missing_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber rows without a billing row."""
    t = Tables(spark, tables_dir)
    return quality.billing_missing_subscribers(t.subscribers, t.billing_accounts)


def duplicate_subscriber_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus subscriber rows beyond one per key."""
    return quality.duplicate_subscriber_ids(Tables(spark, tables_dir).subscribers)


def unexplained_null_total_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing rows missing lifetime charges although the subscriber has tenure."""
    t = Tables(spark, tables_dir)
    return quality.unexplained_null_total_charges(t.billing_accounts, t.subscribers)


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-row data-quality audit, zeros included."""
    t = Tables(spark, tables_dir)
    return quality.integrity_audit(t.subscribers, t.service_lines, t.billing_accounts)


def orphan_child_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service and billing rows whose key has no subscriber."""
    t = Tables(spark, tables_dir)
    return quality.orphan_child_rows(t.subscribers, t.service_lines, t.billing_accounts)


def conflicting_subscriber_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber keys held by rows that disagree."""
    return quality.conflicting_subscriber_duplicates(Tables(spark, tables_dir).subscribers)
