"""Churn reports over the subscriber tables: overview, segments, cohorts, revenue.

Joined-row counts and sums come from key profiles (see `joins`), so the plans
shuffle one row per key and table rather than the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import (TENURE_COHORTS, is_exactly, money_sum, pct_1dp,
                                         round_money, tenure_cohort)
from churnlens.operators.joins import join_profiles, key_profile, multiplicity
from churnlens.schema import ADDON_COLUMNS, KEY, POSITIVE, TARGET


def _churned(col: str = TARGET):
    return F.count_if(is_exactly(col, POSITIVE))


def churn_overview(subscribers: DataFrame, billing: DataFrame) -> DataFrame:
    """Count, share of all subscriber rows and monthly revenue per churn value.

    The share divides by every subscriber row, joined or not, so shares need not
    sum to 100. Revenue is an exact decimal sum rounded to cents.
    """
    s = key_profile(subscribers, [TARGET])
    b = key_profile(billing, [], revenue=money_sum("MonthlyCharges"))
    j = join_profiles([s, b])
    grouped = j.groupBy(TARGET).agg(
        F.sum(multiplicity(["n0", "n1"])).alias("customer_count"),
        F.sum(F.col("n0") * F.col("revenue")).alias("revenue"))
    total = subscribers.agg(F.count(F.lit(1)).alias("all_rows"))
    return (grouped.crossJoin(F.broadcast(total))
            .select(TARGET, "customer_count",
                    pct_1dp("customer_count", "all_rows").alias("pct_of_total"),
                    round_money("revenue").alias("total_monthly_revenue")))


def churn_by_contract_internet(subscribers: DataFrame, service_lines: DataFrame,
                               billing: DataFrame) -> DataFrame:
    """Churn rate per (Contract, InternetService) over the three-way join, highest first."""
    s = key_profile(subscribers, ["Contract"], churned=_churned())
    v = key_profile(service_lines, ["InternetService"])
    b = key_profile(billing, [])
    j = join_profiles([s, v, b])
    out = j.groupBy("Contract", "InternetService").agg(
        F.sum(multiplicity(["n0", "n1", "n2"])).alias("total_customers"),
        F.sum(F.col("churned") * F.col("n1") * F.col("n2")).alias("churned_customers"))
    out = out.withColumn("churn_rate_pct", pct_1dp("churned_customers", "total_customers"))
    return out.orderBy(F.desc("churn_rate_pct"), "Contract", "InternetService")


def _cohort_rates(subscribers: DataFrame, extra: list[str]) -> DataFrame:
    grouped = (subscribers.withColumn("tenure_cohort", tenure_cohort("tenure"))
               .groupBy("tenure_cohort", *extra)
               .agg(F.count(F.lit(1)).alias("total_customers"), _churned().alias("churned")))
    return grouped.withColumn("churn_rate_pct", pct_1dp("churned", "total_customers"))


def _cohort_index():
    return F.array_position(F.array(*[F.lit(c) for c in TENURE_COHORTS]), F.col("tenure_cohort"))


def churn_by_tenure_cohort(subscribers: DataFrame) -> DataFrame:
    """Churn rate per tenure cohort, in cohort order."""
    return (_cohort_rates(subscribers, []).orderBy(_cohort_index())
            .select("tenure_cohort", "total_customers", "churned", "churn_rate_pct"))


def cohort_churn_by_contract(subscribers: DataFrame) -> DataFrame:
    """Churn rate per tenure cohort within each contract type."""
    return (_cohort_rates(subscribers, ["Contract"])
            .orderBy(_cohort_index(), F.asc_nulls_first("Contract"))
            .select("tenure_cohort", "Contract", "total_customers", "churned", "churn_rate_pct"))


def charge_rank_in_contract(subscribers: DataFrame, billing: DataFrame, limit: int = 30) -> DataFrame:
    """Rank joined rows by monthly charge within each contract; the first `limit` rows.

    The rank is 1 + the joined rows of the contract with a strictly higher
    charge (NULL below every number). Joined rows are represented by weighted
    (key, Contract, charge) rows, ranks are computed on distinct charges per
    contract, and only rows that can reach the first `limit` are expanded.
    """
    s = key_profile(subscribers, ["Contract"])
    b = key_profile(billing, ["MonthlyCharges"])
    weighted = join_profiles([s, b]).withColumn("m", multiplicity(["n0", "n1"]))
    per_charge = weighted.groupBy("Contract", "MonthlyCharges").agg(F.sum("m").alias("w"))
    order = Window.partitionBy("Contract").orderBy(F.desc_nulls_last("MonthlyCharges"))
    ranked = (per_charge
              .withColumn("above", F.coalesce(F.sum("w").over(
                  order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .filter(F.col("above") < limit)  # before the cast: counts may exceed an int
              .select("Contract", "MonthlyCharges", (F.col("above") + 1).cast("int").alias("charge_rank_in_contract")))
    # At most `limit` distinct charges per contract survive the filter, so the
    # ranked side is bounded by contracts x limit rows.
    # NULL contract and NULL charge are values of their own: join null-safely.
    r = ranked.withColumnRenamed("Contract", "r_contract").withColumnRenamed("MonthlyCharges", "r_charge")
    top = weighted.join(
        F.broadcast(r),
        F.col("Contract").eqNullSafe(F.col("r_contract"))
        & F.col("MonthlyCharges").eqNullSafe(F.col("r_charge")))
    top = top.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least(F.col("m"), F.lit(limit)))))
    return (top.orderBy(F.asc_nulls_first("Contract"), "charge_rank_in_contract", KEY)
            .limit(limit)
            .select(KEY, "Contract", "MonthlyCharges", "charge_rank_in_contract"))


def cumulative_revenue_by_tenure(subscribers: DataFrame, billing: DataFrame) -> DataFrame:
    """Joined rows and running monthly revenue by tenure, NULL tenure first.

    The running total runs over one row per distinct tenure.
    """
    s = key_profile(subscribers, ["tenure"])
    b = key_profile(billing, [], revenue=F.sum("MonthlyCharges"))
    j = join_profiles([s, b])
    per_tenure = j.groupBy("tenure").agg(
        F.sum(multiplicity(["n0", "n1"])).alias("customers_at_this_tenure"),
        F.sum(F.col("n0") * F.col("revenue")).alias("revenue"))
    running = Window.orderBy(F.asc_nulls_first("tenure")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (per_tenure
            .withColumn("cumulative_monthly_revenue", F.sum("revenue").over(running))
            .orderBy(F.asc_nulls_first("tenure"))
            .select("tenure", "customers_at_this_tenure", "cumulative_monthly_revenue"))


def revenue_at_risk_by_payment(subscribers: DataFrame, billing: DataFrame) -> DataFrame:
    """Monthly and annualized revenue of churned rows per payment method, highest first."""
    s = key_profile(subscribers.filter(is_exactly(TARGET, POSITIVE)), ["PaymentMethod"])
    b = key_profile(billing, [], revenue=money_sum("MonthlyCharges"))
    j = join_profiles([s, b])
    out = j.groupBy("PaymentMethod").agg(
        F.sum(multiplicity(["n0", "n1"])).alias("churned_customers"),
        F.sum(F.col("n0") * F.col("revenue")).alias("revenue"))
    return (out.select("PaymentMethod", "churned_customers",
                       round_money("revenue").alias("monthly_revenue_at_risk"),
                       round_money(F.col("revenue") * 12).alias("annualized_revenue_at_risk"))
            .orderBy(F.desc_nulls_last("monthly_revenue_at_risk"), F.asc_nulls_first("PaymentMethod")))


def service_count(columns: list[str] = ADDON_COLUMNS):
    """How many of the add-on columns are exactly 'Yes' (NULL and variants count 0)."""
    total = None
    for c in columns:
        term = is_exactly(c, "Yes").cast("int")
        total = term if total is None else total + term
    return total


def churn_by_service_count(subscribers: DataFrame, service_lines: DataFrame,
                           billing: DataFrame) -> DataFrame:
    """Churn rate and mean monthly charge by number of add-on services."""
    s = key_profile(subscribers, [], churned=_churned())
    v = key_profile(service_lines.withColumn("num_services", service_count()), ["num_services"])
    b = key_profile(billing, [], charge_sum=F.sum("MonthlyCharges"),
                    charge_n=F.count("MonthlyCharges"))
    j = join_profiles([s, v, b])
    out = j.groupBy("num_services").agg(
        F.sum(multiplicity(["n0", "n1", "n2"])).alias("total_customers"),
        F.sum(F.col("churned") * F.col("n1") * F.col("n2")).alias("churned"),
        F.sum(F.col("n0") * F.col("n1") * F.col("charge_sum")).alias("charge_sum"),
        F.sum(F.col("n0") * F.col("n1") * F.col("charge_n")).alias("charge_n"))
    return (out.select(F.col("num_services").cast("int").alias("num_services"), "total_customers",
                       "churned", pct_1dp("churned", "total_customers").alias("churn_rate_pct"),
                       F.when(F.col("charge_n") > 0, F.col("charge_sum") / F.col("charge_n"))
                       .alias("avg_monthly_charges"))
            .orderBy("num_services"))


def approx_charge_quantiles_by_contract(subscribers: DataFrame, billing: DataFrame,
                                        accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly charge per contract.

    Uses Spark's mergeable quantile sketch; the rank error is at most
    n / accuracy. NULL and NaN charges are left out.
    """
    joined = (subscribers.select(KEY, "Contract")
              .join(billing.select(KEY, "MonthlyCharges"), KEY))
    charge = F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges"))
    q = F.percentile_approx(charge, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (joined.groupBy("Contract").agg(q.alias("q"))
            .select("Contract", *[F.col("q")[i].alias(n) for i, n in
                                  enumerate(["q25", "q50", "q75", "q90"])]))
