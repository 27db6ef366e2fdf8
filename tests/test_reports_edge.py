"""Report and audit semantics on small tables made up for the test, with repeats, NULLs and ties."""

from churnlens.operators import reports
from churnlens.schema import BILLING_SCHEMA, SUBSCRIBERS_SCHEMA


def subscribers(spark, rows):
    full = [(k, "Female", 0, "No", "No", t, c, "Yes", p, ch) for k, t, c, p, ch in rows]
    return spark.createDataFrame(full, SUBSCRIBERS_SCHEMA)


def billing(spark, rows):
    return spark.createDataFrame(rows, BILLING_SCHEMA)


def test_cohorts_take_negative_and_null_tenure(spark):
    s = subscribers(spark, [("a", -1, "Two year", "x", "Yes"), ("b", None, "Two year", "x", "No"),
                            ("c", 12, "Two year", "x", "yes")])
    got = {r["tenure_cohort"]: (r["total_customers"], r["churned"]) for r in reports.churn_by_tenure_cohort(s).collect()}
    assert got == {"0-12 months": (2, 1), "49+ months": (1, 0)}


def test_rank_ties_share_and_skip(spark):
    s = subscribers(spark, [("a", 1, "One year", "x", "No"), ("b", 1, "One year", "x", "No"),
                            ("c", 1, "One year", "x", "No"), ("d", 1, None, "x", "No")])
    b = billing(spark, [("a", 90.0, 1.0), ("b", 90.0, 1.0), ("c", 80.0, 1.0), ("d", None, 1.0)])
    got = [(r["customerID"], r["charge_rank_in_contract"]) for r in reports.charge_rank_in_contract(s, b).collect()]
    assert got == [("d", 1), ("a", 1), ("b", 1), ("c", 3)]


def test_repeated_keys_multiply_joined_rows(spark):
    # Key k has two subscriber rows and three billing rows: six joined rows.
    s = subscribers(spark, [("k", 5, "One year", "Mailed check", "Yes"), ("k", 5, "One year", "Mailed check", "Yes"),
                            ("m", 5, "One year", "Mailed check", "No")])
    b = billing(spark, [("k", 10.0, 1.0), ("k", 20.0, 1.0), ("k", None, 1.0)])
    over = {r["Churn"]: r for r in reports.churn_overview(s, b).collect()}
    assert over["Yes"]["customer_count"] == 6
    assert over["Yes"]["total_monthly_revenue"] == 60.0
    assert over["Yes"]["pct_of_total"] == 200.0
    assert "No" not in over
    risk = reports.revenue_at_risk_by_payment(s, b).first()
    assert (risk["churned_customers"], risk["monthly_revenue_at_risk"], risk["annualized_revenue_at_risk"]) == (6, 60.0, 720.0)
