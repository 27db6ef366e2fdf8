"""Retention, reconciliation and standardized feed records."""

import datetime as dt

import pytest

from churnlens.operators.retention import expected_months, retention_curve
from churnlens.operators.standardize import standardize
from churnlens.plans import upkeep
from churnlens.plans.reference_sql import reference_sql
from churnlens.schema import FEED_COLUMNS, FEED_SCHEMA
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", ["retention_curve_by_contract", "expected_remaining_revenue", "reconcile_stored_tables"])
def test_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    assert_same(getattr(upkeep, name)(spark, tables_dir), reference_sql(name), tables_dir)


def test_retention_by_hand(spark):
    rows = [("A", 1, "Yes"), ("A", 1, "No"), ("A", 3, "Yes"), ("A", 5, "No"), ("B", 2, "Yes"), ("A", -1, "No"), ("A", 2, "yes")]
    curve = retention_curve(spark.createDataFrame(rows, "Contract string, tenure int, Churn string"))
    got = {(r["Contract"], r["tenure"]): (r["at_risk"], r["churned"], round(r["retained_share"], 9)) for r in curve.collect()}
    assert got == {("A", 1): (4, 1, 0.75), ("A", 3): (2, 1, 0.375), ("A", 5): (1, 0, 0.375), ("B", 2): (1, 1, 0.0)}
    months = {(r["Contract"], r["tenure"]): r["expected_months"] for r in expected_months(curve).collect()}
    # Month 2 at the full share, months 3 to 5 at half of it.
    assert months[("A", 1)] == pytest.approx(2.5) and months[("A", 3)] == pytest.approx(2) and months[("A", 5)] == 0


def test_standardized_record_by_hand(spark):
    """The records are made up, with deliberately damaged values."""
    at = dt.datetime(2026, 1, 1)
    base = dict.fromkeys(FEED_COLUMNS) | {"as_of": at, "received_at": at, "record_id": 1, "customerID": " 1234-abcde "}
    first = base | {"gender": " FEMALE ", "tenure": -1, "TotalCharges": " 1,234.50 ", "Churn": "maybe", "Contract": "  ",
                    "MonthlyCharges": float("nan"), "SeniorCitizen": 1}
    second = base | {"record_id": 2, "TotalCharges": "1e999", "PaymentMethod": "mailed CHECK"}
    third = base | {"record_id": 3, "TotalCharges": "12,34"}
    feed = spark.createDataFrame([tuple(r[c] for c in FEED_COLUMNS) for r in (first, first, second, third)], FEED_SCHEMA)
    a, b, c = standardize(feed).orderBy("record_id").collect()
    assert (a["customerID"], a["gender"], a["TotalCharges"], a["SeniorCitizen"]) == ("1234-ABCDE", "Female", 1234.5, 1)
    assert a["unreadable"] == ["tenure", "MonthlyCharges", "Churn"]
    assert (b["PaymentMethod"], b["TotalCharges"], b["unreadable"]) == ("Mailed check", None, ["TotalCharges"])
    assert c["unreadable"] == ["TotalCharges"]
