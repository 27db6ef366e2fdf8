"""Feed operators on made-up records: neighbors across time segments, approximations, rules."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from churnlens.operators import feed, validation
from churnlens.plans import feed as feed_plans
from churnlens.plans import reporting
from churnlens.schema import FEED_SCHEMA
from churnlens.sources.tables import Tables


def made_up_feed(spark, n=600, seed=11):
    """A hot key with most records spread over many hours, plus small keys; some exact copies."""
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        key = "0000-QAPROBE" if rng.random() < 0.5 else f"{rng.randrange(30):04d}-ABCDE"
        as_of = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 10))
        rec = (key, "Male", 0, "No", "No", rng.choice([None, 1, 5, 9]), "Yes", "No", "DSL", "No", "No", "No", "No",
               "No", "No", rng.choice(["Month-to-month", "One year", None, "Two year "]), "Yes", "Mailed check",
               50.0, "100", "No", as_of, as_of + dt.timedelta(hours=rng.randrange(0, 100)), "f.csv", 10_000 + i)
        rows.append(rec)
        if rng.random() < 0.05:
            rows.append(rec)
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_neighbors_match_a_single_sorted_pass(spark):
    df = made_up_feed(spark)
    got = feed.with_neighbors(feed.distinct_records(df), ["record_id", "tenure"], segment_micros=3_600_000_000)
    got = {r["record_id"]: (r["prev_record_id"], r["next_record_id"], r["prev_tenure"]) for r in got.collect()}
    pdf = df.toPandas().drop_duplicates("record_id").sort_values(["customerID", "as_of", "received_at", "record_id"])
    pdf["prev"] = pdf.groupby("customerID")["record_id"].shift(1)
    pdf["next"] = pdf.groupby("customerID")["record_id"].shift(-1)
    pdf["prev_t"] = pdf.groupby("customerID")["tenure"].shift(1)
    for r in pdf.itertuples():
        prev, nxt, prev_t = got[r.record_id]
        assert prev == (None if pd.isna(r.prev) else int(r.prev))
        assert nxt == (None if pd.isna(r.next) else int(r.next))
        assert prev_t == (None if pd.isna(r.prev_t) else int(r.prev_t))


def test_history_current_flags(spark):
    hist = feed.state_history(made_up_feed(spark)).collect()
    per_key = {}
    for r in hist:
        per_key.setdefault(r["customerID"], []).append(r)
    for rows in per_key.values():
        assert sum(r["is_current"] for r in rows) == 1
        assert all((r["valid_to"] is None) == r["is_current"] for r in rows)


def test_latest_state_prefers_event_time_over_arrival(spark):
    t0 = dt.datetime(2026, 1, 1)
    base = ("k", "Male", 0, "No", "No", 1, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
            "One year", "Yes", "Mailed check", 50.0, "1", "No")
    rows = [base + (t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2), "a", 1),
            base[:5] + (7,) + base[6:] + (t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=9), "late", 2)]
    out = feed.latest_state(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert len(out) == 1 and out[0]["record_id"] == 1


def test_approx_distinct_within_bounds(spark, sf01):
    f = Tables(spark, sf01).subscriber_feed
    approx = {r["as_of_date"]: r["approx_subscribers"] for r in feed.approx_distinct_by_day(f).collect()}
    true = {r["d"]: r["n"] for r in f.withColumn("d", feed.utc_date("as_of")).groupBy("d")
            .agg(F.count_distinct("customerID").alias("n")).collect()}
    assert set(approx) == set(true)
    for d, n in true.items():
        if n <= 100:
            assert approx[d] == n
        assert abs(approx[d] - n) <= 0.03 * n


def test_quantiles_within_rank_error(spark, sf01):
    out = {r["Contract"]: r for r in reporting.approx_charge_quantiles_by_contract(spark, sf01).collect()}
    t = Tables(spark, sf01)
    j = t.subscribers.join(t.billing_accounts, "customerID").select("Contract", "MonthlyCharges").toPandas()
    for contract, group in j.groupby("Contract", dropna=False):
        values = sorted(v for v in group["MonthlyCharges"] if v == v and v is not None)
        row = out[None if pd.isna(contract) else contract]
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            if not values:
                assert row[name] is None
                continue
            exact_pos = -(-int(q * len(values) * 1e9) // int(1e9))
            positions = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert positions and min(abs(p - max(exact_pos, 1)) for p in positions) <= 0.01 * len(values) + 1e-9


def test_validation_rules_on_made_up_records(spark):
    # Records made up for the test, several deliberately broken (bad key, category, number, total).
    t0 = dt.datetime(2026, 1, 1)
    ok = ("1234-ABCDE", "Male", 0, "No", "No", 3, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
          "One year", "Yes", "Mailed check", 50.0, " 150.5 ", "No", t0, t0, "f", 1)
    rows = [ok,
            ("1234-abcde",) + ok[1:24] + (2,),
            ok[:1] + (" Male",) + ok[2:24] + (3,),
            ok[:5] + (0,) + ok[6:19] + (" ",) + ok[20:24] + (4,),
            ok[:5] + (0,) + ok[6:19] + ("1",) + ok[20:24] + (5,),
            ok[:5] + (80,) + ok[6:18] + (float("nan"), "x") + ok[20:24] + (6,),
            ok[:19] + ("1,000",) + ok[20:24] + (7,)]
    reasons = {r["record_id"]: r["reasons"] for r in validation.with_reasons(
        spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert reasons == {1: [], 2: ["bad_key"], 3: ["bad_category"], 4: [], 5: ["bad_total"], 6: ["bad_number"],
                       7: ["bad_total"]}
    summary = {r["rule"]: r["records"] for r in validation.validation_summary(
        spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert summary == {"bad_key": 1, "bad_category": 1, "bad_number": 1, "bad_total": 2, "passed": 2}


def test_merge_is_idempotent(spark, sf001, tmp_path):
    store_dir = str(tmp_path / "store")
    first = feed_plans.merge_feed_into_subscribers(spark, sf001, store_dir).collect()
    second = feed_plans.merge_feed_into_subscribers(spark, sf001, store_dir).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    keys = [r["customerID"] for r in second]
    latest = {r["customerID"] for r in feed_plans.feed_latest_state(spark, sf001).collect()}
    assert all(keys.count(k) == 1 for k in latest)
