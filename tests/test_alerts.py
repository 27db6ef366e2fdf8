"""Churn alerts from a stream against a replay in arrival order, and the log that keeps streams' results."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnlens.operators.alerts import churn_alerts
from churnlens.schema import FEED_SCHEMA
from churnlens.streaming import feed_stream
from churnlens.streaming.batch_log import FEW, BatchLog


def invented_feed(spark, count=600, keys=12):
    """Feed records made up for the test; a third of them belong to one key, and some are late or delivered twice."""
    rng, rows = random.Random(7), []
    start = dt.datetime(2026, 1, 1)
    for i in range(count):
        arrived = start + dt.timedelta(minutes=i // 3)
        rows.append({"customerID": "hot" if i % 3 == 0 else f"k{rng.randrange(keys)}", "record_id": 1000 - i if i % 2 else i,
                     "received_at": arrived, "as_of": arrived - dt.timedelta(minutes=rng.choice([0, 1, 5, 90])),
                     "Churn": rng.choice(["Yes", "No", "No", "yes", None]), "Contract": "One year", "MonthlyCharges": 20.0 + i,
                     "source_file": "made-up"})
    rows += rng.sample(rows, 40)
    return spark.createDataFrame([[row.get(name) for name in FEED_SCHEMA.names] for row in rows], FEED_SCHEMA)


def replay(feed):
    """Alerts by going through the records one by one."""
    states, found = {}, set()
    for r in sorted({tuple(r): r for r in feed.collect()}.values(), key=lambda r: (r["received_at"], r["record_id"])):
        order, old = (r["as_of"], r["received_at"], r["record_id"]), states.get(r["customerID"])
        if old is None or order > old[0]:
            if old and old[1] == "No" and r["Churn"] == "Yes":
                found.add((r["record_id"], r["customerID"], old[0][2], r["MonthlyCharges"]))
            states[r["customerID"]] = (order, r["Churn"])
    return found


def told(alerts):
    rows = [(r["record_id"], r["customerID"], r["previous_record_id"], r["MonthlyCharges"]) for r in alerts.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alerts_of_one_batch_equal_a_replay(spark):
    feed = invented_feed(spark)
    assert len(replay(feed)) > 30 and told(churn_alerts(feed)) == replay(feed)
    assert churn_alerts(feed.limit(0)).count() == 0


@pytest.mark.parametrize("cuts", [[100], [3, 40, 41, 150]])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch_dir, cuts):
    feed = invented_feed(spark)
    minute = (F.unix_seconds("received_at") - F.lit(int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp()))) / 60
    bounds = [0, *cuts, 10_000]
    for low, high in zip(bounds, bounds[1:]):
        feed.filter((minute >= low) & (minute < high)).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landed")
        feed_stream.start_alerts(spark, f"{scratch_dir}/landed", f"{scratch_dir}/store", f"{scratch_dir}/progress").awaitTermination()
    assert told(feed_stream.read_alerts(spark, f"{scratch_dir}/store")) == replay(feed)


def test_many_batches_stay_in_few_folders(spark, scratch_dir):
    def total(rows):
        return rows.groupBy("day").agg(F.sum("n").alias("n"))

    log, most = BatchLog(spark, f"{scratch_dir}/log", total), 0
    assert log.read() is None
    for i in range(100):
        log.append(spark.createDataFrame([(i % 2, 1)], "day int, n long").coalesce(1), f"s-{i:012d}")
        most = max(most, len(log.folders()))
    assert most <= 3 * FEW
    log.append(spark.createDataFrame([(1, 1)], "day int, n long"), f"s-{99:012d}")  # repeated after a failure
    assert {r["day"]: r["n"] for r in total(log.read()).collect()} == {0: 50, 1: 50}
    assert total(log.read(but=f"s-{99:012d}")).filter("day = 1").first()["n"] == 49
