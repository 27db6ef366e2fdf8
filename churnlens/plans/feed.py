"""Jobs over the subscriber feed: latest state, history, validation and merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import feed, merge, validation
from churnlens.session import new_run_dir
from churnlens.sources.store import Store
from churnlens.sources.tables import Tables

DEFAULT_CUTOFF = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def feed_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer key with its newest feed record."""
    return feed.latest_state(Tables(spark, tables_dir).subscriber_feed)


def subscriber_state_as_of(spark: SparkSession, tables_dir: str,
                           cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Each subscriber's state as known at `cutoff` (a UTC timestamp)."""
    return feed.state_as_of(Tables(spark, tables_dir).subscriber_feed, cutoff)


def feed_records_per_subscriber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, deliveries and event-time span per customer key."""
    return feed.records_per_subscriber(Tables(spark, tables_dir).subscriber_feed)


def feed_arrival_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrival volume and lateness of feed records."""
    return feed.arrival_lag_by_day(Tables(spark, tables_dir).subscriber_feed)


def approx_distinct_feed_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subscriber keys per event day."""
    return feed.approx_distinct_by_day(Tables(spark, tables_dir).subscriber_feed)


def contract_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract changes between consecutive records of a subscriber."""
    return feed.contract_transitions(Tables(spark, tables_dir).subscriber_feed)


def tenure_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose tenure fell below the subscriber's previous record."""
    return feed.tenure_regressions(Tables(spark, tables_dir).subscriber_feed)


def lenient_total_charges_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported TotalCharges text parsed into a number per distinct record."""
    return feed.lenient_total_charges(Tables(spark, tables_dir).subscriber_feed)


def feed_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records failing each validation rule, and those passing all."""
    return validation.validation_summary(Tables(spark, tables_dir).subscriber_feed)


def subscriber_state_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the versioned subscriber history, replacing the previous one, and return it."""
    store = Store(spark, out_dir or new_run_dir(spark, "subscriber_state_history"))
    store.write("subscriber_state_history", feed.state_history(Tables(spark, tables_dir).subscriber_feed))
    return store.read("subscriber_state_history")


def quarantine_invalid_feed_rows(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined feed records; return the quarantined ones with reasons."""
    store = Store(spark, out_dir or new_run_dir(spark, "quarantine_invalid_feed_rows"))
    checked = validation.with_reasons(Tables(spark, tables_dir).subscriber_feed)
    store.write("checked_feed", checked)
    checked = store.read("checked_feed")
    store.write("clean_feed", checked.filter(F.size("reasons") == 0).drop("reasons"))
    store.write("quarantined_feed", checked.filter(F.size("reasons") > 0))
    return store.read("quarantined_feed").select("record_id", "customerID", "reasons")


def merge_feed_into_subscribers(spark: SparkSession, tables_dir: str,
                                store_dir: str | None = None) -> DataFrame:
    """Merge the feed's latest state into the stored subscribers table and return it.

    The stored table is seeded from the input folder's subscribers table the
    first time; each merge replaces it in one commit.
    """
    t = Tables(spark, tables_dir)
    store = Store(spark, store_dir or new_run_dir(spark, "merge_feed_into_subscribers"))
    if not store.exists("subscribers"):
        store.write("subscribers", t.subscribers)
    merged = merge.merge_latest_into(store.read("subscribers"), feed.latest_state(t.subscriber_feed))
    store.write("subscribers", merged)
    return store.read("subscribers")


def feed_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each attribute changes between consecutive feed records of a subscriber."""
    return feed.attribute_changes(Tables(spark, tables_dir).subscriber_feed)


def feed_monthly_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly churn trend from the feed: subscribers seen, churned at month end, and the rate."""
    return feed.monthly_churn_rate(Tables(spark, tables_dir).subscriber_feed)
