"""Jobs that look after the subscriber tables, and how long subscribers stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import drift, reconcile, retention, stats
from churnlens.operators.standardize import standardize
from churnlens.schema import KEY
from churnlens.session import new_run_dir
from churnlens.sources.store import Store
from churnlens.sources.tables import Tables

STORED_TABLES = ("subscribers", "service_lines", "billing_accounts")


def retention_curve_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of subscribers retained after each tenure month, per contract type."""
    return retention.retention_curve(Tables(spark, tables_dir).subscribers)


def expected_remaining_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue each current subscriber will still bring, from how long others on the contract stayed."""
    t = Tables(spark, tables_dir)
    return retention.expected_revenue(t.subscribers, t.billing_accounts)


def reconcile_stored_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write where the stored tables differ from the feed's latest state; return counts per attribute."""
    t = Tables(spark, tables_dir)
    store = Store(spark, out_dir or new_run_dir(spark, "reconcile_stored_tables"))
    store.write("feed_state", reconcile.feed_state(t.subscriber_feed))
    summaries, differences = [], []
    for name in STORED_TABLES:
        stored = getattr(t, name)
        store.write(f"{name}_compared", reconcile.compare_with_feed(store.read("feed_state"), stored))
        compared = store.read(f"{name}_compared")
        summaries.append(reconcile.summarize(compared, name, [c for c in stored.columns if c != KEY]))
        differences.append(compared.select(F.lit(name).alias("table_name"), KEY, F.inline("differences")))
    store.write("differences", reduce(DataFrame.unionByName, differences))
    return reduce(DataFrame.unionByName, summaries)


def standardize_subscriber_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the feed with one spelling per value, replacing the previous table, and return it."""
    store = Store(spark, out_dir or new_run_dir(spark, "standardize_subscriber_feed"))
    store.write("standardized_feed", standardize(Tables(spark, tables_dir).subscriber_feed))
    return store.read("standardized_feed")


def attribute_drift_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the feed's latest states still resemble the stored tables, attribute by attribute."""
    t = Tables(spark, tables_dir)
    levels, numbers = drift.both_sets(reconcile.feed_state(t.subscriber_feed), t.subscribers, t.service_lines,
                                      t.billing_accounts)
    return drift.drift_screen(stats.count_grid(levels), stats.sum_moments(numbers))
