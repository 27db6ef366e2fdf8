"""Reconcile stored tables with the feed's latest state, attribute by attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import lenient_double, nan_to_null
from churnlens.operators.feed import latest_state
from churnlens.schema import KEY


def _comparable(df: DataFrame, column: str):
    """The column with NaN as NULL."""
    return nan_to_null(column) if df.schema[column].dataType.simpleString() == "double" else F.col(column)


def compare_with_feed(state: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per key of either side: `in_feed`, `in_table` and `differences`.

    `differences` lists (attribute, feed_value, stored_value) for each attribute
    with another value in at least one stored row of the key; stored_value is
    the greatest such value. Stored rows of a key are first reduced to distinct
    values per attribute, so a key that repeats joins as one row. NULL keys
    match nothing and are left out.
    """
    attributes = [c for c in stored.columns if c != KEY]
    feed = state.filter(F.col(KEY).isNotNull()).select(
        KEY, F.struct(*[_comparable(state, c).alias(c) for c in attributes]).alias("feed"))
    # Distinct values per attribute are few: the least and greatest value and whether one is NULL decide.
    table = stored.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(*[
        F.struct(F.min(_comparable(stored, c)).alias("lo"), F.max(_comparable(stored, c)).alias("hi"),
                 F.count_if(_comparable(stored, c).isNull()).alias("nulls")).alias(c) for c in attributes])
    both = feed.join(table, KEY, "full_outer")

    def difference(c: str):
        value, lo, hi = F.col(f"feed.{c}"), F.col(f"{c}.lo"), F.col(f"{c}.hi")
        other = F.when(value.isNull(), hi.isNotNull()).otherwise(
            (F.col(f"{c}.nulls") > 0) | ~lo.eqNullSafe(value) | ~hi.eqNullSafe(value))
        shown = F.when(hi.eqNullSafe(value), F.when(F.col(f"{c}.nulls") == 0, lo)).otherwise(hi)
        return F.when(other, F.struct(F.lit(c).alias("attribute"), value.cast("string").alias("feed_value"),
                                      shown.cast("string").alias("stored_value")))

    in_feed, in_table = F.col("feed").isNotNull(), F.col(attributes[0]).isNotNull()
    found = F.filter(F.array(*[difference(c) for c in attributes]), lambda d: d.isNotNull())
    return both.select(KEY, in_feed.alias("in_feed"), in_table.alias("in_table"),
                       F.when(in_feed & in_table, found).otherwise(F.array().cast(
                           "array<struct<attribute:string,feed_value:string,stored_value:string>>")).alias("differences"))


def feed_state(feed: DataFrame) -> DataFrame:
    """The feed's latest state with its lifetime charges as numbers."""
    return latest_state(feed).withColumn("TotalCharges", lenient_double("TotalCharges"))


def summarize(compared: DataFrame, table_name: str, attributes: list[str]) -> DataFrame:
    """Keys compared, differing, missing and unknown, per attribute of one table."""
    both = F.col("in_feed") & F.col("in_table")
    counts = compared.agg(
        F.count_if(both).alias("keys_compared"), F.count_if(F.col("in_feed") & ~F.col("in_table")).alias("keys_missing"),
        F.count_if(~F.col("in_feed")).alias("keys_unknown"),
        *[F.count_if(F.array_contains("differences.attribute", c)).alias(f"n_{c}") for c in attributes])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"n_{c}").alias("n")) for c in attributes]))
    return counts.withColumn("r", rows).select(
        F.lit(table_name).alias("table_name"), "r.attribute", "keys_compared", F.col("r.n").alias("keys_differing"),
        "keys_missing", "keys_unknown")
