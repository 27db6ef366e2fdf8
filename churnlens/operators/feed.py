"""The subscriber feed: deduplication, latest state, history and arrival statistics.

Feed records carry event time (`as_of`) and arrival time (`received_at`); a
record may arrive late or twice. A key's records are ordered by as_of, then
received_at, then record_id. One monitoring key may hold a large share of all
records, so no operator here sorts a whole key in one task: the latest state is
a mergeable max, and previous/next records come from windows over (key, time
segment) stitched together across segment edges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import lenient_double, pct_1dp
from churnlens.schema import FEED_COLUMNS, KEY, RAW_COLUMNS

ORDER = ["as_of", "received_at", "record_id"]
MICROS_PER_DAY = 86_400_000_000
# Width of the time segments that split a key's records for ordered windows.
SEGMENT_MICROS = 3_600_000_000


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per record_id; rows sharing a record_id are identical copies."""
    return feed.dropDuplicates(["record_id"])


def latest_state(feed: DataFrame, key: str = KEY) -> DataFrame:
    """Per key, the record with the greatest (as_of, received_at, record_id).

    A max over a struct led by the ordering columns: it merges partial results,
    so a hot key is reduced on the map side before any shuffle.
    """
    others = [c for c in FEED_COLUMNS if c not in ORDER and c != key]
    best = F.max(F.struct(*[F.col(c) for c in ORDER + others])).alias("r")
    return feed.groupBy(key).agg(best).select(key, *[F.col(f"r.{c}").alias(c) for c in FEED_COLUMNS
                                                     if c != key]).select(*FEED_COLUMNS)


def state_as_of(feed: DataFrame, cutoff: dt.datetime, key: str = KEY) -> DataFrame:
    """Latest state as known at `cutoff`: only records that happened and arrived by then."""
    ts = F.lit(cutoff).cast("timestamp")
    return latest_state(feed.filter((F.col("as_of") <= ts) & (F.col("received_at") <= ts)), key)


def with_neighbors(records: DataFrame, carry: list[str], key: str = KEY,
                   segment_micros: int = SEGMENT_MICROS) -> DataFrame:
    """Add prev_<c> and next_<c> for each carried column: the key's adjacent records.

    Windows run per (key, time segment of as_of); the record before a segment's
    first row is the last record of the key's previous non-empty segment, taken
    from a per-segment summary that has one row per (key, segment).
    """
    seg = F.floor(F.unix_micros("as_of") / segment_micros)
    d = records.withColumn("_seg", seg)
    w = Window.partitionBy(key, "_seg").orderBy(*ORDER)
    fields = ORDER + [c for c in carry if c not in ORDER]
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(w)).withColumn(f"next_{c}", F.lead(c).over(w))
    d = (d.withColumn("_first", F.lag("record_id").over(w).isNull())
         .withColumn("_last", F.lead("record_id").over(w).isNull()))
    row = F.struct(*[F.col(c) for c in fields])
    summary = d.groupBy(key, "_seg").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    # One row per (key, segment): the hot key contributes one row per segment.
    ws = Window.partitionBy(key).orderBy("_seg")
    summary = summary.select(key, "_seg", F.lag("_hi").over(ws).alias("_before"),
                             F.lead("_lo").over(ws).alias("_after"))
    d = d.join(summary, [key, "_seg"])
    for c in carry:
        d = (d.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_before.{c}"))
                          .otherwise(F.col(f"prev_{c}")))
             .withColumn(f"next_{c}", F.when(F.col("_last"), F.col(f"_after.{c}"))
                         .otherwise(F.col(f"next_{c}"))))
    has_prev = F.when(F.col("_first"), F.col("_before").isNotNull()).otherwise(F.lit(True))
    has_next = F.when(F.col("_last"), F.col("_after").isNotNull()).otherwise(F.lit(True))
    return (d.withColumn("has_prev", has_prev).withColumn("has_next", has_next)
            .drop("_seg", "_first", "_last", "_before", "_after"))


HISTORY_ATTRIBUTES = [c for c in RAW_COLUMNS if c != KEY]


def state_history(feed: DataFrame, key: str = KEY) -> DataFrame:
    """Versioned history: one row per record with its validity interval.

    valid_to is the next record's as_of (NULL for the key's last record), and
    is_current marks the last record.
    """
    n = with_neighbors(distinct_records(feed), ["as_of"], key)
    return n.select(key, "record_id", F.col("as_of").alias("valid_from"),
                    F.col("next_as_of").alias("valid_to"), (~F.col("has_next")).alias("is_current"),
                    *HISTORY_ATTRIBUTES)


def contract_transitions(feed: DataFrame, key: str = KEY) -> DataFrame:
    """Changes of contract between consecutive records of a key, per (from, to)."""
    n = with_neighbors(distinct_records(feed).select(key, *ORDER, "Contract"), ["Contract"], key)
    pairs = n.filter(F.col("prev_Contract").isNotNull() & F.col("Contract").isNotNull()
                     & (F.col("prev_Contract") != F.col("Contract")))
    return (pairs.groupBy(F.col("prev_Contract").alias("from_contract"),
                          F.col("Contract").alias("to_contract"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct(key).alias("subscribers")))


def tenure_regressions(feed: DataFrame, key: str = KEY) -> DataFrame:
    """Records whose tenure is below the key's previous record's tenure."""
    n = with_neighbors(distinct_records(feed).select(key, *ORDER, "tenure"), ["record_id", "tenure"], key)
    return (n.filter(F.col("prev_tenure").isNotNull() & F.col("tenure").isNotNull()
                     & (F.col("tenure") < F.col("prev_tenure")))
            .select(key, "record_id", "tenure", F.col("prev_record_id").alias("previous_record_id"),
                    F.col("prev_tenure").alias("previous_tenure")))


def records_per_subscriber(feed: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct records, deliveries and event-time span per key."""
    return feed.groupBy(key).agg(
        F.count_distinct("record_id").alias("records"), F.count(F.lit(1)).alias("deliveries"),
        F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"))


def lag_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("as_of")


def arrival_lag_by_day(feed: DataFrame, late_after_hours: float = 24) -> DataFrame:
    """Per UTC arrival date: records, records later than the bound, and the largest lag."""
    limit = int(late_after_hours * 3_600_000_000)
    d = distinct_records(feed.select("record_id", "as_of", "received_at"))
    return (d.groupBy(utc_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(lag_micros() > limit).alias("late_records"),
                 (F.max(lag_micros()) / 1e6).alias("max_lag_seconds"))
            .orderBy("received_date"))


def approx_distinct_by_day(feed: DataFrame, key: str = KEY, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct keys per UTC event date, from mergeable HLL sketches.

    Small days are counted exactly by the sketch's list mode; large ones have a
    relative standard error of about 1.04 / 2^(lg_config_k / 2). The sketch skips
    empty text, so a constant character stands before every key.
    """
    return (feed.groupBy(utc_date("as_of").alias("as_of_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), F.col(key)), lg_config_k)).cast("double")
                 .alias("approx_subscribers"))
            .orderBy("as_of_date"))


def lenient_total_charges(feed: DataFrame) -> DataFrame:
    """TotalCharges text and its parsed value, one row per distinct record."""
    return (distinct_records(feed.select("record_id", "TotalCharges"))
            .select("record_id", "TotalCharges", lenient_double("TotalCharges").alias("total_charges")))


def attribute_changes(feed: DataFrame, key: str = KEY, attributes: list[str] = HISTORY_ATTRIBUTES) -> DataFrame:
    """Per attribute: consecutive record pairs of a key whose value changed (NULL-safe), pairs
    compared, and keys with at least one change."""
    n = with_neighbors(distinct_records(feed).select(key, *ORDER, *attributes), attributes, key)
    pairs = n.filter("has_prev")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), (~F.col(a).eqNullSafe(F.col(f"prev_{a}"))).alias("changed"))
        for a in attributes]))
    long = pairs.select(key, stacked.alias("s")).select(key, "s.attribute", "s.changed")
    return (long.groupBy("attribute")
            .agg(F.count_if("changed").alias("changes"), F.count(F.lit(1)).alias("pairs"),
                 F.count_distinct(F.when(F.col("changed"), F.col(key))).alias("subscribers"))
            .orderBy(F.desc("changes"), "attribute"))


def monthly_churn_rate(feed: DataFrame, key: str = KEY) -> DataFrame:
    """Per UTC calendar month of as_of: keys with a record that month, keys whose last record of the
    month has Churn exactly 'Yes', and their share in percent (1 dp, half up).

    A key's last record of a month is a mergeable max per (key, month), so a hot
    key is reduced on the map side.
    """
    month = F.date_trunc("month", F.to_timestamp(utc_date("as_of"))).cast("date")
    last = (feed.withColumn("month", month).groupBy(key, "month")
            .agg(F.max(F.struct(*[F.col(c) for c in ORDER], F.col("Churn"))).alias("r")))
    out = last.groupBy("month").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.coalesce(F.col("r.Churn") == "Yes", F.lit(False))).alias("churned"))
    return out.withColumn("churn_rate_pct", pct_1dp("churned", "subscribers")).orderBy("month")
