"""Win-back alerts: the moments at which a retained subscriber is first seen as churned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import is_exactly
from churnlens.operators.feed import ORDER, distinct_records
from churnlens.schema import KEY, POSITIVE, TARGET

SEGMENTS = 1000  # of a batch's arrival times
STATE = [*ORDER, TARGET]
ALERT_COLUMNS = ["record_id", KEY, "as_of", "received_at", "previous_record_id", "Contract", "MonthlyCharges"]


def churn_alerts(records: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Records that turn their subscriber's state from retained to churned, in order of arrival.

    A subscriber's state is the newest record that arrived before; `states` has
    it (STATE columns and the key, one row per key) from before these records. A
    record raises an alert when it is newer than the state, its Churn is exactly
    'Yes' and the state's exactly 'No'. Copies of a record count once, and a
    record of an earlier batch that is delivered again is no newer than the state.

    The running state is a maximum, so a key's records are cut by arrival time
    into segments whose own maxima are combined: no task orders a whole key.
    """
    records = distinct_records(records)
    state = F.struct(*STATE)
    span = records.agg(F.min(F.unix_micros("received_at")).alias("first"),
                       F.max(F.unix_micros("received_at")).alias("last")).first()
    width = max(1, ((span["last"] or 0) - (span["first"] or 0)) // SEGMENTS)
    cut = records.withColumn("_segment", F.floor((F.unix_micros("received_at") - F.lit(span["first"] or 0)) / width))

    arrival = Window.partitionBy(KEY, "_segment").orderBy("received_at", "record_id")
    earlier = Window.partitionBy(KEY).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = (cut.groupBy(KEY, "_segment").agg(F.max(state).alias("_newest"))
                .select(KEY, "_segment", F.max("_newest").over(earlier).alias("_earlier")))
    before = [F.max(state).over(arrival.rowsBetween(Window.unboundedPreceding, -1)), F.col("_earlier")]
    rows = cut.join(segments, [KEY, "_segment"])
    if states is not None:
        rows = rows.join(states.select(KEY, state.alias("_stored")), KEY, "left")
        before.append(F.col("_stored"))
    rows = rows.withColumn("_before", F.greatest(*before))
    newer = F.struct(*ORDER) > F.struct(*[F.col(f"_before.{c}").alias(c) for c in ORDER])
    return (rows.filter(newer & is_exactly(TARGET, POSITIVE) & (F.col(f"_before.{TARGET}") == "No"))
            .withColumn("previous_record_id", F.col("_before.record_id")).select(*ALERT_COLUMNS))
