"""Streaming jobs over landed feed files: latest state, deduplication, daily flags, scoring, churn alerts.

Every micro-batch appends its results under a name of its own, made from the
stream and the batch. A batch replayed after a failure replaces what it wrote,
and a stream started on a new checkpoint never meets the results of an older
one. Results of many batches are merged, so a batch opens few files however
many came before it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.alerts import STATE, churn_alerts
from churnlens.operators.feed import latest_state, utc_date
from churnlens.operators.models import feed_feature_rows, score_rows
from churnlens.schema import FEED_COLUMNS, FEED_SCHEMA, KEY
from churnlens.sources.tables import MissingInputError
from churnlens.streaming.batch_log import BatchLog

ON_TIME_MICROS = 48 * 3_600_000_000


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 100) -> DataFrame:
    """The feed as a stream of landed Parquet files, oldest first, declared schema."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _start(spark: SparkSession, source_dir: str, checkpoint_dir: str, available_now: bool,
           handle: Callable[[DataFrame, str], None]) -> StreamingQuery:
    """Run `handle` on every micro-batch with the batch's own name."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The id that the checkpoint keeps for its stream across restarts.
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
        handle(batch, f"{stream}-{batch_id:012d}")

    writer = (read_feed_stream(spark, source_dir).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(on_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read(log: BatchLog, job: str) -> DataFrame:
    rows = log.read()
    if rows is None:
        raise MissingInputError(f"no stored results at {log.root}; run the {job} job first")
    return rows


def unseen_records(batch: DataFrame, seen: BatchLog, name: str) -> DataFrame:
    """Records of the batch that no other batch in `seen` holds, one row per record_id.

    Copies of a record share received_at, so only rows of the batch's own span of
    arrival times are looked up: the state read stays bounded, and a record is
    never dropped for arriving late.
    """
    records = batch.dropDuplicates(["record_id"])
    span = batch.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
    others = seen.read(but=name)
    if span["first"] is None or others is None:
        return records
    others = others.filter(F.col("received_at").between(span["first"], span["last"]))
    return records.join(others.select("record_id"), "record_id", "left_anti")


def _remember(records: DataFrame, seen: BatchLog, name: str) -> None:
    seen.append(records.select("record_id", "received_at"), name)


# -- latest state -------------------------------------------------------------

def _latest_log(spark: SparkSession, store_dir: str) -> BatchLog:
    return BatchLog(spark, f"{store_dir}/latest_state", latest_state)


def start_latest_state(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each batch's newest record per key; `read_latest_state` resolves them.

    What a batch writes follows its own size, not the table's.
    """
    log = _latest_log(spark, store_dir)
    return _start(spark, source_dir, checkpoint_dir, available_now,
                  lambda batch, name: log.append(latest_state(batch), name))


def read_latest_state(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per key the newest record seen so far."""
    changes = _read(_latest_log(spark, store_dir), "stream_upsert_latest_state")
    return latest_state(changes).select(*FEED_COLUMNS)


# -- deduplication --------------------------------------------------------------

def start_dedup(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                available_now: bool = True) -> StreamingQuery:
    """Append each distinct record once to the table at `sink_dir`."""
    log = BatchLog(spark, sink_dir)
    return _start(spark, source_dir, checkpoint_dir, available_now,
                  lambda batch, name: log.append(unseen_records(batch, log, name), name))


def read_distinct_records(spark: SparkSession, sink_dir: str) -> DataFrame:
    return _read(BatchLog(spark, sink_dir), "stream_dedup_redeliveries").select(
        "record_id", *[c for c in FEED_COLUMNS if c != "record_id"])


# -- daily churn flags -------------------------------------------------------------

def daily_flags(records: DataFrame) -> DataFrame:
    """Per as_of day: on-time records, on-time churn flags and late records.

    A record is on time when it arrives within 48 hours of as_of.
    """
    on_time = F.unix_micros("received_at") - F.unix_micros("as_of") <= ON_TIME_MICROS
    return records.groupBy(utc_date("as_of").alias("as_of_date")).agg(
        F.count_if(on_time).alias("records"),
        F.count_if(on_time & (F.col("Churn") == "Yes")).alias("churn_yes"),
        F.count_if(~on_time).alias("late_excluded"))


def add_flags(counts: DataFrame) -> DataFrame:
    """One row per day from the counts of several batches."""
    return counts.groupBy("as_of_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("records", "churn_yes", "late_excluded")])


def _flags_log(spark: SparkSession, store_dir: str) -> BatchLog:
    return BatchLog(spark, f"{store_dir}/daily_churn_flags", add_flags)


def start_daily_flags(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append each batch's counts per day; `read_daily_flags` adds them up.

    No on-time record can arrive later than 48 hours after its day, so from then
    on a day's `records` and `churn_yes` stand still while late records still count.
    """
    flags, seen = _flags_log(spark, store_dir), BatchLog(spark, f"{store_dir}/seen")

    def count(batch: DataFrame, name: str) -> None:
        records = unseen_records(batch, seen, name)
        flags.append(daily_flags(records), name)
        _remember(records, seen, name)

    return _start(spark, source_dir, checkpoint_dir, available_now, count)


def read_daily_flags(spark: SparkSession, store_dir: str) -> DataFrame:
    return add_flags(_read(_flags_log(spark, store_dir), "stream_daily_churn_flags"))


# -- scoring ---------------------------------------------------------------------

def start_scoring(spark: SparkSession, model: PipelineModel, source_dir: str, sink_dir: str,
                  checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Score each distinct arriving record with a fixed saved model; append to `sink_dir`/scores."""
    scores, seen = BatchLog(spark, f"{sink_dir}/scores"), BatchLog(spark, f"{sink_dir}/seen")

    def score(batch: DataFrame, name: str) -> None:
        records = unseen_records(batch, seen, name)
        scores.append(score_rows(model, feed_feature_rows(records), ["record_id", KEY, "as_of"]), name)
        _remember(records, seen, name)

    return _start(spark, source_dir, checkpoint_dir, available_now, score)


def read_stream_scores(spark: SparkSession, sink_dir: str) -> DataFrame:
    return _read(BatchLog(spark, f"{sink_dir}/scores"), "stream_score_feed")


# -- churn alerts ------------------------------------------------------------------

def newest_states(records: DataFrame) -> DataFrame:
    """Per key, what alerts need to know of its newest record."""
    return (records.groupBy(KEY).agg(F.max(F.struct(*STATE)).alias("state")).select(KEY, "state.*"))


def start_alerts(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append an alert as soon as a record shows a retained subscriber as churned.

    Files have to land in the order of arrival. Every key's state is kept beside
    the alerts. A replayed batch starts from the state before it, so a stop
    neither loses nor repeats an alert.
    """
    alerts = BatchLog(spark, f"{store_dir}/churn_alerts")
    states = BatchLog(spark, f"{store_dir}/alert_states", newest_states)

    def alert(batch: DataFrame, name: str) -> None:
        before = states.read(but=name)
        alerts.append(churn_alerts(batch, None if before is None else newest_states(before)), name)
        states.append(newest_states(batch), name)

    return _start(spark, source_dir, checkpoint_dir, available_now, alert)


def read_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    return _read(BatchLog(spark, f"{store_dir}/churn_alerts"), "stream_churn_alerts")
