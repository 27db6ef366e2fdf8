"""Jobs around the saved churn model: better recall, reasons for scores, and keeping stored scores current."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import evaluation, models
from churnlens.operators.feed import latest_state
from churnlens.operators.imbalance import balanced_weights, best_threshold, synthetic_rows
from churnlens.operators.reasons import score_reasons
from churnlens.operators.rescoring import current_scores, due_subscribers
from churnlens.plans import modeling
from churnlens.plans.modeling import Workspace
from churnlens.schema import KEY
from churnlens.session import partitions_for
from churnlens.sources.store import path_exists

SCORE_COLUMNS = [KEY, "model", "run_id", "scored_at", "churn_probability"]


# -- recall -------------------------------------------------------------------

def compare_remedies(ws: Workspace) -> DataFrame:
    """Judge remedies for missed churners on the holdout; save the plain model with its tuned threshold.

    One row per remedy: none, class_weight (each class counts alike), oversampling
    (synthetic churners until both classes are equally large) and threshold (the
    plain model, cut where F1 on the training rows is best).
    """
    ts = models.prepare_training(modeling.read_features(ws))
    train, test = ts.part(False), ts.part(True)
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    rows = sum(counts.values())
    with models.kept_packed(ts) as kept:
        plain = models.fit_logistic(kept)
        models.save_model(plain, ts.spec, ws.model_path(models.LOGISTIC))

        scaling = models.fit_scaling(train, ts.spec)
        missing = max(counts.get(0, 0) - counts.get(1, 0), 0) if counts.get(1) else 0
        added = synthetic_rows(models.design_rows(train.filter("label = 1"), ts.spec, "_row"), missing, scaling)
        # Synthetic rows are written once, since each step of the fit reads them.
        ws.store.write("synthetic_churners", added.withColumn("label", F.lit(1)))
        added = ws.store.read("synthetic_churners")

        scored_train = models.positive_probability(plain, train).select(F.lit("plain").alias("model"), "label", "score")
        cut = best_threshold(scored_train)
        tuned = models.THRESHOLD if cut is None else cut
        models.save_threshold(ws.spark, ws.model_path(models.LOGISTIC), tuned)

        remedies = [
            ("none", plain, models.THRESHOLD, rows),
            ("class_weight", models.fit_logistic(kept, weights=balanced_weights(counts)), models.THRESHOLD, rows),
            ("oversampling", models.fit_logistic(kept, added=added), models.THRESHOLD, rows + missing),
            ("threshold", plain, tuned, rows),
        ]
    scored = reduce(DataFrame.unionByName, [
        models.positive_probability(fitted, test).select(
            F.lit(name).alias("model"), "label", "score", (F.col("score") >= threshold).cast("int").alias("prediction"))
        for name, fitted, threshold, _ in remedies])
    ws.store.write("remedy_scores", scored)
    metrics = evaluation.binary_metrics(ws.store.read("remedy_scores")).withColumnRenamed("model", "remedy")
    settings = ws.spark.createDataFrame([(name, float(threshold), n) for name, _, threshold, n in remedies],
                                        "remedy string, threshold double, fitted_rows bigint")
    return settings.join(metrics, "remedy").select(
        "remedy", "threshold", "fitted_rows", "precision", "recall", "f1", "roc_auc")


def raise_churn_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare ways to find more churners, then export the dashboard's scores with the tuned threshold."""
    ws, _ = modeling._features_from_tables(spark, tables_dir, "raise_churn_recall")
    compared = compare_remedies(ws)
    modeling.export_scores(ws)
    return compared


# -- reasons ------------------------------------------------------------------

def churn_score_reasons(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The attributes that raise each subscriber's churn score most, for agents working the at-risk list."""
    ws, table = modeling._features_from_tables(spark, tables_dir, "churn_score_reasons")
    modeling.train_models(ws, which=(models.LOGISTIC,))
    fitted, spec = models.load_model(spark, ws.model_path(models.LOGISTIC))
    return score_reasons(fitted, spec, table, [KEY], n)


# -- current scores -----------------------------------------------------------

def rescore_stale(ws: Workspace, feed: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Score the subscribers whose stored score is missing or older than their newest feed record.

    Uses the saved logistic model; without one it fails and names the job that
    trains it. The new scores are appended to the work folder as one run, with a
    greater run_id than any before, and count as of the feed's last arrival. So
    with the same feed nothing is due afterwards. Returns the run's rows.
    """
    fitted, _ = models.load_model(ws.spark, ws.model_path(models.LOGISTIC))
    folder = f"{ws.root}/rescored"
    scores = risk_scores.select(*SCORE_COLUMNS)
    if path_exists(ws.spark, folder):
        scores = scores.unionByName(ws.spark.read.parquet(folder).select(*SCORE_COLUMNS))
    run = (scores.agg(F.max("run_id")).first()[0] or 0) + 1
    due = due_subscribers(latest_state(feed), current_scores(scores, models.LOGISTIC))
    arrived = feed.agg(F.max("received_at").alias("scored_at"))
    scored = models.score_rows(fitted, models.feed_feature_rows(due), [KEY, "record_id", "reason", "old_probability"])
    with partitions_for(ws.spark, max(feed.count(), risk_scores.count())):
        (scored.crossJoin(F.broadcast(arrived))  # one row
         .withColumn("model", F.lit(models.LOGISTIC)).withColumn("run_id", F.lit(run).cast("long"))
         .select(*SCORE_COLUMNS, "record_id", "reason", "old_probability").write.mode("append").parquet(folder))
    return (ws.spark.read.parquet(folder).filter(F.col("run_id") == run)
            .select(KEY, "record_id", "reason", "old_probability", "churn_probability"))
