"""Feature table, design matrix, split, models, evaluation and scoring jobs.

Phases share a work folder: the feature job stores `features`, the training
job stores one saved pipeline per model, and later phases read them. The
functions taking (spark, tables_dir) run the phases they depend on in a fresh
work folder, so each one is self-contained.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import evaluation, features, joins, models
from churnlens.operators.models import feed_feature_rows, score_rows
from churnlens.operators.encoding import design_matrix, fit_design
from churnlens.operators.feed import latest_state
from churnlens.schema import FEATURE_TABLE_COLUMNS, KEY
from churnlens.session import new_run_dir, partitions_for
from churnlens.sources.files import write_csv
from churnlens.sources.store import Store
from churnlens.sources.tables import MissingInputError, Tables

FEATURES = "features"


class Workspace:
    """A work folder holding the stored tables and models of one analysis."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = Store(spark, f"{self.root}/tables")

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    return Workspace(spark, new_run_dir(spark, job))


# -- features ---------------------------------------------------------------

def build_features(ws: Workspace, subscribers: DataFrame, service_lines: DataFrame,
                   billing: DataFrame) -> DataFrame:
    """Store the feature table of the joined tables (replacing the previous one) and a CSV copy."""
    with partitions_for(ws.spark, max(table.count() for table in (subscribers, service_lines, billing))):
        return store_features(ws, joins.denormalize(subscribers, service_lines, billing))


def store_features(ws: Workspace, records: DataFrame) -> DataFrame:
    """Derive the features of joined records, store them and a CSV copy; return the stored table."""
    table = features.feature_table(records)
    ws.store.write(FEATURES, table)
    stored = ws.store.read(FEATURES)
    write_csv(stored, f"{ws.root}/exports/features_csv")
    return stored


def read_features(ws: Workspace) -> DataFrame:
    try:
        return ws.store.read(FEATURES, produced_by="build_feature_table")
    except MissingInputError as exc:
        raise MissingInputError(
            f"feature table missing under {ws.store.root}: run the build_feature_table job first") from exc


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the three tables, add the seven derived features and store the result."""
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, "build_feature_table")
    return build_features(ws, t.subscribers, t.service_lines, t.billing_accounts)


def _features_from_tables(spark, tables_dir, job) -> tuple[Workspace, DataFrame]:
    t = Tables(spark, tables_dir)
    ws = new_workspace(spark, job)
    return ws, build_features(ws, t.subscribers, t.service_lines, t.billing_accounts)


# -- design, split, scaling ------------------------------------------------------

def encode_design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric design rows (key, label, features) with drop-first one-hot columns.

    The ordered feature names and level lists are stored beside the rows.
    """
    ws, table = _features_from_tables(spark, tables_dir, "encode_design_matrix")
    spec = fit_design(table)
    (spark.createDataFrame([(spec.to_json(),)], "design string").coalesce(1)
     .write.mode("overwrite").json(f"{ws.root}/design"))
    return design_matrix(table, spec)


def stratified_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded, exact 80/20 split of the design rows keeping each class's share."""
    _, table = _features_from_tables(spark, tables_dir, "stratified_holdout_split")
    return models.split_labels(table)


def feature_scaling_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation (1 when 0) per design feature over training rows."""
    _, table = _features_from_tables(spark, tables_dir, "feature_scaling_parameters")
    ts = models.prepare_training(table)
    scaling = models.fit_scaling(ts.part(False), ts.spec)
    rows = [(i, name, m, s) for i, (name, (m, s)) in enumerate(zip(ts.spec.names, scaling))]
    return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")


# -- training ----------------------------------------------------------------------

def train_models(ws: Workspace, which=(models.LOGISTIC, models.FOREST), num_trees: int = 200,
                 max_depth: int = 30) -> DataFrame:
    """Fit and save the chosen models on the stored feature table; summary per model."""
    ts = models.prepare_training(read_features(ws))
    test = ts.part(True)
    counts = ts.rows.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if("is_test").alias("test_rows"),
        F.count_if(F.col("is_test") & (F.col("label") == 1)).alias("test_churned")).first()
    fitted_models = {}
    with models.kept_packed(ts) as kept:
        for name in which:
            if name == models.LOGISTIC:
                fitted = models.fit_logistic(kept)
            else:
                fitted = models.fit_forest(kept, num_trees=num_trees, max_depth=max_depth)
            models.save_model(fitted, ts.spec, ws.model_path(name))
            fitted_models[name] = fitted
    # Score the holdout once per model and store it: the AUC plan reads the
    # scores several times, and a forest's predictions are costly to repeat.
    scored = reduce(DataFrame.unionByName, [
        models.positive_probability(fitted, test).select(KEY, F.lit(name).alias("model"), "label", "score",
                                                         "prediction")
        for name, fitted in fitted_models.items()])
    ws.store.write("training_holdout_scores", scored)
    aucs = {r["model"]: r["roc_auc"] for r in
            evaluation.roc_auc(ws.store.read("training_holdout_scores")).collect()}
    summaries = [(name, counts["train_rows"], counts["test_rows"], counts["test_churned"], aucs.get(name))
                 for name in which]
    return ws.spark.createDataFrame(
        summaries, "model string, train_rows bigint, test_rows bigint, test_churned bigint, holdout_auc double")


def train_churn_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save both churn models; rows, churners and holdout AUC per model."""
    ws, _ = _features_from_tables(spark, tables_dir, "train_churn_models")
    return train_models(ws)


def logistic_regression_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized coefficients of the fitted, saved logistic model, plus its intercept."""
    ws, _ = _features_from_tables(spark, tables_dir, "logistic_regression_coefficients")
    train_models(ws, which=(models.LOGISTIC,))
    fitted, spec = models.load_model(spark, ws.model_path(models.LOGISTIC))
    return models.linear_coefficients(fitted, spec)


def top_linear_drivers(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The strongest drivers of the logistic model by absolute standardized coefficient."""
    coefficients = logistic_regression_coefficients(spark, tables_dir)
    return models.top_features(coefficients.filter(F.col("feature") != "(intercept)"), "coefficient", n)


def random_forest_importances(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The most important features of the 200-tree forest."""
    ws, _ = _features_from_tables(spark, tables_dir, "random_forest_importances")
    train_models(ws, which=(models.FOREST,))
    fitted, spec = models.load_model(spark, ws.model_path(models.FOREST))
    return models.top_features(models.forest_importances(fitted, spec), "importance", n, by_abs=False)


# -- evaluation ------------------------------------------------------------------

def top_model_features(fitted, spec, name: str, n: int = 15) -> DataFrame:
    if name == models.LOGISTIC:
        return models.top_features(models.linear_coefficients(fitted, spec)
                                   .filter(F.col("feature") != "(intercept)"), "coefficient", n)
    return models.top_features(models.forest_importances(fitted, spec), "importance", n, by_abs=False)


def evaluate_models(ws: Workspace, which=(models.LOGISTIC, models.FOREST)) -> DataFrame:
    """Evaluate the saved models on the rebuilt holdout; write the detailed results.

    Each model scores the holdout once; metrics, confusion matrix, ROC points,
    class report and top features are all computed from that one scoring.
    """
    ts = models.prepare_training(read_features(ws))
    test = ts.part(True)
    scored_parts, top = [], []
    for name in which:
        fitted, spec = models.load_model(ws.spark, ws.model_path(name))
        scored_parts.append(models.positive_probability(fitted, test).select(
            KEY, F.lit(name).alias("model"), "label", "score", "prediction"))
        top.append(top_model_features(fitted, spec, name).withColumn("model", F.lit(name)))
    scored = reduce(DataFrame.unionByName, scored_parts)
    ws.store.write("holdout_scores", scored)
    scored = ws.store.read("holdout_scores")
    ws.store.write("confusion_matrix", evaluation.confusion_matrix(scored))
    ws.store.write("roc_curve", evaluation.roc_curve(scored))
    ws.store.write("class_report", evaluation.class_report(scored))
    ws.store.write("top_features", reduce(DataFrame.unionByName, top))
    ws.store.write("metrics", evaluation.binary_metrics(scored))
    return ws.store.read("metrics")


def evaluate_churn_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train both models, then evaluate them on the rebuilt holdout."""
    ws, _ = _features_from_tables(spark, tables_dir, "evaluate_churn_models")
    train_models(ws)
    return evaluate_models(ws)


# -- scoring -------------------------------------------------------------------

def export_scores(ws: Workspace) -> DataFrame:
    """Score every feature-table row with the saved logistic model and its threshold; store and export CSV."""
    path = ws.model_path(models.LOGISTIC)
    fitted, _ = models.load_model(ws.spark, path)
    scored = score_rows(fitted, read_features(ws), FEATURE_TABLE_COLUMNS, models.load_threshold(ws.spark, path))
    ws.store.write("dashboard_scores", scored)
    stored = ws.store.read("dashboard_scores")
    write_csv(stored, f"{ws.root}/exports/dashboard_scores_csv")
    return stored


def export_dashboard_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the logistic model, then score and export every subscriber row."""
    ws, _ = _features_from_tables(spark, tables_dir, "export_dashboard_scores")
    train_models(ws, which=(models.LOGISTIC,))
    return export_scores(ws)


def score_feed_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each subscriber's latest feed record with the trained logistic model."""
    ws, _ = _features_from_tables(spark, tables_dir, "score_feed_latest_state")
    train_models(ws, which=(models.LOGISTIC,))
    fitted, _ = models.load_model(spark, ws.model_path(models.LOGISTIC))
    feed = Tables(spark, tables_dir).subscriber_feed
    with partitions_for(spark, feed.count()):
        ws.store.write("latest_scores", score_rows(fitted, feed_feature_rows(latest_state(feed)), [KEY]))
    return ws.store.read("latest_scores")
