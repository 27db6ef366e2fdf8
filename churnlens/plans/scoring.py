"""Evaluation of the deployed models' scores and the dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import calibration, evaluation, risk
from churnlens.session import ensure_checkpoint_dir, new_run_dir
from churnlens.sources.store import Store
from churnlens.sources.tables import Tables


def latest_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current score, label and prediction per subscriber and deployed model."""
    t = Tables(spark, tables_dir)
    return evaluation.latest_scores(t.risk_scores, t.subscribers)


def _scored(spark, tables_dir):
    """The scored set, written once to the checkpoint folder.

    Metric plans read it many times (ROC ranges, offsets, common customers);
    without the checkpoint each read would scan and aggregate the score table
    again.
    """
    ensure_checkpoint_dir(spark)
    return evaluation.as_scored(latest_risk_scores(spark, tables_dir)).checkpoint(eager=True)


def confusion_matrix_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual-by-predicted churn counts per deployed model."""
    return evaluation.confusion_matrix(_scored(spark, tables_dir))


def binary_metrics_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC per deployed model."""
    return evaluation.binary_metrics(_scored(spark, tables_dir))


def class_report_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report with accuracy and averages per deployed model."""
    return evaluation.class_report(_scored(spark, tables_dir))


def roc_curve_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC curve points per deployed model."""
    return evaluation.roc_curve(_scored(spark, tables_dir))


def roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per deployed model, ties counting half."""
    return evaluation.roc_auc(_scored(spark, tables_dir))


def approx_roc_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC per deployed model from score bins."""
    return evaluation.approx_roc_auc(_scored(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployed models judged on the same subscribers; the best ROC AUC marked."""
    return evaluation.model_comparison(_scored(spark, tables_dir))


def calibration_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted probability against the actual churn rate per deployed model."""
    return evaluation.calibration(_scored(spark, tables_dir))


def calibrate_risk_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every current score corrected to the actual churn rate; return the correction of each score level."""
    store = Store(spark, out_dir or new_run_dir(spark, "calibrate_risk_scores"))
    store.write("current_scores", latest_risk_scores(spark, tables_dir).filter(~F.isnan("churn_probability")))
    scored = store.read("current_scores")
    store.write("calibrated_scores", calibration.calibrate(scored, calibration.fit_calibration(scored)))
    return calibration.calibrated_levels(store.read("calibrated_scores"))


def _dashboard(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t, risk.dashboard_scores(t.risk_scores, t.subscribers)


def risk_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline dashboard figures of the logistic model's scores."""
    _, scores = _dashboard(spark, tables_dir)
    return risk.risk_kpis(scores)


def risk_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard figures per contract type."""
    t, scores = _dashboard(spark, tables_dir)
    return risk.risk_by_contract(scores, t.subscribers)


def top_at_risk_subscribers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The subscribers most likely to churn, for the dashboard table."""
    t, scores = _dashboard(spark, tables_dir)
    return risk.top_at_risk(scores, t.subscribers, t.billing_accounts, k)


def sliced_risk_kpis(spark: SparkSession, tables_dir: str, tenure_buckets=None,
                     internet_services=None, payment_methods=None) -> DataFrame:
    """Dashboard figures inside chosen tenure buckets, internet services and payment methods."""
    t, scores = _dashboard(spark, tables_dir)
    return risk.sliced_risk_kpis(scores, t.subscribers, t.service_lines, tenure_buckets,
                                 internet_services, payment_methods)


def predicted_revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of predicted churners by payment method."""
    t, scores = _dashboard(spark, tables_dir)
    return risk.predicted_revenue_at_risk(scores, t.subscribers, t.billing_accounts)


def score_runs_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per deployed model and scoring run: volume, NULL scores, mean score and predicted churners."""
    return evaluation.score_runs(Tables(spark, tables_dir).risk_scores)
