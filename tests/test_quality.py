"""Held-out quality of the trained models and of the scores they produce, at sf0.01."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation
from churnlens.operators.feed import latest_state
from churnlens.plans import modeling
from churnlens.sources.tables import read_table


def _auc(df, label, score):
    scored = df.select(F.lit("m").alias("model"), label.cast("int").alias("label"), F.col(score).alias("score"))
    return evaluation.roc_auc(scored).first()["roc_auc"], scored


def test_dashboard_scores_rank_and_calibrate(spark, sf01):
    exported = modeling.export_dashboard_scores(spark, sf01)
    auc, scored = _auc(exported, F.coalesce(F.col("Churn") == "Yes", F.lit(False)), "churn_probability")
    means = scored.agg(F.avg("score").alias("p"), F.avg("label").alias("y")).first()
    assert auc >= 0.72
    assert abs(means["p"] - means["y"]) <= 0.02
    assert exported.count() == modeling.build_feature_table(spark, sf01).count()
    # 'Yes' follows the unrounded probability, so the rounded one is >= 0.5 for 'Yes' and <= 0.5 for 'No'.
    wrong = exported.filter(((F.col("predicted_churn") == "Yes") & (F.col("churn_probability") < 0.5))
                            | ((F.col("predicted_churn") == "No") & (F.col("churn_probability") > 0.5)))
    assert wrong.count() == 0


def test_feed_latest_state_scores_rank(spark, sf01):
    scores = modeling.score_feed_latest_state(spark, sf01)
    labels = latest_state(read_table(spark, sf01, "subscriber_feed")).select("customerID", "Churn")
    joined = scores.join(labels, "customerID").filter(F.col("Churn").isin("Yes", "No"))
    assert joined.count() >= 1000
    auc, _ = _auc(joined, F.col("Churn") == "Yes", "churn_probability")
    assert auc >= 0.70


@pytest.mark.parametrize("name,bar", [("logistic_regression", 0.72)])
def test_logistic_holdout_quality(spark, sf01, name, bar):
    ws, _ = modeling._features_from_tables(spark, sf01, "quality")
    summary = {r["model"]: r for r in modeling.train_models(ws, which=(name,)).collect()}
    assert summary[name]["test_rows"] >= 1000 and summary[name]["holdout_auc"] >= bar
    metrics = {r["model"]: r for r in modeling.evaluate_models(ws, which=(name,)).collect()}
    assert metrics[name]["accuracy"] >= 0.74 and metrics[name]["roc_auc"] == pytest.approx(
        summary[name]["holdout_auc"], abs=1e-12)


def test_binned_auc_close_to_exact_on_deployed_scores(spark, sf01):
    from churnlens.plans import scoring

    exact = {r["model"]: r for r in scoring.roc_auc_by_model(spark, sf01).collect()}
    approx = {r["model"]: r for r in scoring.approx_roc_auc_by_model(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for model, r in approx.items():
        assert (r["positives"], r["negatives"]) == (exact[model]["positives"], exact[model]["negatives"])
        assert abs(r["approx_roc_auc"] - exact[model]["roc_auc"]) <= 0.005


def test_forest_importances_properties(spark, sf01):
    rows = modeling.random_forest_importances(spark, sf01).orderBy("rank").collect()
    values = [r["importance"] for r in rows]
    assert [r["rank"] for r in rows] == list(range(1, 16))
    assert all(v >= 0 for v in values) and values == sorted(values, reverse=True) and sum(values) <= 1 + 1e-12
    assert "tenure" in [r["feature"] for r in rows[:5]]
