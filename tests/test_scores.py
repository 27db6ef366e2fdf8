"""Recall remedies, score reasons and rescoring, against brute force and their own definitions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import models
from churnlens.operators.evaluation import approx_roc_auc, roc_auc
from churnlens.operators.feed import latest_state
from churnlens.operators.imbalance import balanced_weights, best_threshold, nearest, synthetic_rows
from churnlens.operators.reasons import attribute_contributions
from churnlens.plans import modeling, scores
from churnlens.sources.tables import MissingInputError, Tables


@pytest.fixture(scope="module")
def trained(spark, sf001):
    ws, table = modeling._features_from_tables(spark, sf001, "test_scores")
    modeling.train_models(ws, which=(models.LOGISTIC,))
    return ws, table


def test_nearest_equals_a_full_search():
    points = np.random.default_rng(1).normal(size=(300, 4))
    distances = np.linalg.norm(points[:, None] - points[None, :], axis=2)
    np.fill_diagonal(distances, np.inf)
    expected = np.sort(np.argsort(distances, axis=1)[:, :5], axis=1)
    assert (np.sort(nearest(points, 5), axis=1) == expected).all()
    assert nearest(points[:1], 5).tolist() == [[0]] and nearest(points[:3], 5).shape == (3, 2)


@pytest.mark.parametrize("block", [2000, 100])
def test_synthetic_rows_lie_between_near_rows(spark, block):
    points = np.random.default_rng(2).normal(size=(900, 3)) * [1, 50, 0.1]
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "_row long, x array<double>").repartition(3)
    scaling = list(zip(points.mean(axis=0), points.std(axis=0)))
    new = np.array([r["x"] for r in synthetic_rows(rows, 2500, scaling, block=block).collect()])
    assert len(new) == 2500
    z, at = points / points.std(axis=0), new / points.std(axis=0)
    gaps = np.linalg.norm(z[:, None] - z[None, :], axis=2)
    np.fill_diagonal(gaps, np.inf)
    fifth = np.sort(gaps, axis=1)[:, 4]
    legs = np.linalg.norm(at[:, None] - z[None, :], axis=2)
    pairs = np.abs(legs[:, :, None][:200] + legs[:, None, :][:200] - gaps[None]) < 1e-9  # the new row lies on the line
    assert pairs.any(axis=(1, 2)).all()
    lengths = np.where(pairs, gaps[None], np.inf).min(axis=(1, 2))
    if block == 2000 and rows.rdd.getNumPartitions() == 1:
        assert (lengths <= fifth.max()).all()
    assert np.median(lengths) < 2 * np.median(fifth) < np.median(gaps) / 2


def test_synthetic_rows_of_few_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "_row long, x array<double>")
    assert [r["x"] for r in synthetic_rows(one, 3, [(0.0, 1.0), (0.0, 1.0)]).collect()] == [[1.0, 2.0]] * 3
    assert synthetic_rows(one.limit(0), 3, [(0.0, 1.0), (0.0, 1.0)]).count() == 0


def test_best_threshold_equals_a_full_search(spark):
    rng = np.random.default_rng(3)
    labels = (rng.random(500) < 0.3).astype(int)
    values = np.round(rng.random(500) * 0.7 + labels * 0.3, 2)
    scored = spark.createDataFrame([("m", int(a), float(s)) for a, s in zip(labels, values)], "model string, label int, score double")

    def f1(cut):
        return 2 * labels[values >= cut].sum() / ((values >= cut).sum() + labels.sum())

    assert best_threshold(scored) == max(sorted(set(values), reverse=True), key=f1)
    assert best_threshold(scored.filter("label = 0")) is None
    assert balanced_weights({0: 30, 1: 10}) == {0: 40 / 60, 1: 2.0}


def test_remedies_find_more_churners(spark, sf01):
    compared = {r["remedy"]: r for r in scores.raise_churn_recall(spark, sf01).collect()}
    assert set(compared) == {"none", "class_weight", "oversampling", "threshold"}
    assert compared["none"]["threshold"] == 0.5 != compared["threshold"]["threshold"]
    assert compared["oversampling"]["fitted_rows"] > compared["none"]["fitted_rows"]
    for name, row in compared.items():
        assert row["roc_auc"] >= 0.72
        assert name == "none" or row["recall"] >= compared["none"]["recall"] + 0.1


def test_the_saved_threshold_decides_the_export(spark, trained, scratch_dir):
    ws, _ = trained
    path = ws.model_path(models.LOGISTIC)
    assert models.load_threshold(spark, path) == 0.5
    models.save_threshold(spark, path, 0.3)
    exported = modeling.export_scores(ws)
    models.save_threshold(spark, path, 0.5)
    wrong = (F.col("predicted_churn") == "Yes") != (F.col("churn_probability") >= 0.3)
    assert exported.filter(wrong & (F.abs(F.col("churn_probability") - 0.3) > 0.0001)).count() == 0
    assert exported.filter("predicted_churn = 'Yes' AND churn_probability < 0.5").count() > 0


def test_reasons_sum_to_the_score(spark, trained):
    ws, table = trained
    fitted, spec = models.load_model(spark, ws.model_path(models.LOGISTIC))
    parts = attribute_contributions(fitted, spec)
    row = fitted.transform(table).select("p_churn", *[c.alias(name) for name, c in parts.items()]).first().asDict()
    chance = row.pop("p_churn")
    assert math.isclose(sum(row.values()) + fitted.linear_terms[1], math.log(chance / (1 - chance)), abs_tol=1e-9)
    reasons = scores.score_reasons(fitted, spec, table.limit(1), ["customerID"]).collect()
    expected = sorted(row.items(), key=lambda item: (-item[1], item[0]))[:3]
    assert [r["reason_rank"] for r in reasons] == [1, 2, 3]
    one = fitted.transform(table.limit(1)).select(*[c.alias(name) for name, c in parts.items()]).first().asDict()
    expected = sorted(one.items(), key=lambda item: (-item[1], item[0]))[:3]
    assert [(r["attribute"], r["contribution"]) for r in reasons] == expected


def test_only_due_subscribers_are_scored(spark, trained, sf001):
    ws, _ = trained
    tables = Tables(spark, sf001)
    feed, risk = tables.subscriber_feed, tables.risk_scores
    rows = scores.rescore_stale(ws, feed, risk)
    current = {}
    for r in risk.filter("model = 'logistic_regression'").collect():
        if r["customerID"] not in current or r["run_id"] > current[r["customerID"]]["run_id"]:
            current[r["customerID"]] = r
    expected = {}
    for r in latest_state(feed).collect():
        old = current.get(r["customerID"])
        if old is None or old["churn_probability"] is None:
            expected[r["customerID"]] = (r["record_id"], "unscored", None)
        elif r["received_at"] > old["scored_at"]:
            expected[r["customerID"]] = (r["record_id"], "stale", old["churn_probability"])
    assert expected and {r["customerID"]: (r["record_id"], r["reason"], r["old_probability"]) for r in rows.collect()} == expected
    fitted, _ = models.load_model(spark, ws.model_path(models.LOGISTIC))
    whole = models.score_rows(fitted, models.feed_feature_rows(latest_state(feed)), ["customerID"])
    assert rows.join(whole.select("customerID", F.col("churn_probability").alias("p")), "customerID").filter(
        "p <=> churn_probability").count() == len(expected)

    assert scores.rescore_stale(ws, feed, risk).count() == 0
    newer = latest_state(feed).limit(3).withColumns({
        "received_at": F.lit(dt.datetime(2030, 1, 1)), "as_of": F.lit(dt.datetime(2030, 1, 1)), "record_id": F.col("record_id") + 10**12})
    again = scores.rescore_stale(ws, feed.unionByName(newer), risk)
    assert [r["reason"] for r in again.collect()] == ["stale"] * 3


def test_rescoring_without_a_model_names_the_training_job(spark, sf001, scratch_dir):
    tables = Tables(spark, sf001)
    with pytest.raises(MissingInputError, match="train_churn_models"):
        scores.rescore_stale(modeling.Workspace(spark, scratch_dir), tables.subscriber_feed, tables.risk_scores)


@pytest.mark.parametrize("outlier", [None, 1e9, -1e12])
def test_binned_auc_keeps_its_error_for_any_scores(spark, outlier):
    rng = np.random.default_rng(4)
    labels = (rng.random(20_000) < 0.02).astype(int)
    values = rng.normal(size=20_000) + labels
    values[:3000] = 0.25  # one very common score
    if outlier:
        values[0] = outlier
    scored = spark.createDataFrame([("m", int(a), float(s)) for a, s in zip(labels, values)],
                                   "model string, label int, score double")
    approx, exact = approx_roc_auc(scored).first(), roc_auc(scored).first()
    assert approx["positives"] == exact["positives"] and approx["negatives"] == exact["negatives"]
    assert abs(approx["approx_roc_auc"] - exact["roc_auc"]) <= 0.005
