"""Score evaluation on made-up scored rows, checked against brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation


def scored_df(spark, rows):
    """rows: (model, label, score); prediction is score > 0.5."""
    return spark.createDataFrame([(f"c{i}", m, l, s, int(s > 0.5)) for i, (m, l, s) in enumerate(rows)],
                                 "customerID string, model string, label int, score double, prediction int")


def brute_auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairs_with_ties(spark):
    rng = random.Random(7)
    rows = [("m", rng.random() < 0.3, rng.randrange(0, 40) / 32) for _ in range(400)]
    rows = [(m, int(l), s) for m, l, s in rows]
    got = evaluation.roc_auc(scored_df(spark, rows), ranges=8).first()
    assert got["roc_auc"] == pytest.approx(brute_auc([(l, s) for _, l, s in rows]), abs=1e-12)
    approx = evaluation.approx_roc_auc(scored_df(spark, rows)).first()["approx_roc_auc"]
    assert abs(approx - got["roc_auc"]) <= 0.005


def test_auc_degenerate(spark):
    same = evaluation.roc_auc(scored_df(spark, [("m", 1, 0.3), ("m", 0, 0.3)])).first()
    assert same["roc_auc"] == 0.5
    one_class = evaluation.roc_auc(scored_df(spark, [("m", 1, 0.3), ("m", 1, 0.6)])).first()
    assert one_class["roc_auc"] is None
    assert evaluation.roc_curve(scored_df(spark, [("m", 1, 0.3), ("m", 1, 0.6)])).count() == 0


def _brute_curve(rows):
    P = sum(l for l, _ in rows)
    N = len(rows) - P
    scores = sorted({s for _, s in rows}, reverse=True)
    pts = []
    for s in scores:
        fp = sum(1 for l, x in rows if x >= s and l == 0)
        tp = sum(1 for l, x in rows if x >= s and l == 1)
        pts.append((s, fp, tp))
    keep = []
    for i, p in enumerate(pts):
        if 0 < i < len(pts) - 1:
            step_in = (p[1] - pts[i - 1][1], p[2] - pts[i - 1][2])
            step_out = (pts[i + 1][1] - p[1], pts[i + 1][2] - p[2])
            if step_in == step_out:
                continue
        keep.append(p)
    return [(0, None, 0.0, 0.0)] + [(i + 1, s, fp / N, tp / P) for i, (s, fp, tp) in enumerate(keep)]


def test_roc_curve_matches_brute_force_across_ranges(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        s = rng.randrange(0, 24) / 16
        rows.append((int(rng.random() < 0.2 + 0.5 * s / 1.5), s))
    # Equal-step runs: the same (neg, pos) counts at consecutive scores.
    rows += [(0, 2.0), (1, 2.0), (0, 2.1), (1, 2.1), (0, 2.2), (1, 2.2)]
    df = scored_df(spark, [("m", l, s) for l, s in rows])
    got = [(r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in
           evaluation.roc_curve(df, ranges=5).orderBy("point").collect()]
    expected = _brute_curve(rows)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0] and g[1] == e[1]
        assert g[2] == pytest.approx(e[2]) and g[3] == pytest.approx(e[3])
    assert got[-1][2:] == (1.0, 1.0)


def test_metrics_zero_denominators(spark):
    df = scored_df(spark, [("m", 1, 0.1), ("m", 0, 0.2), ("m", 0, 0.5)])
    r = evaluation.binary_metrics(df).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)
    assert r["accuracy"] == pytest.approx(2 / 3)
    report = {x["row_name"]: x for x in evaluation.class_report(df).collect()}
    assert report["accuracy"]["precision"] is None and report["accuracy"]["support"] == 3
    assert report["Churn"]["support"] == 1 and report["No Churn"]["support"] == 2
    assert report["macro avg"]["recall"] == pytest.approx((1.0 + 0.0) / 2)


def test_comparison_uses_common_customers_and_breaks_ties_by_name(spark):
    rows = [("c1", "b", 1, 0.9, 1), ("c2", "b", 0, 0.1, 0), ("c1", "a", 1, 0.8, 1), ("c2", "a", 0, 0.2, 0),
            ("c3", "a", 1, 0.1, 0)]
    df = spark.createDataFrame(rows, "customerID string, model string, label int, score double, prediction int")
    out = {r["model"]: r for r in evaluation.model_comparison(df).collect()}
    assert out["a"]["rows"] == 2 and out["b"]["rows"] == 2
    assert out["a"]["auc_rank"] == out["b"]["auc_rank"] == 1
    assert out["a"]["is_best"] and not out["b"]["is_best"]


def test_calibration(spark):
    df = scored_df(spark, [("m", 1, 0.75), ("m", 0, 0.25), ("m", 0, 0.5), ("m", 0, 0.5)])
    r = evaluation.calibration(df).first()
    assert (r["rows"], r["mean_probability"], r["churn_rate"]) == (4, 0.5, 0.25)
    assert r["gap"] == pytest.approx(0.25)
    assert F is not None
