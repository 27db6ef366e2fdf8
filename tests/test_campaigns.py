"""Calibration, hazard ratios, segments and upgrade offers, against brute force and their own laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import calibration, hazard, models, segments
from churnlens.plans import campaigns, modeling, scoring
from churnlens.plans.reference_sql import reference_sql
from churnlens.schema import FEATURE_TABLE_COLUMNS
from churnlens.sources.tables import MissingInputError
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_calibration_matches_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(scoring.calibrate_risk_scores(spark, tables_dir), reference_sql("calibrate_risk_scores"), tables_dir)


def test_calibration_by_hand(spark):
    rows = [("m", 0.1, 0), ("m", 0.2, 1), ("m", 0.3, 0), ("m", 0.3, 0), ("m", 0.9, 1), ("n", 0.5, 1)]
    scored = spark.createDataFrame(rows, "model string, churn_probability double, label int")
    out = calibration.calibrated_levels(calibration.calibrate(scored, calibration.fit_calibration(scored))).collect()
    got = {(r["model"], r["churn_probability"]): round(r["calibrated_probability"], 9) for r in out}
    third = round(1 / 3, 9)
    assert got == {("m", 0.1): 0, ("m", 0.2): third, ("m", 0.3): third, ("m", 0.9): 1, ("n", 0.5): 1}
    none = scored.limit(0)
    assert calibration.calibrate(none, calibration.fit_calibration(none)).count() == 0


def _log_likelihood(w, tenure, churned, x):
    """Breslow's partial log-likelihood as written down, row by row."""
    margin = x @ w
    return sum(margin[i] - math.log(np.exp(margin[tenure >= tenure[i]]).sum()) for i in np.flatnonzero(churned))


def test_hazards_maximize_the_likelihood(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.random(400) * 100, rng.random(400) < 0.3, np.ones(400)]).astype(float)
    time = rng.exponential(20 / np.exp(0.01 * x[:, 0] + 0.8 * x[:, 1]))
    tenure, churned = np.minimum(time, 15).astype(int), (time < 15).astype(float)
    rows = spark.createDataFrame([(int(t), float(c), r.tolist()) for t, c, r in zip(tenure, churned, x)],
                                 "tenure int, churned double, x array<double>").repartition(5)
    w, errors = hazard.fit_hazards(rows, 3)
    assert math.isnan(w[2]) and math.isnan(errors[2])  # equal in all rows

    def at(a, b):
        return _log_likelihood(w[:2] + [a, b], tenure, churned, x[:, :2])

    for a, b, step in ((1e-5, 0, 1e-5), (0, 1e-4, 1e-4)):
        assert abs(at(a, b) - at(-a, -b)) / (2 * step) < 1e-3
    h, k = 1e-4, 1e-3
    mixed = (at(h, k) - at(h, -k) - at(-h, k) + at(-h, -k)) / (4 * h * k)
    second = -np.array([[(at(h, 0) - 2 * at(0, 0) + at(-h, 0)) / h**2, mixed],
                        [mixed, (at(0, k) - 2 * at(0, 0) + at(0, -k)) / k**2]])
    assert errors[:2] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(second))), rel=1e-3)


def test_hazards_without_a_maximum(spark):
    schema = "tenure int, churned double, x array<double>"
    separated = [(t, float(t < 5), [float(t < 5)]) for t in range(10)]
    for rows in ([], [(1, 0.0, [1.0]), (2, 0.0, [2.0])], separated):
        assert np.isnan(hazard.fit_hazards(spark.createDataFrame(rows, schema), 1)).all()


def _features(spark, rows):
    given = spark.createDataFrame(rows, "customerID string, tenure int, MonthlyCharges double, TotalCharges double, Churn string")
    return given.withColumns({c: F.lit(None).cast("string") for c in FEATURE_TABLE_COLUMNS if c not in given.columns})


def _cost(points, centres):
    return (np.linalg.norm(points[:, None] - centres[None], axis=2).min(axis=1) ** 2).sum()


def test_segments_are_near_the_best_grouping(spark, sf01):
    ws, table = modeling._features_from_tables(spark, sf01, "test_campaigns")
    summary = {r["segment"]: r for r in campaigns.segment_features(ws).collect()}
    assert sorted(summary) == [1, 2, 3, 4] and sum(r["subscribers"] for r in summary.values()) == table.count()
    rates = [summary[i]["churn_rate"] for i in (1, 2, 3, 4)]
    assert rates == sorted(rates, reverse=True)

    rows = ws.store.read("subscriber_segments").toPandas()
    values = rows[["tenure", "MonthlyCharges", "TotalCharges"]].to_numpy()
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    segment = rows["segment"].to_numpy()
    centres = np.array([points[segment == i].mean(axis=0) for i in (1, 2, 3, 4)])
    stored = np.array([r["centre"] for r in ws.store.read(campaigns.CENTRES).orderBy("segment").collect()])
    assert np.allclose(centres, stored, atol=1e-6)
    assert (np.linalg.norm(points[:, None] - stored[None], axis=2).argmin(axis=1) + 1 == segment).all()

    rng, best = np.random.default_rng(6), np.inf
    for _ in range(30):
        trial = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(40):
            nearest = np.linalg.norm(points[:, None] - trial[None], axis=2).argmin(axis=1)
            trial = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else trial[i] for i in range(4)])
        best = min(best, _cost(points, trial))
    assert _cost(points, stored) <= 1.01 * best


def test_few_distinct_points_are_segments_of_their_own(spark, scratch_dir):
    ws = modeling.Workspace(spark, scratch_dir)
    rows = [("a", 1, 20.0, None, "Yes"), ("a", 1, 20.0, 0.0, "No"), ("b", 5, 20.0, float("nan"), "Yes"), ("c", None, 20.0, 9.0, None)]
    ws.store.write(modeling.FEATURES, _features(spark, rows))
    got = [(r["segment"], r["subscribers"], r["mean_tenure"], r["churn_rate"]) for r in campaigns.segment_features(ws).orderBy("segment").collect()]
    assert got == [(1, 1, 5.0, 1.0), (2, 2, 1.0, 0.5), (3, 1, 0.0, 0.0)]
    ws.store.write(modeling.FEATURES, _features(spark, rows).limit(0))
    assert campaigns.segment_features(ws).count() == 0


def test_upgrade_shifts_the_log_odds_alike(spark, sf001, scratch_dir):
    with pytest.raises(MissingInputError, match="train_churn_models"):
        campaigns.upgrade_effect(modeling.Workspace(spark, scratch_dir))
    ws, table = modeling._features_from_tables(spark, sf001, "test_upgrades")
    modeling.train_models(ws, which=(models.LOGISTIC,))
    got = campaigns.upgrade_effect(ws).toPandas()
    monthly = table.filter("Churn = 'No' AND Contract = 'Month-to-month'")
    assert len(got) == monthly.count()
    fitted, _ = models.load_model(spark, ws.model_path(models.LOGISTIC))
    plain = models.positive_probability(fitted, monthly).toPandas()["score"]
    assert np.allclose(sorted(got["churn_probability"]), sorted(plain), atol=1e-12)
    odds = {c: np.log(got[c] / (1 - got[c])) for c in got.columns if c.endswith("probability")}
    for c in ("one_year_probability", "two_year_probability"):
        shift = odds[c] - odds["churn_probability"]
        assert np.ptp(shift) < 1e-6 and shift.mean() < 0
    assert (got["monthly_revenue_kept"].dropna() >= 0).all()
