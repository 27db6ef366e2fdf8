"""Encoding, split, scaling, logistic regression against a NumPy solve, forest checks, persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation, features, joins, models
from churnlens.operators.blocks import Shape
from churnlens.operators.encoding import PLACES, DesignSpec, design_matrix, fit_design, short_stage
from churnlens.operators.sampling import class_quotas
from churnlens.plans import modeling
from churnlens.sources.tables import MissingInputError, Tables


@pytest.fixture(scope="module")
def feature_rows(spark, sf001):
    t = Tables(spark, sf001)
    return features.feature_table(joins.denormalize(t.subscribers, t.service_lines, t.billing_accounts)).cache()


@pytest.fixture(scope="module")
def training(feature_rows):
    return models.prepare_training(feature_rows)


def test_class_quotas_largest_remainder():
    assert class_quotas({0: 1035 + 4139, 1: 374 + 1495}, 0.2) == {0: 1035, 1: 374}
    assert class_quotas({0: 5, 1: 5}, 0.2) == {0: 1, 1: 1}
    assert class_quotas({0: 1, 1: 1}, 0.2) == {0: 0, 1: 1}
    assert class_quotas({0: 3}, 0.2) == {0: 1}


def test_design_matrix_matches_pandas(spark, feature_rows):
    spec = fit_design(feature_rows)
    got = design_matrix(feature_rows, spec).toPandas()
    pdf = feature_rows.toPandas()
    expected = []
    for _, row in pdf.iterrows():
        vec = []
        for c in spec.numerics:
            x = row[c]
            vec.append(0.0 if x is None or (isinstance(x, float) and np.isnan(x)) or x != x else float(x))
        for c in spec.categoricals:
            vec += [1.0 if row[c] == level else 0.0 for level in spec.levels[c]]
        expected.append(vec)
    assert np.allclose(np.array(got["features"].tolist()), np.array(expected))
    for c in spec.categoricals:
        seen = sorted(v for v in pdf[c].dropna().unique())
        assert spec.levels[c] == seen[1:]
    assert spec.names[:2] == ["SeniorCitizen", "tenure"] and spec.names[10].startswith("gender_")


def test_split_is_exact_and_stratified(training):
    rows = training.rows.groupBy("label", "is_test").count().collect()
    counts = {(r["label"], r["is_test"]): r["count"] for r in rows}
    n = sum(counts.values())
    by_class = {c: counts.get((c, True), 0) + counts.get((c, False), 0) for c in (0, 1)}
    quotas = class_quotas(by_class, 0.2)
    assert counts.get((0, True), 0) == quotas[0] and counts.get((1, True), 0) == quotas[1]
    assert sum(quotas.values()) == -(-n // 5)


def test_training_rows_are_read_in_splits_of_stored_columns(training):
    assert training.rows.inputFiles()
    plain = training.rows.select("customerID", "label", "is_test")
    assert "f_0" not in plain._jdf.queryExecution().optimizedPlan().toString()


def test_scaling_uses_population_deviation(training):
    train = training.part(False).toPandas()
    scaling = models.fit_scaling(training.part(False), training.spec)
    for i, (mean, scale) in enumerate(scaling):
        col = train[f"f_{i}"].to_numpy(float)
        assert mean == pytest.approx(col.mean(), rel=1e-9, abs=1e-12)
        sd = col.std(ddof=0)
        assert scale == pytest.approx(sd if sd > 0 else 1.0, rel=1e-9)


def _newton_logistic(z, y, c=1.0, iters=100):
    x = np.hstack([z, np.ones((len(z), 1))])
    w = np.zeros(x.shape[1])
    penalty = np.ones(x.shape[1]) / c
    penalty[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + penalty * w
        hess = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_matches_newton_solution(spark, training):
    fitted = models.fit_logistic(training)
    coef = {r["feature"]: r["coefficient"] for r in models.linear_coefficients(fitted, training.spec).collect()}
    train = training.part(False).toPandas()
    scaling = models.fit_scaling(training.part(False), training.spec)
    z = np.column_stack([(train[f"f_{i}"].to_numpy(float) - m) / s for i, (m, s) in enumerate(scaling)])
    w = _newton_logistic(z, train["label"].to_numpy(float))
    names = training.spec.names + ["(intercept)"]
    for name, value in zip(names, w):
        assert abs(coef[name] - value) <= 1e-4 * max(1.0, abs(value)), name


def test_forest_importances_and_auc(spark, training):
    fitted = models.fit_forest(training, num_trees=20, max_depth=10)
    imp = models.forest_importances(fitted, training.spec).toPandas()
    assert (imp["importance"] >= 0).all() and imp["importance"].sum() == pytest.approx(1.0)
    scored = models.positive_probability(fitted, training.part(True)).select(
        F.lit("rf").alias("model"), "label", "score", "prediction")
    assert evaluation.roc_auc(scored).first()["roc_auc"] > 0.5


def test_saved_model_scores_alone_as_in_batch(spark, training, tmp_path):
    fitted = models.fit_logistic(training)
    path = str(tmp_path / "lr")
    models.save_model(fitted, training.spec, path)
    loaded, spec = models.load_model(spark, path)
    assert spec.names == training.spec.names
    rows = training.part(True).drop("Churn")
    batch = {r["customerID"]: r["churn_probability"] for r in
             models.score_rows(loaded, rows, ["customerID"]).collect()}
    one = rows.limit(1)
    alone = models.score_rows(loaded, one, ["customerID"]).first()
    assert alone["churn_probability"] == batch[alone["customerID"]]
    before = models.score_rows(fitted, rows, ["customerID", "_row"]).orderBy("_row").collect()
    after = models.score_rows(loaded, rows, ["customerID", "_row"]).orderBy("_row").collect()
    assert before == after


def test_unseen_level_encodes_as_zeros(spark, training):
    spec = training.spec
    row = training.part(True).limit(1).withColumn("Contract", F.lit("Ten year"))
    encoded = design_matrix(row, spec).first()["features"]
    start = len(spec.numerics) + sum(len(spec.levels[c]) for c in spec.categoricals[:spec.categoricals.index("Contract")])
    assert encoded[start:start + len(spec.levels["Contract"])] == [0.0] * len(spec.levels["Contract"])


def test_missing_model_and_features_name_the_job(spark, tmp_path):
    with pytest.raises(MissingInputError, match="train_churn_models"):
        models.load_model(spark, str(tmp_path / "nothing"))
    ws = modeling.Workspace(spark, str(tmp_path / "ws"))
    with pytest.raises(MissingInputError, match="build_feature_table"):
        modeling.read_features(ws)


def test_sums_over_levels_are_those_of_the_whole_design():
    rng = np.random.default_rng(6)
    shape = Shape(1, [3, 0, 2])
    places = np.column_stack([rng.integers(0, n + 1, 200) for n in shape.levels])
    weight, values = rng.random(200), rng.random(5)
    entries = shape.expand(np.zeros((200, 1)), places)[:, 1:]
    assert np.allclose(shape.level_values(places.T, values), entries @ values)
    assert np.allclose(shape.level_sums(places.T, weight), weight @ entries)
    assert np.allclose(shape.level_pairs(places.T, weight), entries.T @ (entries * weight[:, None]))


def test_places_of_levels_with_missing_unknown_and_dropped_values(spark):
    spec = DesignSpec(["n"], {"a": ["it's", "y"], "b": []}, ["a", "b"])
    rows = spark.createDataFrame([(1, "y", "x"), (2, "it's", None), (3, None, "x"), (4, "z", "x")], "n int, a string, b string")
    found = short_stage(spec).transform(rows).orderBy("n")
    assert [r[0] for r in found.select(PLACES).collect()] == [[2, 0], [1, 0], [0, 0], [0, 0]]


def test_training_rows_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(models, "PARTITION_ROWS", 50)
    stored = models._fixed_rows(spark.range(1000).coalesce(1))
    assert len(stored.inputFiles()) == 20 and stored.select("_row").distinct().count() == 1000
