"""Churn classifiers: logistic regression on standardized features and a random forest.

A fitted model is one MLlib PipelineModel. The logistic model is the encoding
stage (levels and fill values) and a scoring stage holding its coefficients and
scaling (training means and population deviations); the forest is the
encoding stage and a stage holding its trees. Saving and loading the
pipeline keeps all of it, so any later batch is scored as the training rows
were; every stage but the forest is a SQL expression compiled on the JVM.
"""

from __future__ import annotations

import json
import math
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import lenient_double
from churnlens.operators.blocks import Shape, matrix, pack_rows
from churnlens.operators.features import derive_features
from churnlens.operators.encoding import (NUMBERS, PLACES, DesignSpec, encoder_stage, fit_design, label_column,
                                          short_stage)
from churnlens.operators.forest import fit_trees
from churnlens.operators.sampling import stratified_split
from churnlens.schema import FEATURE_TABLE_COLUMNS, KEY
from churnlens.session import PARTITION_ROWS, ensure_checkpoint_dir, partitions_for
from churnlens.sources.store import path_exists, read_line, write_line
from churnlens.sources.tables import MissingInputError

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
_DESIGN_COLUMN = re.compile(r"f_[0-9]+")
THRESHOLD = 0.5
LINEAR_SCORE = "p_churn"
PARTS = "_parts"  # of the log-odds, one per attribute
_AT_ONCE = 2_048  # whole design rows worked on at once, so that they fit a processor's cache

# The Newton fit runs functions of this module in Python workers; pickling them
# by value means workers need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class TrainingSet:
    """Feature rows with their split, stored so that ids and membership are stable."""

    spec: DesignSpec
    rows: DataFrame  # feature-table columns, label, f_0.., _row, is_test
    packed: DataFrame | None = None  # the training rows in blocks, while they are kept

    def part(self, test: bool) -> DataFrame:
        return self.rows.filter(F.col("is_test") == test)


@contextmanager
def kept_packed(ts: TrainingSet) -> Iterator[TrainingSet]:
    """The same set, whose training rows are packed once for all fits inside."""
    blocks = pack_rows(ts.part(False), ts.spec).persist()
    try:
        yield replace(ts, packed=blocks)
    finally:
        blocks.unpersist()


def _fixed_rows(rows: DataFrame) -> DataFrame:
    """`rows` with a stable unique `_row`.

    They are written as Parquet to the checkpoint folder: unlike a checkpoint's
    rows, columns stay small, and later tasks read them in bounded splits.
    """
    spark = rows.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/training-{uuid.uuid4().hex}"
    # Training jobs run one task per partition: a small input read as a few
    # partitions is spread over the cluster's cores first.
    # A larger one gets more partitions than cores, so that a task's share stays bounded.
    parallelism = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < parallelism:
        rows = rows.repartition(max(parallelism, math.ceil(rows.count() / PARTITION_ROWS)))
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def prepare_training(features: DataFrame, test_share: float = 0.2, seed: int = 42) -> TrainingSet:
    """Learn levels on all rows, give each row a stable id, split; the design is encoded when it is read."""
    rows = _fixed_rows(features.withColumn("label", label_column()))
    spec = fit_design(rows)
    with partitions_for(rows.sparkSession, rows.count()):
        split = stratified_split(rows, KEY, "label", test_share, seed, "_row")
    return TrainingSet(spec, encoder_stage(spec, ["*"]).transform(split))


def split_labels(features: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """(key, label, is_test) of the same exact split, without encoding the design.

    Only the key, the label and a stable row id are stored.
    """
    rows = _fixed_rows(features.select(KEY, label_column().alias("label")))
    with partitions_for(rows.sparkSession, rows.count()):
        return stratified_split(rows, KEY, "label", test_share, seed, "_row").select(KEY, "label", "is_test")


def fit_scaling(train: DataFrame, spec: DesignSpec) -> list[tuple[float, float]]:
    """(mean, population deviation or 1 when it is 0) per design entry, in one pass."""
    return _block_scaling(pack_rows(train, spec), Shape.of(spec))


def _block_scaling(blocks: DataFrame, shape: Shape) -> list[tuple[float, float]]:
    def moments(batches):
        total = 0, np.zeros(shape.size), np.zeros(shape.size)
        for frame in batches:
            for block in frame.itertuples(index=False):
                numbers, places, _ = shape.unpack(block)
                n, first = len(numbers), numbers[0]
                numbers = numbers - first  # so that equal values deviate by exactly 0
                mean = numbers.mean(axis=0)
                held = shape.level_sums(places.T.astype(np.intp), np.ones(n))
                total = _join_moments(total, (n, np.concatenate([first + mean, held / n]), np.concatenate(
                    [((numbers - mean) ** 2).sum(axis=0), held * (1 - held / n)])))
        yield pd.DataFrame({"n": [total[0]], "mean": [total[1].tolist()], "squares": [total[2].tolist()]})

    rows, mean, squares = blocks.mapInPandas(moments, "n long, mean array<double>, squares array<double>").rdd.map(
        lambda r: (r["n"], np.array(r["mean"]), np.array(r["squares"]))).treeReduce(_join_moments)
    deviation = np.sqrt(squares / max(rows, 1))
    return [(float(m), float(d) if d else 1.0) for m, d in zip(mean, deviation)]


def _join_moments(a, b):
    """Count, mean and summed squared deviations of two sets of rows together."""
    if not a[0] or not b[0]:
        return a if a[0] else b
    n, gap = a[0] + b[0], b[1] - a[1]
    return n, a[1] + gap * (b[0] / n), a[2] + b[2] + gap ** 2 * (a[0] * b[0] / n)


def design_rows(rows: DataFrame, spec: DesignSpec, *keep) -> DataFrame:
    """The encoded entries as one array column `x`, and `keep` columns."""
    return rows.select(F.array(*[f"f_{i}" for i in range(spec.size)]).alias("x"), *keep)


def _newton_partials(w: np.ndarray, means: np.ndarray, scales: np.ndarray, weights: dict[int, float], shape: Shape):
    """Per-partition gradient, Hessian and loss of the logistic log-likelihood at `w`, from blocks or rows (x, label)."""
    p, k = len(means), shape.numbers
    # In blocks, a level's entry stays 0 or 1. This turns what is summed there into sums over standardized entries.
    standard = np.diag(np.concatenate([np.ones(k), 1 / scales[k:], [1.0]]))
    standard[-1, k:p] = -means[k:] / scales[k:]
    raw = standard @ w

    def slopes(margin, y):
        """Per row the first and second derivative of its loss by the margin; and the loss of all."""
        prob = 0.5 * (1.0 + np.tanh(0.5 * margin))
        share = np.where(y == 1, weights.get(1, 1.0), weights.get(0, 1.0))
        return share * (prob - y), share * prob * (1.0 - prob), float(np.sum(share * (np.logaddexp(0.0, margin) - y * margin)))

    def of_block(block):
        numbers, places, y = shape.unpack(block)
        x = np.hstack([(numbers - means[:k]) / scales[:k], np.ones((len(y), 1))])
        places = places.T.astype(np.intp)
        own = [*range(k), p]
        first, second, loss = slopes(x @ raw[own] + shape.level_values(places, raw[k:p]), y.astype(float))
        g, h = np.zeros(p + 1), np.zeros((p + 1, p + 1))
        g[own], g[k:p] = first @ x, shape.level_sums(places, first)
        weighted = x * second[:, None]
        h[np.ix_(own, own)] = x.T @ weighted
        h[own, k:p] = [shape.level_sums(places, column) for column in np.ascontiguousarray(weighted.T)]
        h[k:p, own] = h[own, k:p].T
        h[k:p, k:p] = shape.level_pairs(places, second)
        return g, h, loss

    def partials(batches):
        g, h, loss = np.zeros(p + 1), np.zeros((p + 1, p + 1)), 0.0
        blocks = 0.0 * g, 0.0 * h, 0.0
        for batch in batches:
            if "x" not in batch.schema.names:
                for block in batch.to_pandas().itertuples(index=False):
                    blocks = _sum_partials(blocks, of_block(block))
                continue
            rows, labels = matrix(batch.column("x"), p), batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            for i in range(0, len(labels), _AT_ONCE):
                x = np.ones((len(labels[i:i + _AT_ONCE]), p + 1))
                x[:, :p] = (rows[i:i + _AT_ONCE] - means) / scales
                first, second, more = slopes(x @ w, labels[i:i + _AT_ONCE])
                g += first @ x
                loss += more
                x *= np.sqrt(second)[:, None]
                h += x.T @ x
        g, h, loss = g + standard.T @ blocks[0], h + standard.T @ blocks[1] @ standard, loss + blocks[2]
        yield pa.RecordBatch.from_pydict({"g": [g.tolist()], "h": [h.ravel().tolist()], "loss": [loss]})

    return partials


def _sum_partials(a, b):
    return a[0] + b[0], a[1] + b[1], a[2] + b[2]


def fit_logistic(ts: TrainingSet, c: float = 1.0, max_iter: int = 50, tol: float = 1e-10,
                 weights: dict[int, float] | None = None, added: DataFrame | None = None) -> PipelineModel:
    """L2-penalized logistic regression on standardized features, solved by Newton's method.

    Minimizes sum(log-loss) + |w|^2 / (2C) with an unpenalized intercept. Each
    iteration is one pass over the training rows: every partition returns its
    gradient and Hessian (p + 1 and (p + 1)^2 numbers), a tree reduction sums
    them, and the driver solves the (p + 1)-square Newton system. The penalty
    makes the objective strictly convex, so a handful of passes reach the
    exact minimizer, where L-BFGS would need hundreds.

    `weights` multiplies the loss of each class's rows. `added` has further
    training rows (x, label); scaling is still learned from the real ones.
    """
    spec = ts.spec
    shape = Shape.of(spec)
    train = pack_rows(ts.part(False), spec).persist() if ts.packed is None else ts.packed
    scaling = _block_scaling(train, shape)
    means = np.array([m for m, _ in scaling])
    scales = np.array([s for _, s in scaling])
    p = spec.size
    penalty = np.full(p + 1, 1.0 / c)
    penalty[-1] = 0.0
    w = np.zeros(p + 1)
    schema = "g array<double>, h array<double>, loss double"
    iterations = 0
    for iterations in range(1, max_iter + 1):
        step = _newton_partials(w, means, scales, weights or {}, shape)
        parts = train.mapInArrow(step, schema)
        if added is not None:
            parts = parts.unionByName(added.select("x", "label").mapInArrow(step, schema))
        g, h, _loss = parts.rdd.map(
            lambda r: (np.array(r["g"]), np.array(r["h"]), r["loss"])).treeReduce(_sum_partials)
        grad = g + penalty * w
        hess = h.reshape(p + 1, p + 1) + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w = w - step
        if np.max(np.abs(step)) < tol:
            break
    else:
        raise ArithmeticError(f"the logistic fit did not converge in {max_iter} steps")
    if ts.packed is None:
        train.unpersist()
    model = PipelineModel(stages=[short_stage(spec), linear_score_stage(spec, scaling, w[:-1], w[-1])])
    model.linear_terms = (w[:-1].tolist(), float(w[-1]))
    model.iterations = iterations
    return model


def linear_score_stage(spec: DesignSpec, scaling: list[tuple[float, float]], coefficients, intercept: float) -> SQLTransformer:
    """Each attribute's part of the log-odds, the probability of class 1, and prediction = p > 0.5.

    The standardized entries of a text column depend on its level alone, so their
    part is looked up by the level's place.
    """
    terms = [(float(c), m, s) for c, (m, s) in zip(coefficients, scaling)]
    parts = [f"({c!r}D) * (({NUMBERS}[{i}] - ({m!r}D)) / ({s!r}D))" for i, (c, m, s) in enumerate(terms[:len(spec.numerics)])]
    at = len(spec.numerics)
    for i, column in enumerate(spec.categoricals):
        own = terms[at:at + len(spec.levels[column])]
        at += len(own)
        none = -sum(c * m / s for c, m, s in own)
        values = ", ".join(f"{float(none + more)!r}D" for more in [0.0, *(c / s for c, _, s in own)])
        parts.append(f"array({values})[{PLACES}[{i}]]")
    margin = " + ".join([f"({float(intercept)!r}D)", *(f"{PARTS}[{i}]" for i in range(len(parts)))])
    inner = f"SELECT *, array({', '.join(parts)}) AS {PARTS} FROM __THIS__"
    inner = f"SELECT *, 1.0D / (1.0D + EXP(-({margin}))) AS {LINEAR_SCORE} FROM ({inner})"
    return SQLTransformer(statement=(
        f"SELECT *, CASE WHEN {LINEAR_SCORE} > 0.5 THEN 1.0D ELSE 0.0D END AS prediction FROM ({inner})"))


def fit_forest(ts: TrainingSet, num_trees: int = 200, max_depth: int = 30, seed: int = 42,
               max_bins: int = 32) -> PipelineModel:
    """Random forest on unscaled features: Gini, bootstrap, sqrt(p) features per split."""
    fitted = fit_trees(ts.part(False), ts.spec, num_trees, max_depth, seed, max_bins, packed=ts.packed)
    return PipelineModel(stages=[short_stage(ts.spec), fitted])


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """`df` with `score` (probability of class 1) and `prediction` (1 iff score > 0.5).

    Design entries left on `df` by an earlier encoding are replaced by the model's own.
    """
    df = df.drop(*[c for c in df.columns if _DESIGN_COLUMN.fullmatch(c)])
    cols = df.columns
    out = model.transform(df)
    score = F.col(LINEAR_SCORE) if LINEAR_SCORE in out.columns else vector_to_array("probability")[1]
    return out.select(*cols, score.alias("score"), F.col("prediction").cast("int").alias("prediction"))


def save_model(model: PipelineModel, spec: DesignSpec, path: str) -> None:
    """Save the stages, the design (levels, names) and, for a linear model, its terms."""
    model.write().overwrite().save(f"{path}/stages")
    spark = SparkSession.getActiveSession()
    terms = json.dumps(getattr(model, "linear_terms", None))
    (spark.createDataFrame([(spec.to_json(), terms)], "design string, linear string").coalesce(1)
     .write.mode("overwrite").json(f"{path}/design"))


def save_threshold(spark: SparkSession, path: str, threshold: float) -> None:
    """Keep with a saved model the probability from which on it predicts churn."""
    write_line(spark, f"{path}/threshold", repr(float(threshold)))


def load_threshold(spark: SparkSession, path: str) -> float:
    """The threshold saved with a model, or the usual one."""
    saved = f"{path}/threshold"
    return float(read_line(spark, saved)) if path_exists(spark, saved) else THRESHOLD


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DesignSpec]:
    """Load a saved model; a missing model is an error naming the training job."""
    if not path_exists(spark, f"{path}/stages"):
        raise MissingInputError(f"no saved model at {path}; run the train_churn_models job first")
    meta = spark.read.schema("design string, linear string").json(f"{path}/design").first()
    model = PipelineModel.load(f"{path}/stages")
    terms = json.loads(meta["linear"]) if meta["linear"] else None
    if terms:
        model.linear_terms = (terms[0], terms[1])
    return model, DesignSpec.from_json(meta["design"])


def linear_coefficients(model: PipelineModel, spec: DesignSpec) -> DataFrame:
    """Standardized coefficients by feature name, plus '(intercept)'."""
    coefficients, intercept = model.linear_terms
    rows = list(zip(spec.names, [float(v) for v in coefficients]))
    rows.append(("(intercept)", float(intercept)))
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "feature string, coefficient double")


def forest_importances(model: PipelineModel, spec: DesignSpec) -> DataFrame:
    """Normalized mean impurity decrease per feature."""
    rf = model.stages[-1]
    values = rf.featureImportances.toArray()
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(spec.names, values)],
                                 "feature string, importance double")


def top_features(values: DataFrame, column: str, n: int = 15, by_abs: bool = True) -> DataFrame:
    """The n largest features (by absolute value if asked), ranked 1..n, ties by name.

    The input has one row per feature, so the ranking window needs no partitioning.
    """
    key = F.abs(column) if by_abs else F.col(column)
    return (values.orderBy(key.desc(), "feature").limit(n)
            .withColumn("rank", F.row_number().over(Window.orderBy(key.desc(), "feature")).cast("int"))
            .select("rank", "feature", F.col(column).alias("importance")))


def score_rows(fitted, rows: DataFrame, keep: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """`keep` columns plus churn_probability (4 dp, half to even) and predicted_churn.

    predicted_churn is 'Yes' when the unrounded probability is >= threshold.
    """
    scored = positive_probability(fitted, rows)
    return scored.select(
        *keep, F.bround("score", 4).alias("churn_probability"),
        F.when(F.col("score") >= threshold, "Yes").otherwise("No").alias("predicted_churn"))


def feed_feature_rows(feed: DataFrame) -> DataFrame:
    """Feed records as feature-table rows: TotalCharges parsed leniently, features derived."""
    record = feed.withColumn("TotalCharges", lenient_double("TotalCharges"))
    extra = [c for c in feed.columns if c not in FEATURE_TABLE_COLUMNS]
    return derive_features(record).select(*FEATURE_TABLE_COLUMNS, *extra)
