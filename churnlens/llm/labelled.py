"""Bounded samples of labelled rows and a small logistic fit for the classifiers."""

from __future__ import annotations

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_counts(rows: DataFrame, label_col: str) -> dict:
    """Rows per non-null label, the most frequent first. One row per label reaches the driver."""
    counts = (rows.filter(F.col(label_col).isNotNull()).groupBy(label_col).count()
              .orderBy(F.desc("count"), label_col).collect())
    return {row[0]: row[1] for row in counts}


def sample_by_label(rows: DataFrame, id_col: str, label_col: str, per_label: int, counts: dict) -> DataFrame:
    """About `per_label` rows (id, label) of each label at most, chosen by a hash of the id.

    The hash first thins each label to some three times that number, so ranking
    never sees a whole label, however frequent.
    """
    ids = rows.select(F.col(id_col), F.col(label_col)).dropna()
    if not counts:
        return ids.limit(0)
    shares = rows.sparkSession.createDataFrame([(label, min(1.0, 3.0 * per_label / n)) for label, n in counts.items()],
                                               f"`{label_col}` {ids.schema[label_col].dataType.simpleString()}, _share double")
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(1 << 30))
    order = Window.partitionBy(label_col).orderBy("_place", id_col)
    return (ids.join(F.broadcast(shares), label_col)
            .withColumn("_place", place).filter(F.col("_place") < F.col("_share") * (1 << 30))
            .withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_label)
            .select(id_col, label_col))


def random_slice(text_col: str, chars: int) -> Column:
    """`chars` characters from a place in the text that its hash chooses."""
    text = F.col(text_col)
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - chars, F.lit(1))).cast("int")
    return F.substring(text, start + 1, F.lit(chars))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of an L2-penalized logistic regression on a few columns, by damped Newton steps."""

    def loss(w):
        margin = x @ w
        return np.sum(np.logaddexp(0, margin) - y * margin) + penalty / 2 * w @ w

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), gradient)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return w


def sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, dtype=float)))
