"""Remedies for a rare class: class weights, synthetic rows between near neighbours, and a tuned threshold."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.evaluation import descending_running_counts, score_counts

NEIGHBOURS = 5
BLOCK = 512
_SIDES = 6  # random directions by whose signs rows are sorted into cells


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    """A weight per class that makes all classes count alike, 1 on average."""
    total = sum(counts.values())
    return {label: total / (len(counts) * n) for label, n in counts.items() if n}


def nearest(points: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k nearest other points of each point, fewer if there are fewer; a lone point is its own."""
    n = len(points)
    if n == 1:
        return np.zeros((1, 1), dtype=int)
    squares = (points ** 2).sum(axis=1)
    distances = squares[:, None] + squares[None, :] - 2 * points @ points.T
    np.fill_diagonal(distances, np.inf)
    k = min(k, n - 1)
    return np.argpartition(distances, k - 1, axis=1)[:, :k]


def synthetic_rows(rows: DataFrame, wanted: int, scaling: list[tuple[float, float]], seed: int = 42,
                   neighbours: int = NEIGHBOURS, block: int = BLOCK) -> DataFrame:
    """`wanted` rows (x) that each lie at a random place between a row of `rows` and one near it.

    `rows` has the vectors `x` and a stable unique `_row`. Distances are taken on
    standardized entries. Rows are ordered by the side of random planes they lie
    on, then along one more direction, and each looks for its nearest among the
    `block` rows around its place in that order. So the search is exact up to one
    block, and takes time in proportion to the rows beyond. Every row makes as
    many new ones as the others, or one more. No rows give no new ones.
    """
    rng = np.random.default_rng(seed)
    means, scales = np.array([m for m, _ in scaling]), np.array([s for _, s in scaling])
    directions = rng.normal(size=(_SIDES + 1, len(scaling))) / scales

    def along(direction: np.ndarray):
        weights = F.array(*[F.lit(float(v)) for v in direction])
        products = F.zip_with("x", weights, lambda a, b: a * b)
        return F.aggregate(products, F.lit(-float(direction @ means)), lambda total, v: total + v)

    cell = sum((along(d) > 0).cast("int") * (1 << i) for i, d in enumerate(directions[:-1]))
    order = ["_cell", "_along", "_row"]
    placed = (rows.select("x", "_row", cell.alias("_cell"), along(directions[-1]).alias("_along"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("x", F.spark_partition_id().alias("part")).checkpoint())
    # One number per partition tells every row its place among all.
    counts = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    total, before, starts = sum(counts.values()), 0, {}
    for part in sorted(counts):
        starts[part] = before
        before += counts[part]

    def make(batches):
        at = None
        for pdf in _blocks(batches, block):
            part = int(pdf["part"].iloc[0])
            at = starts[part] if at is None else at
            x = np.stack(pdf["x"].to_numpy())
            place = at + np.arange(len(x))
            copies = (place + 1) * wanted // total - place * wanted // total
            draw = np.random.default_rng([seed, int(at)])
            near = nearest((x - means) / scales, neighbours)
            row = np.repeat(np.arange(len(x)), copies)
            other = near[row, draw.integers(0, near.shape[1], len(row))]
            new = x[row] + draw.random((len(row), 1)) * (x[other] - x[row])
            at += len(x)
            yield pd.DataFrame({"x": list(new)})

    return placed.mapInPandas(make, "x array<double>")


def _blocks(batches, size: int):
    """The same rows in frames of `size` rows; the last one of a partition has up to twice as many."""
    held = None
    for pdf in batches:
        held = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
        while len(held) >= 2 * size:
            yield held.iloc[:size]
            held = held.iloc[size:]
    if held is not None and len(held):
        yield held


def best_threshold(scored: DataFrame) -> float | None:
    """The score from which on predicting class 1 gives the highest F1; ties to the highest one.

    `scored` has (model, label, score) rows of one model. None without a row of class 1.
    """
    counts = descending_running_counts(score_counts(scored))
    positives = scored.agg(F.sum("label")).first()[0]
    if not positives:
        return None
    hits = F.col("pos_above") + F.col("pos")
    chosen = hits + F.col("neg_above") + F.col("neg")
    return (counts.select("score", (2 * hits / (chosen + positives)).alias("f1"))
            .orderBy(F.desc("f1"), F.desc("score")).first()["score"])
