"""Cox's proportional hazards model: which attributes make subscribers leave sooner.

Tenure is the time until churn, and subscribers who stayed are known up to their
tenure only. The fit needs sums over all rows of at least some tenure. Each pass
sums per tenure month inside the partitions, so only one small row per month
leaves them, and running sums over the months do the rest.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import flag, is_exactly
from churnlens.schema import CATEGORY_LEVELS, POSITIVE, TARGET

# Workers then need NumPy and pandas only, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Levels that repeat what PhoneService and InternetService say.
IMPLIED_LEVELS = {"No internet service", "No phone service"}


def covariates() -> dict:
    """Name and column of each model entry: two numbers, and a 0/1 entry per level but each column's first."""
    entries = {c: F.col(c).cast("double") for c in ("SeniorCitizen", "MonthlyCharges")}
    for column, levels in CATEGORY_LEVELS.items():
        if column != TARGET:
            entries |= {f"{column}_{level}": flag(column, level).cast("double")
                        for level in levels[1:] if level not in IMPLIED_LEVELS}
    return entries


def survival_rows(records: DataFrame) -> DataFrame:
    """(tenure, churned, x) of the joined records whose tenure, label and numbers are known."""
    known = ((F.col("tenure") >= 0) & F.col(TARGET).isin(POSITIVE, "No") & F.col("SeniorCitizen").isNotNull()
             & F.col("MonthlyCharges").isNotNull() & ~F.isnan("MonthlyCharges"))
    return records.filter(known).select(
        "tenure", is_exactly(TARGET, POSITIVE).cast("double").alias("churned"), F.array(*covariates().values()).alias("x"))


def _month_sums(w: np.ndarray, means: np.ndarray, scales: np.ndarray, used: np.ndarray):
    """Per partition and tenure month: sums of risk, risk * x and risk * x x', churners, and their sum of x."""

    def sums(batches):
        months = {}
        for pdf in batches:
            x = (np.stack(pdf["x"].to_numpy())[:, used] - means) / scales
            tenure, churned = pdf["tenure"].to_numpy(), pdf["churned"].to_numpy()
            risk = np.exp(x @ w)
            for month in np.unique(tenure):
                at = tenure == month
                own, share = x[at], risk[at]
                found = np.concatenate([[share.sum()], share @ own, ((own * share[:, None]).T @ own).ravel(),
                                        [churned[at].sum()], churned[at] @ own])
                months[int(month)] = months.get(int(month), 0.0) + found
        if months:
            yield pd.DataFrame({"tenure": list(months), "sums": [v.tolist() for v in months.values()]})

    return sums


def _derivatives(months: dict[int, np.ndarray], w: np.ndarray):
    """Log-likelihood with its gradient and negated second derivatives, from the sums per month."""
    p = len(w)
    total, gradient, curvature = 0.0, np.zeros(p), np.zeros((p, p))
    at_risk = 0.0
    for month in sorted(months, reverse=True):
        risk, (churned, *x) = np.split(months[month], [1 + p + p * p])
        at_risk = at_risk + risk
        if churned:
            mean = at_risk[1:1 + p] / at_risk[0]
            total += w @ x - churned * np.log(at_risk[0])
            gradient += x - churned * mean
            curvature += churned * (at_risk[1 + p:].reshape(p, p) / at_risk[0] - np.outer(mean, mean))
    return total, gradient, curvature


def fit_hazards(rows: DataFrame, size: int, max_passes: int = 40, tol: float = 1e-9):
    """(coefficients, standard errors) of Cox's model with Breslow's ties, by Newton's method.

    Both are NaN for an entry equal in all rows, which takes no part, and for all
    entries if the likelihood has no unique finite maximum. A step that lowers
    the likelihood is halved. The driver holds one row of sums per tenure month.
    """
    coefficients, errors = np.full(size, np.nan), np.full(size, np.nan)
    entry = [F.col("x")[i] for i in range(size)]
    spread = rows.agg(*[f(e) for f in (F.avg, F.stddev_pop, F.min, F.max) for e in entry]).first()
    means, scales, least, most = np.array(spread, dtype=float).reshape(4, size)
    used = np.flatnonzero(most > least)
    if not len(used):
        return coefficients, errors
    means, scales = means[used], scales[used]
    rows = rows.cache()
    w = step = np.zeros(len(used))
    best = -np.inf
    for _ in range(max_passes):
        parts = rows.mapInPandas(_month_sums(w + step, means, scales, used), "tenure int, sums array<double>")
        months = parts.rdd.map(lambda r: (r["tenure"], np.array(r["sums"]))).reduceByKey(np.add).collectAsMap()
        total, gradient, curvature = _derivatives(months, w + step)
        if not total >= best - 1e-9 * abs(best):
            step = step / 2
            continue
        w, best = w + step, total
        if not np.isfinite(curvature).all() or np.linalg.cond(curvature) > 1e12:
            break
        step = np.linalg.solve(curvature, gradient)
        if np.max(np.abs(step)) < tol:
            coefficients[used] = w / scales
            errors[used] = np.sqrt(np.diag(np.linalg.inv(curvature))) / scales
            break
    rows.unpersist()
    return coefficients, errors


def hazard_ratios(records: DataFrame) -> DataFrame:
    """Per entry: coefficient, standard error and hazard ratio; NULL where the data can't tell."""
    names = list(covariates())
    coefficients, errors = fit_hazards(survival_rows(records), len(names))
    found = [(n, *(None if np.isnan(c) else float(v) for v in (c, e, np.exp(c))))
             for n, c, e in zip(names, coefficients, errors)]
    return records.sparkSession.createDataFrame(
        found, "covariate string, coefficient double, standard_error double, hazard_ratio double")
