"""Why a subscriber's churn score is what it is: each attribute's part of the log-odds."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.encoding import DesignSpec
from churnlens.operators.models import LINEAR_SCORE, PARTS


def attribute_contributions(model: PipelineModel, spec: DesignSpec) -> dict[str, Column]:
    """Per attribute, its part of a row's log-odds; all levels of a text column count together.

    The columns hold for rows that the linear model has transformed. Together
    with the intercept they sum to the log-odds.
    """
    return {attribute: F.col(PARTS)[i] for i, attribute in enumerate([*spec.numerics, *spec.categoricals])}


def score_reasons(model: PipelineModel, spec: DesignSpec, rows: DataFrame, keep: list[str], n: int = 3) -> DataFrame:
    """`keep` columns, churn_probability (4 dp), and the n attributes that raise the score most.

    n rows per row of `rows`, ranked from the greatest signed contribution, ties by attribute name.
    """
    contributions = attribute_contributions(model, spec)
    # Structs sort by their first field, so the negated contribution puts the greatest first.
    ranked = F.slice(F.array_sort(F.array(*[
        F.struct((-value).alias("lowers"), F.lit(attribute).alias("attribute"))
        for attribute, value in contributions.items()])), 1, n)
    return (model.transform(rows)
            .select(*keep, F.bround(LINEAR_SCORE, 4).alias("churn_probability"), F.posexplode(ranked).alias("at", "reason"))
            .select(*keep, "churn_probability", (F.col("at") + 1).cast("int").alias("reason_rank"), "reason.attribute",
                    (-F.col("reason.lowers")).alias("contribution")))
