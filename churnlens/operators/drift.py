"""Drift between the feed's latest states and the stored tables, tested per attribute.

The stored set stands for the rows of the three-way join; as in the churn
screen, each table's rows carry the number of joined rows they stand for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.stats import chi_square, long_levels, long_numeric, welch_test
from churnlens.schema import CATEGORICAL_TESTED, KEY, NUMERIC_TESTED, TARGET

LEVELS = [*CATEGORICAL_TESTED, TARGET]


def _weighted(table: DataFrame, *others: DataFrame) -> DataFrame:
    """Rows of `table` with `w`, the number of joined rows that each stands for."""
    weight = F.lit(1).cast("long")
    for i, other in enumerate(others):
        table = table.join(other.groupBy(KEY).agg(F.count(F.lit(1)).alias(f"_n{i}")), KEY)
        weight = weight * F.col(f"_n{i}")
    return table.withColumn("w", weight)


def both_sets(state: DataFrame, subscribers: DataFrame, service_lines: DataFrame,
              billing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Levels (feature, level, target, w) and numbers (feature, x, g, w) of both sets.

    The target is 'feed' or 'stored'; group a is the feed, b the stored tables.
    """
    sources = [("feed", "a", _weighted(state), LEVELS, NUMERIC_TESTED)]
    tables = [subscribers, service_lines, billing]
    for i, table in enumerate(tables):
        own = set(table.columns)
        sources.append(("stored", "b", _weighted(table, *tables[:i], *tables[i + 1:]),
                        [c for c in LEVELS if c in own], [c for c in NUMERIC_TESTED if c in own]))
    levels = [long_levels(rows.withColumn("_set", F.lit(name)), features, "w", "_set")
              for name, _, rows, features, _ in sources if features]
    numbers = [long_numeric(rows.withColumn("g", F.lit(group)), features)
               for _, group, rows, _, features in sources if features]
    return reduce(DataFrame.unionByName, levels), reduce(DataFrame.unionByName, numbers)


def drift_screen(grid: DataFrame, moments: DataFrame) -> DataFrame:
    """Chi-square and Welch tests between the sets, one row per attribute; effects are positive where the feed is higher."""
    shared = ["statistic", "p_value", "significant"]
    chi = chi_square(grid).select("feature", F.lit("chi-square").alias("test"), *shared, F.col("cramers_v").alias("effect_size"),
                                  F.lit("Cramer's V").alias("effect_size_metric"), "effect_magnitude")
    welch = welch_test(moments).select("feature", F.lit("welch_t_test").alias("test"), *shared,
                                       F.col("cohens_d").alias("effect_size"),
                                       F.lit("Cohen's d").alias("effect_size_metric"), "effect_magnitude")
    return chi.unionByName(welch)
