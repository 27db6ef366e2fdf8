"""Joins of the three subscriber tables.

Reports that only need counts and sums over the join never build joined rows.
Each table is first reduced to one row per key (and grouping value) with its
row count and sums; those key profiles are joined and the products of counts
give the joined-row measures. A key repeated in several tables then costs one
row per table instead of the product of its repeats, and a hot key cannot
skew the join. Row-level joins are kept for outputs that are rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schema import (BILLING_COLUMNS, CUSTOMER_COLUMNS, DENORMALIZED_COLUMNS, KEY,
                              SERVICE_COLUMNS)


def denormalize(subscribers: DataFrame, service_lines: DataFrame, billing: DataFrame,
                key: str = KEY) -> DataFrame:
    """Inner three-way equi-join on the key: customer, then service, then billing columns.

    Repeated keys multiply rows; a key missing from any table drops out.
    """
    joined = (subscribers.select(*CUSTOMER_COLUMNS)
              .join(service_lines.select(*SERVICE_COLUMNS), key)
              .join(billing.select(*BILLING_COLUMNS), key))
    return joined.select(*DENORMALIZED_COLUMNS)


def key_profile(df: DataFrame, by: list[str], key: str = KEY, **measures) -> DataFrame:
    """One row per (key, *by) with `n` rows and the named aggregate measures."""
    aggs = [F.count(F.lit(1)).alias("n")] + [expr.alias(name) for name, expr in measures.items()]
    return df.groupBy(key, *by).agg(*aggs)


def join_profiles(profiles: list[DataFrame], key: str = KEY) -> DataFrame:
    """Inner-join key profiles; each profile's `n` is renamed n0, n1, ... in order."""
    renamed = [p.withColumnRenamed("n", f"n{i}") for i, p in enumerate(profiles)]
    return reduce(lambda a, b: a.join(b, key), renamed)


def multiplicity(count_columns: list[str]):
    """Joined rows represented by one row of joined profiles: the product of counts."""
    return reduce(lambda a, b: a * b, [F.col(c) for c in count_columns])
