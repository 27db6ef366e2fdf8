"""Upsert of the feed's latest state into the stored subscribers table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlens.schema import CUSTOMER_COLUMNS, KEY


def merge_latest_into(target: DataFrame, latest: DataFrame, key: str = KEY,
                      columns: list[str] = CUSTOMER_COLUMNS) -> DataFrame:
    """Replace matched keys by the source row, insert new keys, keep the rest unchanged.

    Target rows whose key is in the source are dropped (all repeats), and one
    row per source key is added, so applying the same source twice changes
    nothing the second time.
    """
    source = latest.select(*columns)
    kept = target.select(*columns).join(source.select(key), key, "left_anti")
    return kept.unionByName(source)
