"""Exact, seeded, stratified train/test split that needs no global sort.

Within each class rows are ordered by md5('<seed>:' || key), then key; the
first quota rows are test rows. The quota of each class comes from
ceil(test_share * n) shared out by largest remainder. To find the cut without
sorting a class in one task, distinct (class, hash, key) groups are counted per
hash-prefix bucket; only the bucket holding the cut is ordered. Rows that share
a key are interchangeable, so inside the group that straddles the cut rows are
taken in order of a stable row id, found with a per-partition histogram.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX_CHARS = 3  # 4096 hash-prefix buckets


def class_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: floor of the proportional share, remainders to the largest
    fractional parts (ties to the higher label)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    n_test = math.ceil(Fraction(str(test_share)) * n)
    exact = {c: Fraction(n_test * k, n) for c, k in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), -c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def order_hash(key: str, seed: int):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def stratified_split(rows: DataFrame, key: str = "customerID", label: str = "label",
                     test_share: float = 0.2, seed: int = 42, row_id: str = "_row") -> DataFrame:
    """Add is_test to `rows`, which must carry a stable unique `row_id` column.

    A stable id is one that survives recomputation: assign it before a
    checkpoint or a write.
    """
    h = rows.withColumn("_h", order_hash(key, seed))
    counts = {r[label]: r["n"] for r in h.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_share)
    groups = h.groupBy(label, "_h", key).agg(F.count(F.lit(1)).alias("g"))
    groups = groups.withColumn("_b", F.substring("_h", 1, PREFIX_CHARS))
    per_bucket = {(r[label], r["_b"]): r["n"] for r in
                  groups.groupBy(label, "_b").agg(F.sum("g").alias("n")).collect()}
    cuts = []
    for cls, quota in quotas.items():
        if quota <= 0:
            cuts.append((cls, None, None, None, 0))
            continue
        if quota >= counts[cls]:
            cuts.append((cls, "~", None, None, 0))
            continue
        seen = 0
        for b in sorted(b for (c, b) in per_bucket if c == cls):
            n = per_bucket[(cls, b)]
            if seen + n >= quota:
                break
            seen += n
        # Order only the bucket holding the cut: about 1/4096 of the keys.
        w = Window.orderBy("_h", key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        inside = (groups.filter((F.col(label) == cls) & (F.col("_b") == b))
                  .withColumn("_end", F.sum("g").over(w) + seen)
                  .filter(F.col("_end") >= quota).orderBy("_end").first())
        taken = quota - (inside["_end"] - inside["g"])
        cuts.append((cls, b, inside["_h"], inside[key], taken))
    is_test = F.lit(False)
    for cls, b, bh, bkey, taken in cuts:
        mine = F.col(label) == cls
        if b is None:
            continue
        if b == "~":
            is_test = is_test | mine
            continue
        before = (F.col("_h") < bh) | ((F.col("_h") == bh) & (F.col(key) < bkey))
        at_cut = (F.col("_h") == bh) & (F.col(key) == bkey)
        threshold = _kth_row_id(h.filter(mine & at_cut), row_id, taken)
        is_test = is_test | (mine & (before | (at_cut & (F.col(row_id) <= F.lit(threshold)))))
    return h.withColumn("is_test", is_test).drop("_h")


def _kth_row_id(group: DataFrame, row_id: str, k: int) -> int:
    """The k-th smallest row id of one group, without sorting it in one task.

    Row ids are counted per high-bit block first; only the block holding the
    k-th id is ordered.
    """
    blocks = {r["blk"]: r["n"] for r in group.groupBy(F.shiftright(row_id, 33).alias("blk"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    seen = 0
    for blk in sorted(blocks):
        if seen + blocks[blk] >= k:
            rows = (group.filter(F.shiftright(row_id, 33) == blk).select(row_id)
                    .orderBy(row_id).limit(k - seen).agg(F.max(row_id).alias("t")).first())
            return rows["t"]
        seen += blocks[blk]
    raise ValueError("group smaller than requested")
