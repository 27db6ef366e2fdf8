"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir


def shard_layout(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each row goes: id, size, text_crc32, shard and slot.

    Rows are ordered by id. Each range partition of that order sums its bytes
    and rows once; prefix sums of these totals give every row its global byte
    offset, and the order is cut at equal byte targets. A row belongs to the
    shard that holds its middle byte, so a shard's size differs from the mean by
    at most one row's. `slot` counts a shard's rows from 0 without gaps.

    `size` is the UTF-8 length of the text plus one; null texts count as empty.
    Rows of equal or null id are ordered among themselves by their place in the
    input. Only ids, sizes and checksums are shuffled. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    data = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    sized = docs.select(F.col(id_col).alias("id"), (F.octet_length(data) + F.lit(1)).cast("long").alias("size"),
                        F.crc32(data).alias("text_crc32"), F.monotonically_increasing_id().alias("row"))
    parts = (sized.repartitionByRange("id", "row").withColumn("part", F.spark_partition_id())
             .checkpoint())

    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(upto), F.lit(0)).alias("bytes_before"),
                            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))

    before = Window.partitionBy("part").orderBy("id", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("bytes_before") + F.coalesce(F.sum("size").over(before), F.lit(0))
    middle = start.cast("double") + F.col("size") / 2
    cut = (parts.join(offsets, "part")
           .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("all_bytes"))).cast("int")))
    # Within a partition a shard's rows are consecutive; earlier partitions' counts give their first slot.
    here = Window.partitionBy("part", "shard").orderBy("id", "row")
    numbered = cut.withColumn("place", F.row_number().over(here) - 1).checkpoint()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (numbered.groupBy("part", "shard").agg(F.count("*").alias("rows"))
              .select("part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")))
    return (numbered.join(firsts, ["part", "shard"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place")).cast("long").alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the rows as one Parquet folder per shard (`shard=N`), each file in slot order.

    Ids have to be unique and not null, since rows find their place by id.
    """
    layout = shard_layout(docs, shards, id_col, text_col).select(id_col, "shard", "slot")
    rows = docs.drop("shard", "slot").join(layout, id_col)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
