"""Resampling a corpus towards a target: texts whose words are more common in the target are drawn more often.

Words and pairs of words are hashed into buckets. A bucket's gain is the log of
how much more of the target than of the corpus falls into it; a text's weight is
the mean gain of its features, looked up in arrays. With noise of the Gumbel
distribution added, the highest scores are a random sample without replacement
in proportion to the texts' likelihood ratios.

The cutoff is found without ordering all scores: a quantile sketch gives two
scores that should enclose it, exact counts of the rows outside tell whether
they do, and only the rows between them are ordered.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.words import text_slices
from churnlens.llm.workers import thrifty
from churnlens.session import ensure_checkpoint_dir

LONG_WORD = 64  # bytes; longer words are hashed one by one
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Resampling:
    """Parameters: `percent` of the texts of at least `least_words` words are drawn; `seed` changes the noise."""

    buckets: int = 10_000
    percent: int = 25
    least_words: int = 20
    seed: int = 7


def _crc_table() -> np.ndarray:
    """The checksum's remainder for each byte, by its polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_TABLE = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each data[start:end], going on from the checksum of what stands before it (0 for nothing)."""
    sizes = ends - starts
    state = before ^ np.uint32(0xFFFFFFFF)
    order = np.argsort(-np.minimum(sizes, LONG_WORD + 1), kind="stable")
    live = np.searchsorted(-sizes[order], -np.arange(1, LONG_WORD + 1), side="right")  # words of so many bytes or more
    for k, count in enumerate(live):
        rows = order[:count]
        if not len(rows):
            break
        state[rows] = _TABLE[(state[rows] ^ data[starts[rows] + k]) & np.uint32(0xFF)] ^ (state[rows] >> np.uint32(8))
    result = state ^ np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(sizes > LONG_WORD):
        result[i] = zlib.crc32(data[starts[i]:ends[i]], int(before[i]))
    return result


def text_features(texts, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words and pairs of neighbouring words, the text of each, and the texts' numbers of words.

    A word is a longest run of ASCII letters and digits and non-ASCII characters,
    A-Z lower-cased. Null and empty texts have none.
    """
    encoded = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    data = _LOWER[np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)]
    inside = np.concatenate([[False], _IN_WORD[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), starts, side="right")
    single = checksums(data, starts, ends, np.zeros(len(starts), np.uint32))
    second = np.flatnonzero(text[1:] == text[:-1]) + 1
    state = single[second - 1] ^ np.uint32(0xFFFFFFFF)
    spaced = _TABLE[(state ^ np.uint32(32)) & np.uint32(0xFF)] ^ (state >> np.uint32(8)) ^ np.uint32(0xFFFFFFFF)
    pairs = checksums(data, starts[second], ends[second], spaced)
    return (np.concatenate([single, pairs]) % np.uint32(buckets), np.concatenate([text, text[second]]),
            np.bincount(text, minlength=len(encoded)))


def count_features(texts: DataFrame, buckets: int, text_col: str = "text") -> DataFrame:
    """Rows (bucket, count) over all texts; buckets without a feature are left out."""

    def count(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                total += np.bincount(text_features(part, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "count"])

    return (texts.select(text_col).mapInArrow(thrifty(count), "bucket int, count bigint")
            .groupBy("bucket").agg(F.sum("count").alias("count")))


def learn_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down: the log of its share of the target over that of the corpus.

    One is added to every bucket's counts. One row per bucket reaches the driver.
    """
    rows = (count_features(docs, buckets, text_col).withColumnRenamed("count", "source")
            .join(count_features(target, buckets, text_col).withColumnRenamed("count", "target"), "bucket", "full")
            .fillna(0))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    rows = every.join(rows, "bucket", "left").fillna(0)
    whole = Window.partitionBy()  # one row per bucket
    ratio = (((F.col("target") + 1).cast("double") * (F.sum("source").over(whole) + buckets))
             / ((F.col("source") + 1).cast("double") * (F.sum("target").over(whole) + buckets)))
    found = rows.select("bucket", F.floor(F.log(ratio) * 1000).alias("gain")).toPandas().sort_values("bucket")
    return found["gain"].to_numpy(np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_words, n_features, weight), one per row of `docs`; texts without a word weigh 0."""

    def weigh(batches):
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                buckets, text, words = text_features(texts, len(gains))
                features = np.bincount(text, minlength=len(texts))
                sums = np.zeros(len(texts), dtype=np.int64)
                np.add.at(sums, text, gains[buckets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), pa.array(words, pa.int64()),
                     pa.array(features, pa.int64()), pa.array(sums // np.maximum(features, 1), pa.int64())],
                    names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(thrifty(weigh), f"id {kind}, n_words bigint, n_features bigint, weight bigint")
            .withColumnRenamed("id", id_col))


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Noise in thousandths, rounded down, that depends on the id and the seed alone; null ids count as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.log(-F.log(uniform)) * -1000)


def number_rows(rows: DataFrame, order: list[Column], number_col: str) -> DataFrame:
    """`rows` numbered from 1 in the given order, each range of it by a task of its own.

    `order` has to tell all rows apart.
    """
    parts = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = (parts.groupBy("_part").count()
              .select("_part", F.coalesce(F.sum("count").over(upto), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (parts.withColumn("_place", place).join(F.broadcast(before), "_part")
            .withColumn(number_col, F.col("_place") + F.col("_before")).drop("_part", "_place", "_before"))


def bracket_cutoff(scores: DataFrame, wanted: int, total: int, score_col: str, error: float = 0.001) -> tuple[int, int, int]:
    """Two scores that enclose the `wanted`-th highest of `total`, and the exact number of rows above both.

    The sketch's error sets the bracket's width; it is widened until the counts prove it right.
    """
    while True:
        share = 1 - wanted / total
        low, high = scores.agg(F.percentile_approx(
            score_col, [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], int(1 / error))).first()[0]
        if error >= 0.25:
            low, high = scores.agg(F.min(score_col), F.max(score_col)).first()
        above, reached = scores.agg(F.count_if(F.col(score_col) > high), F.count_if(F.col(score_col) >= low)).first()
        if above < wanted <= reached:
            return low, high, above
        error *= 4


def draw_highest(scored: DataFrame, wanted: int, total: int, score_col: str, tie_cols: list[str]) -> DataFrame:
    """The `wanted` rows of highest score, ties to the lowest of `tie_cols`; only rows at the cutoff are ordered."""
    if not wanted:
        return scored.limit(0)
    low, high, above = bracket_cutoff(scored, wanted, total, score_col)
    order = [F.desc(score_col), *(F.asc_nulls_last(c) for c in tie_cols)]
    between = scored.filter(F.col(score_col).between(low, high))
    chosen = number_rows(between, order, "_number").filter(F.col("_number") <= wanted - above).drop("_number")
    return scored.filter(F.col(score_col) > high).unionByName(chosen)


def resample(docs: DataFrame, target: DataFrame, rule: Resampling = Resampling(), id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Rows (id, n_features, weight, score, rank), one per row of `docs`, for drawing texts like those of `target`.

    `weight` and `score` (weight plus noise) are in thousandths. `rank` counts
    the drawn texts from the highest score, ties to the smaller id, null ids and
    then repeated ones in the order of the input; it is null for texts not drawn.
    Texts without a word weigh 0. Rows of equal id get the same noise. With an
    empty target the weights only tell rare features from common ones.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = learn_gains(docs, target, rule.buckets, text_col)
    scored = (weigh_texts(docs, gains, id_col, text_col)
              .withColumn("score", F.col("weight") + gumbel_noise(id_col, rule.seed))
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    eligible = scored.filter(F.col("n_words") >= rule.least_words).select(id_col, "_row", "score")
    total = eligible.count()
    drawn = draw_highest(eligible, rule.percent * total // 100, total, "score", [id_col, "_row"])
    ranks = number_rows(drawn, [F.desc("score"), F.asc_nulls_last(id_col), F.asc("_row")], "rank").select("_row", "rank")
    return (scored.join(ranks, "_row", "left")
            .select(id_col, "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")))
