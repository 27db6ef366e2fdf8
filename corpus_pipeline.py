"""Prepare a text corpus for training: five stages over a table of documents.

Each stage reads all that its predecessor kept, is written as Parquet and read
again by the next, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.decontamination import build_postings, find_passages, pack_windows
from churnlens.llm.jaccard_join import similar_documents
from churnlens.llm.secret_scan import redact
from churnlens.llm.segmentation import encode_n_best, load_pieces
from churnlens.llm.toxicity import learn_toxicity, score_toxicity
from churnlens.session import ensure_checkpoint_dir, new_run_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose toxicity is 0.5 or more; the classifier learns from the `labels` table."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).filter(F.col("toxicity") < 0.5).select(*docs.columns)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with a number `_row` of each row's own, fixed by a checkpoint, since ids may be null or repeat."""
    ensure_checkpoint_dir(spark)
    return docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row of the smallest id of each group of near duplicates; null ids come last."""
    rows = number_rows(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    surplus = similar_documents(rows.withColumn("_place", place), "_place").filter("_place != class_id")
    return rows.join(surplus.select("_place._row"), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    rows = number_rows(spark, docs)
    windows = pack_windows(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = find_passages(build_postings(rows, "_row"), windows, "_row").filter(F.size("spans") > 0).select("_row")
    return rows.join(found, "_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys in the texts, and bring `n_chars` up to date."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The three best SentencePiece segmentations of every text."""
    return encode_n_best(docs, load_pieces(), n=3)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of the folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
