"""The corpus operators applied to whole tables of a folder, one query per operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.decontamination import build_postings, count_covered, find_passages, pack_windows
from churnlens.llm.exact_search import top_inner_products
from churnlens.llm.fill_middle import fill_in_middle, restored_text
from churnlens.llm.importance import resample
from churnlens.llm.jaccard_join import similar_documents
from churnlens.llm.language_id import identify_language, learn_languages
from churnlens.llm.quality import learn_quality, score_quality
from churnlens.llm.secret_scan import findings_by_path, scan_new_blobs
from churnlens.llm.segmentation import encode_n_best, load_pieces
from churnlens.llm.sentence_dedup import drop_repeated_sentences
from churnlens.llm.sharding import shard_layout
from churnlens.llm.toxicity import learn_toxicity, score_toxicity
from churnlens.llm.word_bpe import decode_words, encode_words, load_vocabulary
from churnlens.session import ensure_checkpoint_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of several folds that a checksum of its id deals out."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def near_duplicate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near duplicates and its number of similar documents."""
    return similar_documents(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its place in one of eight contiguous shards of nearly equal bytes."""
    layout = shard_layout(table(spark, tables_dir, "documents"), shards=8)
    return layout.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of secrets of each kind, and where they are."""
    docs = table(spark, tables_dir, "documents")
    found = findings_by_path(docs, scan_new_blobs(docs), "doc_id")
    spans = F.concat_ws(",", F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words lie in passages of the benchmark, and of which items."""
    ensure_checkpoint_dir(spark)
    postings = build_postings(table(spark, tables_dir, "documents")).checkpoint()
    found = find_passages(postings, pack_windows(table(spark, tables_dir, "benchmark")))
    items = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return (found.withColumn("n_hit", count_covered("spans"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                    "near_items"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without the passages that an earlier document, or an earlier place, already holds."""
    return drop_repeated_sentences(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector id."""
    vectors = table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learned from three quarters of the documents; the rest is held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    languages = learn_languages(docs.filter(~held_out))
    found = identify_language(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out.alias("held_out"), F.col("best_lang").alias("lang_pred"),
                        F.col("lang_score").alias("score"), (F.col("lang_pred") == F.col("best_lang")).alias("accepted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every text, learned from four fifths of the labels; the rest is held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 5, 0)
    scored = score_quality(docs.select("doc_id", "text"), learn_quality(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every text, learned from four fifths of the labels; the rest is held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 5, 0)
    scored = score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every text into the pieces of the model in TOKENIZER_DIR, the best one decoded again."""
    return encode_n_best(table(spark, tables_dir, "documents"), load_pieces(), n=3)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much its words resemble the benchmark's, and its rank if it is drawn into the sample of a quarter."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def fill_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how it is cut for fill-in-middle training, with checksums of the example and of the text restored from it."""
    examples = fill_in_middle(table(spark, tables_dir, "documents"))
    return examples.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
                           F.sha2(F.encode(restored_text(), "UTF-8"), 256).alias("restored_sha256"))


def document_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, with checksums of them and of the text that they decode to."""
    vocabulary = load_vocabulary()
    tokens = decode_words(encode_words(table(spark, tables_dir, "documents"), vocabulary), vocabulary, text_col="decoded")
    return tokens.select("doc_id", F.expr("CAST(octet_length(ids) / 4 AS BIGINT)").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
