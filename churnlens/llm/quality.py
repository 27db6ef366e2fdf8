"""Text quality from how much better a text compresses with good than with bad samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.compression import DICTIONARY_BYTES, SLICE_CHARS, compressed_sizes, compressor, dictionary
from churnlens.llm.labelled import fit_logistic, label_counts, random_slice, sample_by_label, sigmoid
from churnlens.llm.workers import thrifty

CALIBRATION_ROWS = 4000  # labelled texts per class that fix the calibration


@dataclass(frozen=True)
class QualityModel:
    """Dictionary content of both classes, the calibration's weights and the share of good texts."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]
    prior: float


def _terms(difference, ratio) -> np.ndarray:
    """Inputs of the calibration: the size difference and the compression ratio, with bends and products."""
    d, r = np.clip(difference, -0.3, 0.3) * 10, np.clip(np.log(np.maximum(ratio, 1e-3)), -3, 0)
    return np.stack([np.ones_like(d), d, r, d * d, r * r, d * r, np.maximum(r + 1, 0), np.maximum(-0.9 - r, 0)], axis=-1)


def _measure(docs: DataFrame, bad: bytes, good: bytes, text_col: str) -> DataFrame:
    """`docs` plus `_difference`, the normalised difference of compressed sizes, and `_ratio`; null for empty texts."""

    def measure(batches):
        compressors = [compressor(bad), compressor(good)]
        for pdf in batches:
            difference, ratio = np.full(len(pdf), np.nan), np.full(len(pdf), np.nan)
            for i, text in enumerate(pdf[text_col]):
                if text:
                    data = text.encode("utf-8", "replace")
                    as_bad, as_good = compressed_sizes(data, compressors)
                    difference[i] = (as_bad - as_good) / max(as_bad, as_good)
                    ratio[i] = min(as_bad, as_good) / len(data)
            yield pdf.assign(_difference=difference, _ratio=ratio)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(thrifty(measure), f"{fields}, _difference double, _ratio double")


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> QualityModel:
    """Learn from the texts that `labels` marks 1 (good) or 0 (bad); other labels are ignored.

    Each class gives at most DICTIONARY_BYTES of slices to its dictionary and
    CALIBRATION_ROWS other texts to the calibration. The score is calibrated to
    the classes' shares among the labels. With labels of one class or none,
    every score is that class's share, or 0.5.
    """
    labels = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("_label")).filter("_label IN (0, 1)")
    counts = label_counts(labels, "_label")
    prior = counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5
    if len(counts) < 2:
        return QualityModel(b"", b"", (), prior)
    slices = 2 * DICTIONARY_BYTES // SLICE_CHARS
    chosen = sample_by_label(labels, id_col, "_label", slices + CALIBRATION_ROWS, counts)
    texts = (docs.select(id_col, text_col).filter(F.length(text_col) > 0).join(F.broadcast(chosen), id_col)
             .withColumn("_fold", F.pmod(F.xxhash64(text_col), F.lit(100))))
    share = max(1, min(50, round(100 * slices / (slices + min(CALIBRATION_ROWS, min(counts.values()))))))
    parts = (texts.filter(F.col("_fold") < share).select("_label", random_slice(text_col, SLICE_CHARS).alias("part"))
             .distinct().orderBy(F.xxhash64("part"), "_label").collect())
    bad, good = (dictionary(p["part"].encode() for p in parts if p["_label"] == label) for label in (0, 1))
    seen = (_measure(texts.filter(F.col("_fold") >= share).select("_label", text_col), bad, good, text_col)
            .select("_label", "_difference", "_ratio").toPandas())
    y = seen["_label"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return QualityModel(bad, good, (), prior)
    weights = fit_logistic(_terms(seen["_difference"].to_numpy(), seen["_ratio"].to_numpy()), y)
    weights[0] += np.log(prior / (1 - prior)) - np.log(y.mean() / (1 - y.mean()))
    return QualityModel(bad, good, tuple(weights.tolist()), prior)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """`docs` plus `quality_score`, the probability that a text is good.

    Whole texts are compressed. Null and empty texts get the share of good texts.
    """
    kept = docs.drop("quality_score", "_difference", "_ratio")
    if not model.weights:
        return kept.withColumn("quality_score", F.lit(model.prior))

    def calibrate(batches):
        for pdf in batches:
            difference, ratio = pdf.pop("_difference").to_numpy(), pdf.pop("_ratio").to_numpy()
            scores = sigmoid(_terms(difference, ratio) @ np.array(model.weights))
            yield pdf.assign(quality_score=np.where(np.isnan(difference), model.prior, scores))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return _measure(kept, model.bad, model.good, text_col).mapInPandas(thrifty(calibrate), f"{fields}, quality_score double")
