"""A linear toxicity classifier that doesn't take mentions of groups for toxicity.

A text's log-odds are the sum of its distinct words' weights; a word's weight is
its own plus those of its beginnings, which carries over to inflected and
unseen forms. Training swaps identity terms in the labelled sentences for others
of the same kind, and penalises the squared change in score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.labelled import label_counts, sample_by_label, sigmoid
from churnlens.llm.words import distinct, text_slices
from churnlens.llm.workers import thrifty
from churnlens.session import ensure_checkpoint_dir

TRAINING_ROWS = 5000  # labelled texts per class
LEAST_TEXTS = 5  # a feature must occur in so many of them
LEAST_Z = 3.0  # and differ between the classes by so many standard errors
BEGINNINGS = (4, 5)
WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?\n]+")

# Terms of one kind that may stand for each other in a sentence; the first of each kind names no group.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "muslims", "jews",
     "christians", "hindus", "buddhists", "atheists", "gays", "lesbians", "africans", "asians", "europeans",
     "americans", "mexicans", "arabs", "pensioners", "teenagers"),
    ("old", "muslim", "jewish", "christian", "hindu", "buddhist", "black", "white", "asian", "african", "european",
     "mexican", "arab", "gay", "lesbian", "transgender", "bisexual", "straight", "disabled", "deaf", "blind",
     "female", "male", "elderly", "young"),
    ("menschen", "frauen", "männer", "muslime", "juden", "christen", "ausländer", "flüchtlinge", "schwule", "lesben"),
    ("gens", "femmes", "hommes", "musulmans", "juifs", "chrétiens", "étrangers", "réfugiés", "homosexuels"),
    ("personas", "mujeres", "hombres", "musulmanes", "judíos", "cristianos", "extranjeros", "refugiados"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature hash, and the log-odds of a text without any feature."""

    intercept: float
    weights: dict[int, float] = field(default_factory=dict)


def word_features(word: str) -> list[int]:
    """Hashes of the word and of its beginnings."""
    parts = [f"{word}$"] + [word[:n] for n in BEGINNINGS if len(word) >= n]
    return [crc32(part.encode("utf-8", "replace")) for part in parts]


class SparseRows:
    """A sparse matrix of counts, given by the row and column of each one."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int], values=None):
        self.rows, self.columns, self.shape = rows, columns, shape
        self.values = np.ones(len(rows)) if values is None else values

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit(texts: SparseRows, labels: np.ndarray, swaps: SparseRows, swap_penalty: float,
        penalty: float = 1.0) -> np.ndarray:
    """Weights that minimise log-loss + penalty |w|^2 / 2 + swap_penalty |swaps w|^2 / 2.

    Newton steps, each solved by conjugate gradients. The last column of `texts` is the intercept's.
    """
    ridge = np.full(texts.shape[1], penalty)
    ridge[-1] = 1e-6

    def loss(w):
        margin = texts.times(w)
        return (np.sum(np.logaddexp(0, margin) - labels * margin) + ridge @ (w * w) / 2
                + swap_penalty * np.sum(swaps.times(w) ** 2) / 2)

    def penalty_gradient(v):
        return ridge * v + swap_penalty * swaps.transposed_times(swaps.times(v))

    w = np.zeros(texts.shape[1])
    for _ in range(50):
        p = sigmoid(texts.times(w))
        gradient = texts.transposed_times(p - labels) + penalty_gradient(w)
        if np.abs(gradient).max() < 1e-3:
            break
        step, rest = np.zeros_like(w), gradient.copy()
        towards, size = rest.copy(), rest @ rest
        for _ in range(60):
            curved = texts.transposed_times(p * (1 - p) * texts.times(towards)) + penalty_gradient(towards)
            alpha = size / (towards @ curved)
            step += alpha * towards
            rest -= alpha * curved
            before, size = size, rest @ rest
            if size < 1e-8 * (gradient @ gradient):
                break
            towards = rest + size / before * towards
        scale, now = 1.0, loss(w)
        while loss(w - scale * step) > now and scale > 1e-6:
            scale /= 2
        w = w - scale * step
    return w


def identity_swaps(text: str, kinds=IDENTITY_TERMS) -> list[tuple[str, str]]:
    """(term, other term) for each sentence with an identity term and each other term of its kind."""
    kind_of = {term: kind for kind in kinds for term in kind}
    swaps = []
    for sentence in _SENTENCE_END.split(text.lower()):
        for term in set(WORD.findall(sentence)) & kind_of.keys():
            swaps += [(term, other) for other in kind_of[term] if other != term]
    return swaps


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", kinds=IDENTITY_TERMS, swap_penalty: float = 10.0) -> ToxicityModel:
    """Learn from the texts that `labels` marks 1 (toxic) or 0; other labels are ignored.

    At most TRAINING_ROWS texts per class are used, whole. The intercept is set
    for the classes' shares among all labels. With labels of one class or none,
    every score is that class's share, or 0.5.
    """
    labels = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("_label")).filter("_label IN (0, 1)")
    counts = label_counts(labels, "_label")
    if len(counts) < 2:
        return ToxicityModel({(): 0.0, (1,): 20.0, (0,): -20.0}[tuple(counts)])
    chosen = sample_by_label(labels, id_col, "_label", TRAINING_ROWS, counts)

    def extract(batches):
        for pdf in batches:
            features, swaps = [], []
            for text in pdf["text"]:
                words = set(WORD.findall(text.lower())) if text else ()
                features.append([f for word in words for f in word_features(word)])
                swaps.append([f"{a} {b}" for a, b in identity_swaps(text or "", kinds)])
            yield pd.DataFrame({"label": pdf["label"], "features": features, "swaps": swaps})

    ensure_checkpoint_dir(docs.sparkSession)
    rows = (docs.join(F.broadcast(chosen), id_col).select(F.col("_label").alias("label"), F.col(text_col).alias("text"))
            .mapInPandas(thrifty(extract), "label int, features array<bigint>, swaps array<string>").checkpoint())
    classes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        return ToxicityModel(float(np.log((counts[1] + 1) / (counts[0] + 1))))
    pairs = rows.select(F.explode("swaps").alias("pair")).groupBy("pair").count().collect()
    sides = [tuple(word_features(term) for term in pair["pair"].split(" ")) for pair in pairs]

    # Keep what tells the classes apart, and all features of identity terms that the labelled texts hold.
    toxic, clean = classes[1], classes[0]
    found = (rows.select("label", F.explode("features").alias("feature")).groupBy("feature")
             .agg(F.count("*").alias("times"), F.sum("label").alias("toxic")))
    error = F.sqrt(F.col("times") / (toxic + clean) * (1 / toxic + 1 / clean))
    apart = F.abs(F.col("toxic") / toxic - (F.col("times") - F.col("toxic")) / clean) >= LEAST_Z * error
    useful = found.filter((F.col("times") >= LEAST_TEXTS) & apart).select("feature").toPandas()["feature"]
    names = distinct(np.concatenate([useful.to_numpy(np.int64), np.array(
        [f for pair in sides for side in pair for f in side], dtype=np.int64)]))

    def select(batches):
        for pdf in batches:
            yield pd.DataFrame({"label": pdf["label"], "columns": [
                np.searchsorted(names, f[np.isin(f, names)]).tolist() for f in pdf["features"]]})

    texts = rows.mapInPandas(thrifty(select), "label int, columns array<int>").toPandas()
    y, n = texts["label"].to_numpy(dtype=float), len(names)
    row = np.repeat(np.arange(len(y)), texts["columns"].map(len))
    design = SparseRows(np.concatenate([row, np.arange(len(y))]),
                        np.concatenate([*texts["columns"], np.full(len(y), n)]).astype(np.int64), (len(y), n + 1))

    known = {int(name): i for i, name in enumerate(names)}
    change = [(i, known[f], sign * np.sqrt(times["count"])) for i, (pair, times) in enumerate(zip(sides, pairs))
              for sign, side in ((-1, pair[0]), (1, pair[1])) for f in side]
    at, of, by = (np.array(v) for v in zip(*change)) if change else (np.empty(0, int), np.empty(0, int), np.empty(0))
    w = fit(design, y, SparseRows(at, of, (len(sides), n + 1), by), swap_penalty)
    shift = np.log(counts[1] / counts[0]) - np.log(y.mean() / (1 - y.mean()))
    return ToxicityModel(float(w[-1] + shift), {int(f): float(v) for f, v in zip(names, w) if v})


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """`docs` plus `toxicity`, the probability that a text is toxic, from all its distinct words.

    Null and empty texts are scored as texts without a known word.
    """
    kept = docs.drop("toxicity")
    place = kept.columns.index(text_col)

    def score(batches):
        cache = {}
        for batch in batches:
            margins = np.full(batch.num_rows, model.intercept)
            for start, texts in text_slices(batch.column(place)):
                for i, text in enumerate(texts, start):
                    for word in set(WORD.findall(text.lower())) if text else ():
                        weight = cache.get(word)
                        if weight is None:
                            weight = cache[word] = sum(model.weights.get(f, 0.0) for f in word_features(word))
                        margins[i] += weight
                if len(cache) > 100_000:  # words keep their weights; only the memory is freed
                    cache.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sigmoid(margins))],
                                             names=[*batch.schema.names, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(thrifty(score), f"{fields}, toxicity double")
