"""Removal of passages that repeat within or across documents, by runs of sentences."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import WordHasher, mix, slices
from churnlens.llm.workers import thrifty

LONG_SENTENCE = 12
_SPACE, _BREAK, _STOP, _FULL_STOP, _UNSPACED, _CLINGS = 1, 2, 4, 8, 16, 32
# Full stops that need no white space after them: Chinese and Japanese, Arabic and Urdu, Armenian, Indic, Tibetan,
# Burmese, Ethiopic and Khmer.
_FULL_STOPS = "。！？｡؟۔։।॥།༎။።፧፨។៕"
# Scripts written without spaces between words: Thai to Burmese, Khmer, and Chinese, Japanese and Yi.
_UNSPACED_RANGES = [(0x0E00, 0x10A0), (0x1780, 0x1800), (0x2E80, 0x3130), (0x3190, 0xA4D0), (0xF900, 0xFB00), (0xFF00, 0xFFA0)]


def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point below 65536: what a character does to sentences, and its part in a word's hash."""
    roles = np.zeros(1 << 16, dtype=np.uint8)
    for code in range(1 << 16):
        if chr(code).isspace():
            roles[code] = _SPACE
        elif unicodedata.category(chr(code)) in ("Mn", "Mc", "Me", "Lm", "Pe", "Pf", "Po"):
            roles[code] = _CLINGS
    roles[ord("\n")] |= _BREAK
    roles[[ord(c) for c in ".!?"]] |= _STOP
    roles[[ord(c) for c in _FULL_STOPS]] |= _FULL_STOP
    for first, end in _UNSPACED_RANGES:
        roles[first:end] |= _UNSPACED
    values = np.random.default_rng(13).integers(1, 1 << 63, 1 << 16, dtype=np.uint64)
    values[[c for c in range(128) if not chr(c).isalnum()]] = 0
    values[65:91] = values[97:123]
    return roles, values


def _opening(keys: np.ndarray, size: int) -> np.ndarray:
    """Per place, the largest of the minima of all windows of `size` places that hold it."""
    edge = np.zeros(size - 1, dtype=keys.dtype)
    lowest = np.concatenate([edge, keys, edge])
    for pick in (np.minimum, np.maximum):
        width = 1
        while width < size:
            step = min(width, size - width)
            lowest = pick(lowest[:-step], lowest[step:])
            width += step
    return lowest


class SentenceSplitter:
    """Finds spans (start, end) that cover a whole text; each sentence keeps the white space after it.

    A sentence ends at white space after '.', '!' or '?', after the full stop of
    another script and any closing marks, or at a line break. Of any LONG_SENTENCE
    places between words without such an end, the one whose two words have the
    smallest hash is a cut too. So no span holds more words than that, and a
    passage is cut alike wherever in a sentence it begins. In scripts without
    spaces each character counts as half a word.
    """

    def __init__(self):
        self.roles, self.values = _characters()

    def __call__(self, text: str) -> list[tuple[int, int]]:
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), 0xFFFF)
        roles = self.roles[codes]
        space = (roles & _SPACE) != 0
        fresh = np.concatenate([[True], space[:-1]])
        apart = (roles & (_UNSPACED | _FULL_STOP)) != 0
        unspaced = apart.any()
        if unspaced:
            fresh[1:] |= (apart[1:] | apart[:-1]) & ((roles[1:] & _CLINGS) == 0)
        begins = np.flatnonzero(~space & fresh)
        if len(begins) < 2:
            return [(0, len(text))] if text else []
        words = mix(np.add.reduceat(self.values[codes], begins))
        before = begins[1:] - 1
        marks = (roles & (_BREAK | _FULL_STOP)) != 0
        marks[:-1] |= ((roles[:-1] & _STOP) != 0) & space[1:]
        ends = np.logical_or.reduceat(marks, begins)[:-1]
        keys = np.where(ends, np.uint64(0), mix(words[:-1] + words[1:] * np.uint64(3)) | np.uint64(1))
        chosen = keys == _opening(keys, LONG_SENTENCE)
        if unspaced:
            chosen &= space[before] | (keys == _opening(keys, 2 * LONG_SENTENCE))
        cuts = [0, *begins[1:][chosen].tolist(), len(text)]
        return list(zip(cuts[:-1], cuts[1:]))


class _Runs:
    """Hashes of every run of consecutive sentences of a batch of texts."""

    def __init__(self, sentences: int):
        self.sentences, self.hasher, self.split = sentences, WordHasher(), SentenceSplitter()
        self.weights = np.random.default_rng(5).integers(1, 1 << 62, sentences, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = np.multiply.accumulate(np.full(1 << 12, 0x2545F4914F6CDD1D, dtype=np.uint64))

    def __call__(self, texts):
        """Per text: its sentence spans, the hash of the run starting at each, and whether that run holds words."""
        spans = [self.split(t) if isinstance(t, str) else [] for t in texts]
        words, offsets = self.hasher.hash_texts([t[a:b] for t, s in zip(texts, spans) for a, b in s])
        counts = np.diff(offsets)
        place = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
        while len(self.powers) <= (counts.max() if len(counts) else 0):
            self.powers = np.concatenate([self.powers, self.powers * self.powers[-1]])
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words * self.powers[place], dtype=np.uint64)])
        single = mix(sums[offsets[1:]] - sums[offsets[:-1]] + counts.astype(np.uint64))
        at = 0
        for s in spans:
            own, size = single[at:at + len(s)], max(len(s) - self.sentences + 1, 0)
            runs, held = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64)
            for k in range(self.sentences):
                runs += own[k:k + size] * self.weights[k]
                held += counts[at + k:at + k + size]
            yield s, mix(runs), held > 0
            at += len(s)


def _first_places(runs: np.ndarray) -> np.ndarray:
    """Starts of runs that did not occur before in the same text, ascending."""
    return np.sort(np.unique(runs, return_index=True)[1])


def drop_repeated_sentences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            sentences: int = 3) -> DataFrame:
    """`docs` without the sentences covered by a repeated run, plus `n_sentences` and `n_removed`.

    Every run of `sentences` consecutive sentences is hashed by its words, so
    case and punctuation don't matter. The first occurrence of a run is the one
    in the document of the smallest id, and there the one furthest ahead; all
    others count as repeats, and every sentence in a repeat goes, however short.
    Runs without a word, such as ruled lines, are no repeats. Texts without
    repeats stay exactly as they are, nulls included; a text made of repeats
    alone becomes empty. Rows of equal id are taken for one
    document's copies: they are searched for repeats within themselves only.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def hash_runs(batches):
        find = _Runs(sentences)
        for pdf in batches:
            texts, ids = pdf["text"].tolist(), pdf["id"].to_numpy()
            for start, end in slices(texts):
                rows, places, hashes = [], [], []
                for i, (_, runs, worded) in enumerate(find(texts[start:end]), start):
                    first = _first_places(runs)
                    first = first[worded[first]]
                    rows.append(np.full(len(first), i))
                    places.append(first)
                    hashes.append(runs[first])
                yield pd.DataFrame({"id": ids[np.concatenate(rows)], "place": np.concatenate(places).astype(np.int32),
                                    "run": np.concatenate(hashes).view(np.int64)})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    runs = texts.mapInPandas(thrifty(hash_runs), f"id {kind}, place int, run bigint")
    repeated = (runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                .filter("first < last").select("run", "first"))
    found = (runs.join(repeated, "run").filter("id > first")
             .groupBy("id").agg(F.collect_set("place").alias("_places")))

    def remove(batches):
        find = _Runs(sentences)
        for pdf in batches:
            texts = pdf[text_col].tolist()
            cleaned, totals, removed = [], [], []
            for start, end in slices(texts):
                for i, (spans, hashes, worded) in enumerate(find(texts[start:end]), start):
                    starts = worded.copy()
                    starts[_first_places(hashes)] = False
                    places = pdf["_places"].iloc[i]
                    if places is not None:
                        starts[np.asarray(places, dtype=np.int64)] = True
                    covered = np.zeros(len(spans), dtype=bool)
                    for k in range(sentences):
                        covered[k:k + len(starts)] |= starts
                    text = texts[i]
                    if covered.any():
                        text = "".join(text[a:b] for (a, b), gone in zip(spans, covered) if not gone)
                    cleaned.append(text)
                    totals.append(len(spans))
                    removed.append(int(covered.sum()))
            pdf[text_col] = cleaned
            yield pdf.drop(columns="_places").assign(n_sentences=totals, n_removed=removed)

    kept = docs.drop("_places", "n_sentences", "n_removed")
    marked = kept.join(found.withColumnRenamed("id", "_id"), kept[id_col] == F.col("_id"), "left").drop("_id")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return marked.mapInPandas(thrifty(remove), f"{fields}, n_sentences int, n_removed int")
