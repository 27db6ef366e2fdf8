"""Language identification: the language whose sample texts compress a text best."""

from __future__ import annotations

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.compression import DICTIONARY_BYTES, SLICE_CHARS, compressed_sizes, compressor, dictionary
from churnlens.llm.labelled import label_counts, random_slice, sample_by_label
from churnlens.llm.workers import thrifty

UNDETERMINED = "und"
ALL_BYTES = 8 << 20  # of all languages' dictionaries together
_LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256))
_DROPPED = bytes(b for b in range(33, 128) if not chr(b).isalpha())


def letters_only(text: str) -> bytes:
    """The lower-cased text in UTF-8 without ASCII digits and signs."""
    return text.lower().encode("utf-8", "replace").translate(_LETTERS, _DROPPED)


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> dict[str, bytes]:
    """Dictionary content per language, the most frequent language first.

    At most DICTIONARY_BYTES per language are learned, from slices of
    SLICE_CHARS characters out of as many texts as that takes. Above 128
    languages each gets an equal part of ALL_BYTES, so every one is learned and
    the model's size stays bounded.
    """
    counts = label_counts(labelled, lang_col)
    size = min(DICTIONARY_BYTES, ALL_BYTES // max(len(counts), 1))
    chosen = sample_by_label(labelled, id_col, lang_col, max(2 * size // SLICE_CHARS, 1), counts)
    slices = (labelled.join(F.broadcast(chosen.select(id_col)), id_col, "left_semi").filter(F.length(text_col) > 0)
              .select(F.col(lang_col).alias("lang"), random_slice(text_col, SLICE_CHARS).alias("part"))
              .distinct().orderBy(F.xxhash64("part"), "lang").collect())
    parts = {lang: [] for lang in counts}
    for row in slices:
        parts[row["lang"]].append(letters_only(row["part"]))
    return {lang: dictionary(found, size) for lang, found in parts.items()}


def identify_language(docs: DataFrame, languages: dict[str, bytes], text_col: str = "text",
                      least_margin: float = 0.005) -> DataFrame:
    """`docs` plus `best_lang`, `lang_score` and `lang_pred`.

    `best_lang` is the language with the smallest compressed size of the whole
    text, ties to the more frequent one; it is `und` for null texts and texts
    without a letter. `lang_score` (0 to 1) grows with the lead over the other
    languages. `lang_pred` is `best_lang`, or `und` where the runner-up needs
    less than `least_margin` more bytes. Columns of these names are replaced.
    """
    names = list(languages)

    def predict(batches):
        compressors = [compressor(languages[name]) for name in names]
        for pdf in batches:
            best, scores, accepted = [], [], []
            for text in pdf[text_col]:
                if not names or text is None or next(filter(str.isalpha, text), None) is None:
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    accepted.append(UNDETERMINED)
                    continue
                sizes = np.array(compressed_sizes(letters_only(text), compressors), dtype=float)
                first = int(sizes.argmin())
                lead = np.delete(sizes, first) - sizes[first]
                best.append(names[first])
                scores.append(float(1 / (1 + np.exp(-0.25 * lead).sum())))
                sure = not len(lead) or lead.min() >= least_margin * sizes[first]
                accepted.append(names[first] if sure else UNDETERMINED)
            yield pdf.assign(best_lang=best, lang_score=scores, lang_pred=accepted)

    kept = docs.drop("best_lang", "lang_score", "lang_pred")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(thrifty(predict), f"{fields}, best_lang string, lang_score double, lang_pred string")
