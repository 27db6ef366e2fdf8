"""Fill-in-middle examples: a text's middle goes to the end, so a model learns to write what lies between.

Texts are cut between lines or characters, at places that a hash of the
document's id chooses. Lengths count code points, while the text is cut as UTF-8
bytes. The two differ only behind multibyte characters, so an index keeps just
these characters' places and excess bytes: a cut is moved by the excess before
it, which a binary search finds, and ASCII spans need no more than that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import text_slices
from churnlens.llm.workers import thrifty

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


@dataclass(frozen=True)
class FillMiddle:
    """Parameters of the transformation.

    `unit` is what texts are cut into: `line` or `character`. `rate` percent of
    the texts are rearranged, `suffix_first` percent of these with the suffix in
    front. `seed` changes every choice. A text that holds one of the marks stays
    plain, since it couldn't be told apart afterwards.
    """

    unit: str = "line"
    rate: int = 100
    suffix_first: int = 50
    seed: int = 7
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        marks = (self.prefix_mark, self.suffix_mark, self.middle_mark)
        if self.unit not in ("line", "character"):
            raise ValueError(f"unit is {self.unit!r}, not line or character")
        if len(set(marks)) < 3 or "" in marks or any(
                a.startswith(b[k:]) for a in marks for b in marks for k in range(a == b, len(b))):
            raise ValueError("the marks have to differ, and none may begin with an end of one, else texts can't be restored")


class ExceptionIndex:
    """Turns places in code points into places in bytes and back, for one text in UTF-8.

    `places` are the code-point places of the multibyte characters, and
    `excess[k]` is how many bytes the first k of them take beyond one each.
    """

    def __init__(self, data: np.ndarray):
        first = np.flatnonzero(data >= 0xC0)  # the first byte of each multibyte character
        lead = data[first]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.places = first - self.excess[:-1]
        self.characters = len(data) - int(self.excess[-1])

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        """Byte places of cuts before the given code points."""
        return characters + self.excess[np.searchsorted(self.places, characters)]

    def to_characters(self, cuts: np.ndarray) -> np.ndarray:
        """Code-point places of cuts before the given bytes, which have to begin characters."""
        return cuts - self.excess[np.searchsorted(self.places + self.excess[:-1], cuts)]


def choose_cuts(data: np.ndarray, hashes: np.ndarray, unit: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of units in the text, and the two places where it is cut, in bytes and in code points."""
    index = ExceptionIndex(data)
    if unit == "character":
        cuts = np.sort(hashes % (index.characters + 1))
        return index.characters, index.to_bytes(cuts), cuts
    ends = np.flatnonzero(np.append(data[:-1] == 10, True)) + 1 if len(data) else np.empty(0, np.int64)
    cuts = np.append(0, ends)[np.sort(hashes % (len(ends) + 1))]
    return len(ends), cuts, index.to_characters(cuts)


def rearrange(data: bytes, cuts: list[int], form: str, marks: list[bytes]) -> bytes:
    """The text with its middle at the end, each part behind its mark (of prefix, suffix and middle)."""
    prefix, suffix, middle = marks[0] + data[:cuts[0]], marks[1] + data[cuts[1]:], marks[2] + data[cuts[0]:cuts[1]]
    return b"".join([prefix, suffix, middle] if form == PREFIX_FIRST else [suffix, prefix, middle])


def hash_group(id_col: str, seed: int, number: int) -> Column:
    """One of the eight 32-bit numbers in the SHA-256 of `seed:id`; that of a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, rule: FillMiddle = FillMiddle(), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rows (id, n_units, form, prefix_chars, middle_chars, output), one per row of `docs`.

    `n_units` counts the text's lines or characters, `output` is the whole
    rearranged text, and the lengths of prefix and middle are in code points;
    they are null for plain texts. Null and empty texts give an empty plain
    output of no units. Rows of equal or null ids are cut by the same hash. Other
    columns are ignored.
    """
    marks = [mark.encode() for mark in (rule.prefix_mark, rule.suffix_mark, rule.middle_mark)]

    def transform(batches):
        for batch in batches:
            hashes = np.stack([batch.column(f"h{k}").to_numpy() for k in range(4)], axis=1)
            for start, texts in text_slices(batch.column("text")):
                yield transformed(batch.column("id").slice(start, len(texts)), texts, hashes[start:])

    def transformed(ids, texts, hashes) -> pa.RecordBatch:
        units, forms, prefixes, middles, outputs = [], [], [], [], []
        for text, h in zip(texts, hashes):
            data = (text or "").encode()
            count, cuts, places = choose_cuts(np.frombuffer(data, dtype=np.uint8), h[:2], rule.unit)
            plain = not data or any(mark in data for mark in marks) or h[2] % 100 >= rule.rate
            form = PLAIN if plain else SUFFIX_FIRST if h[3] % 100 < rule.suffix_first else PREFIX_FIRST
            units.append(count)
            forms.append(form)
            prefixes.append(None if plain else int(places[0]))
            middles.append(None if plain else int(places[1] - places[0]))
            outputs.append(data if plain else rearrange(data, cuts.tolist(), form, marks))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(units, pa.int64()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()),
             pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string())],
            names=["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *(hash_group(id_col, rule.seed, k).alias(f"h{k}") for k in range(4)))
    return (rows.mapInArrow(thrifty(transform), f"id {kind}, n_units bigint, form string, prefix_chars bigint, "
                                       "middle_chars bigint, output string")
            .withColumnRenamed("id", id_col))


def restored_text(rule: FillMiddle = FillMiddle(), output_col: str = "output", form_col: str = "form") -> Column:
    """The text that `output` was made from, found from it and its form alone."""
    output, form = F.col(output_col), F.col(form_col)

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        cut = F.instr(output, second)
        last = F.instr(output, rule.middle_mark)
        one = F.substring(output, F.lit(len(first) + 1), cut - F.lit(len(first) + 1))
        two = F.substring(output, cut + F.lit(len(second)), last - cut - F.lit(len(second)))
        return one, two, F.substring(output, last + F.lit(len(rule.middle_mark)), F.length(output))

    prefix, suffix, middle = parts(rule.prefix_mark, rule.suffix_mark)
    suffix_first, prefix_last, middle_last = parts(rule.suffix_mark, rule.prefix_mark)
    return (F.when(form == PREFIX_FIRST, F.concat(prefix, middle, suffix))
            .when(form == SUFFIX_FIRST, F.concat(prefix_last, middle_last, suffix_first)).otherwise(output))
