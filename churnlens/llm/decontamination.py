"""Search for benchmark passages in training texts through a positional inverted index.

The index is a table of postings: each row holds the words of a block of
documents with the sorted positions of every word. A search takes the windows of
the benchmark in blocks, starts at the postings of each window's rarest word in
the index block, and intersects them with the other words' postings, shifted by
their offsets, from rare to frequent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import WordHasher, distinct, slices
from churnlens.llm.workers import thrifty

WINDOWS_PER_BLOCK = 100_000


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=kind)


def build_postings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = 4 << 20) -> DataFrame:
    """The positional index of `docs`: one row per block of documents.

    `ids` and `n_words` are the documents and their numbers of words; `words`
    are the block's distinct word hashes, `counts` their numbers of postings and
    `positions` the postings in the order of `words`, each list ascending and
    stored as differences. Every word of every text is indexed. Write the table
    to search it again without reading the texts.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def index(batches):
        hasher = WordHasher()
        for pdf in batches:
            texts = pdf["text"].tolist()
            for start, end in slices(texts, block_chars):
                hashes, offsets = hasher.hash_texts(texts[start:end])
                order = np.argsort(hashes, kind="stable").astype(np.int32)
                ordered = hashes[order]
                firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else []
                counts = np.diff(np.append(firsts, len(ordered))).astype(np.int32)
                yield pd.DataFrame({"ids": [pdf["id"].iloc[start:end].tolist()], "n_words": [np.diff(offsets)],
                                    "words": [ordered[firsts].tobytes() if len(ordered) else b""],
                                    "counts": [_pack(counts)],
                                    "positions": [_pack(np.diff(order, prepend=np.int32(0)))]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(thrifty(index), f"ids array<{kind}>, n_words array<bigint>, words binary, counts binary, "
                                    "positions binary")


def pack_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10) -> DataFrame:
    """Every window of `window` consecutive words of the items, many to a row.

    An item of fewer words, but not none, is one window. Items of null id are left out.
    """
    kind = items.schema[id_col].dataType.simpleString()

    def pack(batches):
        hasher = WordHasher()
        for pdf in batches:
            texts, ids = pdf["text"].tolist(), pdf["id"].tolist()
            for start, end in slices(texts, WINDOWS_PER_BLOCK):
                hashes, offsets = hasher.hash_texts(texts[start:end])
                rows, owners, sizes = [], [], []
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    size = min(window, b - a)
                    for at in range(a, b - size + 1) if size else ():
                        rows.append(np.pad(hashes[at:at + size], (0, window - size)))
                        owners.append(i)
                        sizes.append(size)
                if rows:
                    yield pd.DataFrame({"items": [ids[start:end]], "owners": [np.array(owners, dtype=np.int32)],
                                        "sizes": [np.array(sizes, dtype=np.int32)],
                                        "windows": [np.stack(rows).tobytes()]})

    texts = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    return texts.mapInPandas(thrifty(pack), f"items array<{kind}>, owners array<int>, sizes array<int>, windows binary")


class PostingsBlock:
    """One row of the index, ready to be searched."""

    def __init__(self, words: bytes, counts: bytes, positions: bytes):
        self.words = np.frombuffer(words, dtype=np.uint64)
        self.counts = _unpack(counts, np.int32).astype(np.int64)
        self.begins = np.concatenate([[0], np.cumsum(self.counts)])
        self.positions = np.cumsum(_unpack(positions, np.int32), dtype=np.int64)
        # Postings as one ascending list of (word, position), so that one search finds a posting of any word.
        self.keys = (np.repeat(np.arange(len(self.words)), self.counts) << 32) | self.positions

    def search(self, windows: np.ndarray, sizes: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(window, start position) of every match.

        With `slack`, each word may stand up to that many places off its own; the
        rarest word sets the place.
        """
        used = np.arange(windows.shape[1]) < sizes[:, None]
        where = np.minimum(np.searchsorted(self.words, windows), max(len(self.words) - 1, 0))
        if not len(self.words):
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        known = np.flatnonzero(((self.words[where] == windows) | ~used).all(axis=1))
        where, used = where[known], used[known]
        numbers = np.where(used, self.counts[where], np.iinfo(np.int64).max)
        by_rarity = np.argsort(numbers, axis=1, kind="stable")
        row = np.arange(len(known))
        rarest = by_rarity[:, 0] if len(known) else row
        sizes_of = self.counts[where[row, rarest]]
        match = np.repeat(row, sizes_of)
        nth = np.arange(len(match)) - np.repeat(np.cumsum(sizes_of) - sizes_of, sizes_of)
        start = self.positions[self.begins[where[match, rarest[match]]] + nth] - rarest[match]
        keep = start >= 0
        match, start = match[keep], start[keep]
        for k in range(1, windows.shape[1]):
            offset = by_rarity[match, k]
            word = where[match, offset] << 32
            wanted = start + offset
            found = np.searchsorted(self.keys, word | np.maximum(wanted - slack, 0))
            near = self.keys[np.minimum(found, len(self.keys) - 1)]
            keep = ~used[match, offset] | ((found < len(self.keys)) & (near >= word) & (near <= (word | (wanted + slack))))
            match, start = match[keep], start[keep]
        return known[match], start


def _merge(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """The union of spans as disjoint spans."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    last = np.concatenate([new[1:], [True]])
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[new], reach[last])]


def find_passages(postings: DataFrame, windows: DataFrame, id_col: str = "doc_id", slack: int = 1) -> DataFrame:
    """Per document: `n_words`, `spans` of words inside an exact match, `items` matched exactly, and `near_items`.

    `near_items` also holds items of which a window's words all stand within
    `slack` places of their own. Spans are disjoint, by word number, the end not
    included. Rows of the same document id are taken for copies of one text.
    """
    doc_kind = postings.schema["ids"].dataType.elementType.simpleString()
    item_kind = windows.schema["items"].dataType.elementType.simpleString()
    schema = (f"id {doc_kind}, n_words bigint, spans array<struct<start: int, end: int>>, "
              f"items array<{item_kind}>, near_items array<{item_kind}>")

    def search(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                block = PostingsBlock(row.words, row.counts, row.positions)
                ends = np.cumsum(row.n_words)
                owners, sizes = np.asarray(row.owners), np.asarray(row.sizes, dtype=np.int64)
                wanted = np.frombuffer(row.windows, dtype=np.uint64).reshape(len(sizes), -1)
                hits = {}
                for exact, off in ((False, slack), (True, 0)):
                    match, start = block.search(wanted, sizes, off)
                    end = start + sizes[match]
                    doc = np.minimum(np.searchsorted(ends, start, side="right"), len(ends) - 1)
                    order = np.flatnonzero(end <= ends[doc])
                    order = order[np.argsort(doc[order], kind="stable")]
                    cuts = np.flatnonzero(np.diff(doc[order])) + 1
                    for own in np.split(order, cuts) if len(order) else ():
                        d = doc[own[0]]
                        items = [row.items[i] for i in distinct(owners[match[own]])]
                        before = ends[d] - row.n_words[d]
                        spans = _merge(start[own] - before, end[own] - before) if exact else []
                        hits[d] = (spans, items, hits[d][2]) if exact else ([], [], items)
                yield pd.DataFrame([(row.ids[d], row.n_words[d], *found) for d, found in hits.items()],
                                   columns=["id", "n_words", "spans", "items", "near_items"])

    found = postings.crossJoin(windows).mapInPandas(thrifty(search), schema)
    # Every document, so that those without a match and searches without items have a row too.
    every = (postings.select(F.explode(F.arrays_zip("ids", "n_words")).alias("d"))
             .selectExpr("d.ids AS id", "d.n_words AS n_words", "NULL AS spans", "NULL AS items", "NULL AS near_items"))
    lists = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("spans", "items", "near_items")]
    return found.union(every).groupBy(F.col("id").alias(id_col)).agg(F.max("n_words").alias("n_words"), *lists)


def count_covered(spans: str) -> Column:
    """Number of places that an array of spans covers, each counted once."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total")),
        lambda acc, s: F.struct(F.greatest(acc["end"], s["end"]).alias("end"),
                                (acc["total"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0)))
                                .alias("total")),
        lambda acc: acc["total"])
