"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a longest run of ASCII letters, ASCII digits and non-ASCII
characters, with A-Z lower-cased. All of these are decided byte by byte in
UTF-8, so a batch of texts is split and hashed without a Python loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; zero for bytes outside words, equal for a letter's two cases."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    outside = [b for b in range(128) if not chr(b).isalnum()]
    values[outside] = 0
    values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHasher:
    """Hashes of the words of texts; keeps its tables between calls."""

    def __init__(self):
        self.values = _byte_values()
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            self.powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE)]))
            self.inverses = np.multiply.accumulate(
                np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE_INVERSE)]))

    def _piece(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = self.values[data]
        inside = np.concatenate([[False], values != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        self._grow(len(data) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * self.powers[:len(data)], dtype=np.uint64)])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts]), starts

    def hash_texts(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in a row, and the offset of each text's first word (one more at the end).

        Null and empty texts have no words.
        """
        encoded = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
        data = np.frombuffer(b" ".join(encoded), dtype=np.uint8)
        begins = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])]).astype(np.int64)
        hashes, starts, at = [], [], 0
        while at < len(data):
            end = min(at + PIECE_BYTES, len(data))
            while end < len(data) and self.values[data[end - 1]] != 0:
                end += 1
            found, where = self._piece(data[at:end])
            hashes.append(found)
            starts.append(where + at)
            at = end
        if not hashes:
            return np.empty(0, dtype=np.uint64), np.zeros(len(encoded) + 1, dtype=np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def slices(texts, limit: int = 1 << 20):
    """Row ranges (start, end) whose texts hold about `limit` characters together; at least one row each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size > limit:
            yield start, i
            start, size = i, 0
        size += len(text) if isinstance(text, str) else 0
    if start < len(texts):
        yield start, len(texts)


def text_slices(column: pa.Array, limit: int = 1 << 20):
    """(start, texts) of row ranges whose texts hold about `limit` bytes together; at least one row each.

    Only one range at a time is turned into Python strings.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(column)]):
        if end > start:
            yield start, column.slice(start, end - start).to_pylist()


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of every run of `size` words, per text.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    weights = np.random.default_rng(7).integers(1, 1 << 62, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    n = max(len(hashes) - size + 1, 0)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        runs += hashes[k:k + n] * weights[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= size:
            sets.append(distinct(runs[a:b - size + 1]))
        elif b > a:
            short = np.sum(hashes[a:b] * weights[:b - a], dtype=np.uint64, keepdims=True)
            sets.append(mix(short + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets
