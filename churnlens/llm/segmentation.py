"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding.

A text's piece lattice falls into independent parts, since no piece spans a
word's end. Forward Viterbi scores of a part give its best segmentation; with
the backward scores they tell by how much its second best falls short. Only the
parts whose second best costs least can differ in the text's n best
segmentations, and these are listed by a backward A* search, for which the
forward scores are an exact heuristic.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.workers import thrifty

MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED = 400_000  # parts that a task keeps before it starts anew
GROUPED = 2_000_000  # characters of texts whose new parts are worked out together
LONGEST_REMEMBERED = 64  # characters; longer parts are rare and would take much memory
_PART = re.compile(r" *[A-Za-zÀ-ɏ]+| *[^ A-Za-zÀ-ɏ]+| +")
_INFINITY = float("inf")


@dataclass(frozen=True)
class PieceModel:
    """Pieces with a space for each word mark, their ids and scores, and the ids of the 256 bytes."""

    pieces: dict[str, tuple[int, float]]
    bytes: tuple[int, ...]
    unknown: float  # score of a byte that stands for part of an unknown character


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model with byte fallback; the default lies in the folder TOKENIZER_DIR names.

    Scores of unigram models are log-probabilities and taken as they are. Those
    of BPE models are only the order of merges, so a piece gets the
    log-probability that Zipf's law gives its place in that order.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    size = model.get_piece_size()
    by_value = {model.id_to_piece(i): i for i in range(size) if model.is_byte(i)}
    if len(by_value) < 256:
        raise ValueError("the model has no byte fallback, so it can't encode every text")
    usual = [i for i in range(size)
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in usual]
    if all(score == int(score) for score in scores):
        total = math.log(sum(1 / rank for rank in range(1, len(usual) + 1)))
        scores = [-math.log(rank) - total for rank in range(1, len(usual) + 1)]
    pieces = {model.id_to_piece(i).replace("▁", " "): (i, score) for i, score in zip(usual, scores)}
    return PieceModel(pieces, tuple(by_value[f"<0x{b:02X}>"] for b in range(256)), min(scores) - 10)


class _Forward(dict):
    """Forward Viterbi over texts' parts: for each part its best score, the second best one's gap to it, and the best ids.

    Words recur, so a part that was seen before is only looked up.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        # By piece, and None for ends of pieces that are none themselves; a missing text ends no piece.
        self.ends = {piece[k:]: None for piece in model.pieces for k in range(1, len(piece))}
        self.ends.update((piece, (score, array("i", [i]).tobytes())) for piece, (i, score) in model.pieces.items())

    def spelt(self, character: str) -> tuple[float, bytes]:
        """A character that is no piece, in bytes."""
        data = character.encode("utf-8", "replace")
        return self.model.unknown * len(data), array("i", [self.model.bytes[b] for b in data]).tobytes()

    def lattice(self, part: str, known=None) -> tuple[list[float], float, bytes]:
        """Best score of every beginning of the part; gap to the second best score and best ids of the whole.

        `known` holds the lists of scores, second scores and last pieces of a
        beginning of the part, and is brought up to the whole part.
        """
        scores, seconds, back = known or ([0.0], [-_INFINITY], [None])
        find = self.ends.get
        for end in range(len(scores), len(part) + 1):
            best = second = -_INFINITY
            way = None
            for start in range(end - 1, -1, -1):
                found = find(part[start:end], False)
                if not found:
                    if start == end - 1:
                        found = self.spelt(part[start])
                    elif found is None:
                        continue
                    else:
                        break
                gain, piece = found
                score = scores[start] + gain
                if score > best:
                    other = seconds[start] + gain
                    second = best if best > other else other
                    best, way = score, (start, piece)
                elif score > second:
                    second = score
            scores.append(best)
            seconds.append(second)
            back.append(way)
        ids, at = [], len(part)
        while at:
            at, piece = back[at]
            ids.append(piece)
        ids.reverse()
        return scores, scores[-1] - seconds[-1], b"".join(ids)

    def learn(self, parts: set[str]) -> None:
        """Work out new parts in alphabetical order, so that each takes over the beginning it shares with the last one."""
        known, last = ([0.0], [-_INFINITY], [None]), ""
        for part in sorted(part for part in parts if len(part) <= LONGEST_REMEMBERED and part not in self):
            shared = 0
            for a, b in zip(last, part):
                if a != b:
                    break
                shared += 1
            for values in known:
                del values[shared + 1:]
            scores, gap, ids = self.lattice(part, known)
            self[part] = scores[-1], gap, ids
            last = part

    def pieces_before(self, part: str, end: int):
        """(start, score, ids) of every piece that ends there, the shortest first."""
        for start in range(end - 1, -1, -1):
            piece = self.ends.get(part[start:end], False)
            if not piece and start == end - 1:
                piece = self.spelt(part[start])
            if piece is False:
                break
            if piece:
                yield start, *piece

    def __missing__(self, part: str) -> tuple[float, float, bytes]:
        scores, gap, ids = self.lattice(part)
        return scores[-1], gap, ids


class Segmenter:
    """Finds the best segmentations of texts; remembers the parts that it has seen."""

    def __init__(self, model: PieceModel):
        self.separable = all(_PART.fullmatch(piece) for piece in model.pieces)
        self.forward = _Forward(model)

    def n_best(self, part: str, n: int) -> list[tuple[bytes, float]]:
        """The n best segmentations of a part, by A* from its end to its start.

        Ways from a place to the end leave the queue in the order of their scores,
        so no more than the first n of each place can be part of a result.
        """
        ahead = self.forward.lattice(part)[0]
        order, found, left = 0, [], [0] * (len(part) + 1)
        queue = [(-ahead[-1], 0, len(part), 0.0, None)]
        while queue and len(found) < n:
            _, _, at, score, way = heapq.heappop(queue)
            left[at] += 1
            if at == 0:
                ids = []
                while way:
                    piece, way = way
                    ids.append(piece)
                found.append((b"".join(ids), score))
            elif left[at] <= n:
                for start, gain, piece in self.forward.pieces_before(part, at):
                    order += 1
                    heapq.heappush(queue, (-(score + gain + ahead[start]), order, start, score + gain, (piece, way)))
        return found

    def segment_all(self, texts: Iterable[str | None], n: int):
        """The n best segmentations of each text in turn, None for a null text."""
        group, size = [], 0
        for text in texts:
            group.append(self.split(text) if text else text)
            size += len(text or "")
            if size > GROUPED:
                yield from self._segment_group(group, n)
                group, size = [], 0
        yield from self._segment_group(group, n)

    def _segment_group(self, group: list, n: int):
        if len(self.forward) > REMEMBERED:
            self.forward.clear()
        self.forward.learn(set().union(*filter(None, group)))
        for parts in group:
            yield None if parts is None else self.combine(parts, n)

    def split(self, text: str) -> list[str]:
        return _PART.findall(" " + text) if self.separable else [" " + text]

    def segment(self, text: str, n: int) -> list[tuple[bytes, float]]:
        """The n best segmentations of one text."""
        return next(self.segment_all([text], n))

    def combine(self, parts: list[str] | str, n: int) -> list[tuple[bytes, float]]:
        """(ids as 32-bit integers, score) of the n best segmentations of a text's parts, the best first."""
        if not parts:
            return [(b"", 0.0)]
        scores, gaps, ids = map(list, zip(*map(self.forward.__getitem__, parts)))
        total = math.fsum(scores)
        results = [(b"".join(ids), total)]
        if n == 1:
            return results
        # Any of the n best differs from the best only in parts among the n - 1 of the smallest gaps.
        open_parts = [at for _, at in heapq.nsmallest(n - 1, zip(gaps, range(len(gaps)))) if gaps[at] < _INFINITY]
        options = [self.n_best(parts[at], n) for at in open_parts]
        for at, option in zip(open_parts, options):  # of equally good ones, take the same best as the search
            ids[at] = option[0][0]
        results = [(b"".join(ids), total)]
        start = (0,) * len(options)
        queue, seen = [(0.0, start)], {start}
        while queue and len(results) <= n:
            loss, chosen = heapq.heappop(queue)
            if any(chosen):
                changed = ids.copy()
                for at, option, k in zip(open_parts, options, chosen):
                    changed[at] = option[k][0]
                results.append((b"".join(changed), total - loss))
            for i, k in enumerate(chosen):
                following = (*chosen[:i], k + 1, *chosen[i + 1:])
                if k + 1 < len(options[i]) and following not in seen:
                    seen.add(following)
                    heapq.heappush(queue, (loss + options[i][k][1] - options[i][k + 1][1], following))
        return results[:n]


def encode_n_best(docs: DataFrame, model: PieceModel, n: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Rows (id, rank, score, ids, intact): the n best segmentations of every whole text, fewer if it has fewer.

    Texts are encoded as they are, each with a space put before it, which
    decoding takes away. An empty text has one segmentation without pieces; a
    null text has one row with null score and ids. The best segmentation is
    decoded again, and `intact` tells whether that gives the text unchanged; it
    is null for null texts and further segmentations.
    """
    content = _contents(model)

    def encode(batches):
        segmenter = Segmenter(model)
        for batch in batches:
            rows, ranks, scores, pieces, intact, missing = [], [], [], [], [], []
            texts = batch.column("text").to_pylist()
            for row, (text, found) in enumerate(zip(texts, segmenter.segment_all(texts, n))):
                for rank, (ids, score) in enumerate(found or [(b"", None)], 1):
                    rows.append(row)
                    ranks.append(rank)
                    scores.append(score)
                    pieces.append(ids)
                    intact.append(_spell(array("i", ids), content) == text if rank == 1 and text is not None else None)
                    missing.append(text is None)
                if sum(map(len, pieces[-n:])) > 1 << 22 or len(pieces) >= 2000:
                    yield _rows(batch, rows, ranks, scores, pieces, intact, missing)
                    rows, ranks, scores, pieces, intact, missing = [], [], [], [], [], []
            if rows:
                yield _rows(batch, rows, ranks, scores, pieces, intact, missing)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(thrifty(encode), f"id {kind}, rank int, score double, ids array<int>, intact boolean")
            .withColumnRenamed("id", id_col))


def _rows(batch, rows, ranks, scores, pieces, intact, missing) -> pa.RecordBatch:
    ends = np.cumsum([0, *(len(p) // 4 for p in pieces)]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(pieces), dtype=np.int32))
    lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array(missing))
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(pa.array(rows)), pa.array(ranks, pa.int32()), pa.array(scores, pa.float64()), lists,
         pa.array(intact, pa.bool_())],
        names=["id", "rank", "score", "ids", "intact"])


def _contents(model: PieceModel) -> list[bytes]:
    """The bytes that each id stands for."""
    content = [b""] * (1 + max([*model.bytes, *(i for i, _ in model.pieces.values())]))
    for piece, (i, _) in model.pieces.items():
        content[i] = piece.encode()
    for value, i in enumerate(model.bytes):
        content[i] = bytes([value])
    return content


def _spell(ids, content: list[bytes]) -> str:
    """The text that was encoded as these ids."""
    return b"".join(map(content.__getitem__, ids))[1:].decode("utf-8", "replace")


def decode(rows: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """`rows` plus the text that the ids stand for, exactly as it was encoded; null ids give null."""
    content = _contents(model)

    def join(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ids: None if ids is None else _spell(ids, content))

    return rows.withColumn(text_col, F.pandas_udf(join, "string")(F.col(ids_col)))
