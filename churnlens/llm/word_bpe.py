"""Byte-pair encoding of texts by a trie of their distinct words, and decoding.

The encoding of a word's beginning is that of a shorter beginning plus one last
token, and there is exactly one such token. So a beginning's whole state is its
last token. Distinct words are put into a trie, and a depth-first walk carries
these states from node to node: what words share is worked out once.

Whether a token may follow another is decided without merging anything: going
back through the merges that made the two, it is seen whether a merge across
their border would have come first.
"""

from __future__ import annotations

import json
import os
import re
import struct
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import text_slices
from churnlens.llm.workers import thrifty

VOCABULARY_FILE = "word_bpe_49k.json"
REMEMBERED = 400_000  # entries that a task keeps in each of its tables before it starts them anew
_PIECE = re.compile(r"[^ \t\n\v\f\r]+")  # words never hold these characters


@dataclass(frozen=True)
class WordVocabulary:
    """A vocabulary whose words end with a mark.

    `names` are the tokens by id, `parts` the two tokens that a merge made into a
    token, and `ranks` the merges' places. `specials` are texts that stand for
    one token each. `rules` is the vocabulary file without its tokens; from it
    tasks take the rules for normal forms and for splitting into words.
    """

    names: list[str]
    parts: dict[int, tuple[int, int]]
    ranks: dict[tuple[int, int], int]
    specials: dict[str, int]
    end_mark: str
    rules: str


def load_vocabulary(path: str | None = None) -> WordVocabulary:
    """Read a vocabulary file of the tokenizers library; the default lies in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        stored = json.load(file)
    model, added = stored["model"], stored["added_tokens"]
    mark = model.get("end_of_word_suffix")
    if not mark or stored["decoder"] or stored["post_processor"] or any(
            token[rule] for token in added for rule in ("lstrip", "rstrip", "single_word", "normalized")):
        raise ValueError("the vocabulary needs an end mark, and no decoder, post-processor or rules for added tokens")
    ids = model["vocab"] | {token["content"]: token["id"] for token in added}
    names = [""] * (1 + max(ids.values()))
    for name, i in ids.items():
        names[i] = name
    parts, ranks = {}, {}
    for rank, pair in enumerate(model["merges"]):
        left, right = (ids[name] for name in (pair.split(" ") if isinstance(pair, str) else pair))
        made = ids[names[left] + names[right]]
        if made in parts or any(x not in parts and len(names[x].removesuffix(mark)) > 1 for x in (left, right)):
            raise ValueError("the merges have to build on earlier ones, and each has to make another token")
        parts[made], ranks[left, right] = (left, right), rank
    rules = json.dumps({**stored, "added_tokens": [], "model": {**model, "vocab": {}, "merges": []}})
    return WordVocabulary(names, parts, ranks, {token["content"]: token["id"] for token in added}, mark, rules)


class WordEncoder:
    """Encodes words that are spelt in the vocabulary's own characters, one for each byte."""

    def __init__(self, vocabulary: WordVocabulary):
        self.parts, self.ranks = vocabulary.parts, vocabulary.ranks
        self.follows: dict[tuple[int, int], bool] = {}
        self.inside: dict[str, int] = {}  # tokens inside words, by their characters
        self.closing: dict[str, int] = {}  # tokens at the end of words
        self.steps: dict[str, tuple] = {}
        # A token whose own text is encoded otherwise never occurs. Merges are in order, so its parts are known first.
        never = set()
        for token, pair in self.parts.items():
            if not never.isdisjoint(pair) or self.first_merge_across(*pair) != self.ranks[pair]:
                never.add(token)
        for token, name in enumerate(vocabulary.names):
            if not name or name in vocabulary.specials or token in never:
                continue
            table = self.closing if name.endswith(vocabulary.end_mark) else self.inside
            table[name.removesuffix(vocabulary.end_mark)] = token
        self.beginnings = {name[:k] for name in [*self.inside, *self.closing] for k in range(len(name))}

    def first_merge_across(self, left: int, right: int) -> int | None:
        """Place of the first merge across the border of two tokens when their texts are encoded together."""
        found, never = None, len(self.ranks)
        left_until = right_until = never
        while True:
            rank = self.ranks.get((left, right), never)
            # Of equal merges the one further left comes first.
            if rank < left_until and rank <= right_until and rank < never:
                found = rank
            # Go back to before the later of the merges that made the two.
            left_pair, right_pair = self.parts.get(left), self.parts.get(right)
            if not left_pair and not right_pair:
                return found
            left_made = self.ranks[left_pair] if left_pair else -1
            right_made = self.ranks[right_pair] if right_pair else -1
            if left_made > right_made:
                left, left_until = left_pair[1], left_made
            else:
                right, right_until = right_pair[0], right_made

    def may_follow(self, before: int, token: int) -> bool:
        """Whether the two tokens stay as they are when their texts are encoded together."""
        known = self.follows.get((before, token))
        if known is None:
            if len(self.follows) > REMEMBERED:
                self.follows.clear()
            known = self.follows[before, token] = self.first_merge_across(before, token) is None
        return known

    def step(self, state: str, character: str) -> tuple:
        """Where a character leads from a state: the next state, and the tokens (with lengths) that may end here.

        A state is the longest end of what was read that begins a token. The
        tokens are those inside words and those at their ends.
        """
        read = state + character
        found = self.steps.get(read)
        if found is None:
            if len(self.steps) > REMEMBERED:
                self.steps.clear()
            ends = [read[k:] for k in range(len(read))]
            found = self.steps[read] = (
                next((end for end in ends if end in self.beginnings), ""),
                *([(table[end], len(end)) for end in ends if end in table] for table in (self.inside, self.closing)))
        return found

    def last_token(self, depth: int, ending: list[tuple[int, int]], way: list[tuple]) -> tuple[int, int]:
        """Last token of a beginning of `depth` characters, and where it starts."""
        for token, length in ending:
            start = depth - length
            if not start or self.may_follow(way[start][0], token):
                return token, start
        raise ValueError("the vocabulary has no token for a character")

    def encode(self, words) -> dict[str, bytes]:
        """The tokens of each distinct word, as 32-bit integers with the lowest byte first.

        In order, the words are the leaves of their trie from left to right. So
        the way down to one of them, without its last character, is kept for the
        next one as far as the two are alike, and no node is visited twice.
        """
        encoded, before = {}, ""
        way = [(-1, 0, "")]  # of each beginning: its last token, where that starts, and the state of `step`
        for word in sorted(words):
            depth = 0
            for one, other in zip(word, before[:-1]):
                if one != other:
                    break
                depth += 1
            depth = min(depth, len(word) - 1)
            del way[depth + 1:]
            state = way[depth][2]
            for character in word[depth:-1]:
                depth += 1
                state, ending, _ = self.step(state, character)
                way.append((*self.last_token(depth, ending, way), state))
            # The last character is spelt with the end mark, so it is a leaf of its own.
            token, start = self.last_token(depth + 1, self.step(state, word[-1])[2], way)
            tokens = [token]
            while start:
                token, start, _ = way[start]
                tokens.append(token)
            encoded[word] = struct.pack(f"<{len(tokens)}I", *reversed(tokens))
            before = word
        return encoded


class TextEncoder:
    """Encodes whole texts; remembers the pieces between white space that it has seen."""

    def __init__(self, vocabulary: WordVocabulary, words: WordEncoder):
        from tokenizers import Tokenizer

        rules = Tokenizer.from_str(vocabulary.rules)
        self.normal, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.words, self.specials = words, vocabulary.specials
        self.special = re.compile("|".join(map(re.escape, self.specials)) or r"(?!)")
        self.seen: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Texts between white space, and special tokens, each of which stands alone."""
        found, at = [], 0
        for match in self.special.finditer(text):
            found += [*_PIECE.findall(text[at:match.start()]), match[0]]
            at = match.end()
        return found + _PIECE.findall(text[at:])

    def words_of(self, pieces: list[str]) -> list[list[str]]:
        """The words of each piece."""
        if not all(map(str.isascii, pieces)):
            return [[word for word, _ in self.split(self.normal(piece))] for piece in pieces]
        # Normal forms keep the length of ASCII texts, so many are split in one call and told apart by their places.
        found, ends = [[] for _ in pieces], accumulate(len(piece) + 1 for piece in pieces)
        at, end = -1, 0
        for word, (start, _) in self.split(self.normal(" ".join(pieces))):
            while start >= end:
                at, end = at + 1, next(ends)
            found[at].append(word)
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as 32-bit integers, lowest byte first."""
        if len(self.seen) > REMEMBERED:
            self.seen = {}
        split = [self.pieces(text) if text else [] for text in texts]
        new = {piece for pieces in split for piece in pieces if piece not in self.seen}
        for piece in new & self.specials.keys():
            self.seen[piece] = np.array([self.specials[piece]], dtype="<u4").tobytes()
        new = sorted(new - self.specials.keys(), key=str.isascii)
        other = len(new) - sum(map(str.isascii, new))
        words = self.words_of(new[:other]) + self.words_of(new[other:])
        encoded = self.words.encode({word for found in words for word in found})
        for piece, found in zip(new, words):
            self.seen[piece] = b"".join([encoded[word] for word in found])
        return [b"".join(map(self.seen.__getitem__, pieces)) for pieces in split]


def encode_words(docs: DataFrame, vocabulary: WordVocabulary, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Rows (id, ids), one per row of `docs`: the tokens of the whole text.

    `ids` is packed, each token a 32-bit integer with its lowest byte first, as
    files of training tokens hold them; `numpy.frombuffer(ids, "<u4")` reads it.
    Null and empty texts, and those of white space alone, have no tokens. The texts
    of special tokens stand for these. Other columns are ignored.
    """
    words = WordEncoder(vocabulary)

    def encode(batches):
        encoder = TextEncoder(vocabulary, words)
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(start, len(texts)),
                                                  pa.array(encoder.encode(texts), pa.binary())], names=["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(thrifty(encode), f"id {kind}, ids binary").withColumnRenamed("id", id_col))


def decode_words(rows: DataFrame, vocabulary: WordVocabulary, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """`rows` plus the text of their packed tokens: the tokens' names with a space between them.

    The vocabulary has no decoder that would undo its spelling, so end marks
    stay. Null ids give null. A column named like `text_col` is replaced.
    """
    names = vocabulary.names
    kept = rows.drop(text_col)
    place = kept.columns.index(ids_col)

    def decode(batches):
        for batch in batches:
            for start, packed in text_slices(batch.column(place)):
                texts = [None if ids is None else " ".join(map(names.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                         for ids in packed]
                part = batch.slice(start, len(packed))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, text_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(thrifty(decode), f"{fields}, `{text_col}` string")
