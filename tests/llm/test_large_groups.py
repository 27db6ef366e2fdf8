"""Operators on inputs that grow badly: large groups of near copies, many languages, long runs of one letter."""

import random

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.jaccard_join import JaccardJoin, compare_blocks, hash_factors, least_matches, similar_documents
from churnlens.llm.language_id import identify_language, learn_languages
from churnlens.llm.segmentation import Segmenter, load_pieces
from churnlens.llm.words import WordHasher, shingle_sets


def near_copies(count, words, seed=1):
    """Copies of one text with one or two words changed, made up for the test."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(words)]
    texts = []
    for i in range(count):
        copy = list(base)
        for place in rng.sample(range(words), rng.randint(1, 2)):
            copy[place] = f"v{i}"
        texts.append(" ".join(copy))
    return texts


def links_by_brute_force(texts, copies):
    sets = shingle_sets(*WordHasher().hash_texts(texts))
    names = {s: k for k, s in enumerate(np.unique(np.concatenate(sets)).tolist())}
    held = np.zeros((len(texts), len(names)), dtype=np.float32)
    for row, s in enumerate(sets):
        held[row, [names[x] for x in s.tolist()]] = 1
    shared, sizes = held @ held.T, held.sum(axis=1)
    similar = shared >= 0.8 * (sizes[:, None] + sizes[None, :] - shared) - 1e-4
    np.fill_diagonal(similar, False)
    return similar @ copies, similar


def test_a_pivot_settles_most_pairs_of_a_large_group():
    texts = near_copies(2000, 150)
    join, copies = JaccardJoin(), np.arange(2000) % 3 + 1
    limits = [(c, least_matches(c, join.threshold, join.tolerance)) for c in range(join.step, join.hashes + 1, join.step)]
    expected, similar = links_by_brute_force(texts, copies)
    assert 0.3 < similar.mean() < 0.9

    def compare(first, within):
        return compare_blocks(texts, first, within, copies, join, limits, WordHasher(), hash_factors(join.hashes))

    links, roots, compared = compare(np.full(2000, True), True)
    assert (links == expected).all() and set(roots) == {0}
    assert compared < 0.3 * 2000 * 1999 / 2
    first = np.arange(2000) % 2 == 0
    links, roots, compared = compare(first, False)
    assert (links == (similar & (first[:, None] != first[None, :])) @ copies).all() and set(roots) == {0}
    assert compared < 0.3 * 1000 * 1000


def test_a_group_of_near_copies_is_joined_whole(spark):
    texts = near_copies(700, 60, seed=2) + near_copies(5, 4, seed=3)
    expected, _ = links_by_brute_force(texts, np.ones(705, dtype=int))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = sorted(similar_documents(docs).collect())
    assert [r["n_links"] for r in rows] == expected.tolist()


def test_components_of_repeated_edges_and_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100), (200, 201), (201, 200), (200, 201), (None, 7)]
    found = connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **{i: 0 for i in range(61)}, 100: 100, 200: 200, 201: 200}


def test_every_language_is_learned_however_many(spark):
    rng = random.Random(6)
    rows = []
    for lang in range(1001):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)]  # made up
        rows += [(2 * lang + k, f"l{lang}", " ".join(rng.choices(words, k=60))) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(4)
    languages = learn_languages(docs.filter("doc_id % 2 = 0"))
    assert len(languages) == 1001
    asked = docs.filter("doc_id % 2 = 1 AND doc_id < 100")
    assert identify_language(asked, languages).filter(F.col("best_lang") == F.col("lang")).count() == 50


def test_runs_of_one_letter_are_segmented():
    model = load_pieces()
    segmenter = Segmenter(model)

    def every(text):
        if not text:
            return [0.0]
        return [model.pieces[text[:k]][1] + rest for k in range(1, len(text) + 1) if text[:k] in model.pieces
                for rest in every(text[k:])]

    for letter in "xaA-":
        for length in [*range(1, 60), 800, 1000, 1500, 2000, 5000]:
            found = segmenter.segment(letter * length, 3)
            scores = [score for _, score in found]
            assert np.diff(scores).max(initial=0) < 1e-6 and len({ids for ids, _ in found}) == len(found)
            if length < 12:
                assert np.allclose(scores, sorted(every(" " + letter * length), reverse=True)[:3])
