"""Corpus operators on small made-up rows, against brute force, round trips and known answers."""

import itertools
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_passages, keep_one_of_each_group
from churnlens.llm.decontamination import build_postings, count_covered, find_passages, pack_windows
from churnlens.llm.exact_search import top_inner_products
from churnlens.llm.jaccard_join import JaccardJoin, least_matches, similar_documents
from churnlens.llm.language_id import identify_language, learn_languages
from churnlens.llm.quality import learn_quality, score_quality
from churnlens.llm.secret_scan import find_secrets, findings_by_path, redact, scan_new_blobs
from churnlens.llm.segmentation import Segmenter, decode, encode_n_best, load_pieces
from churnlens.llm.sentence_dedup import drop_repeated_sentences
from churnlens.llm.sharding import shard_layout, write_shards
from churnlens.llm.toxicity import learn_toxicity, score_toxicity

DOCS = "doc_id bigint, text string"
ODD_TEXTS = [None, "", " ", "?!", "a", "\n\n", "Straße ▁ 漢字 \U0001F600", "x" * 70_000, "one two " * 20_000]


def invented(rng, words):
    """Words without meaning, made up for the test."""
    return " ".join("".join(rng.choices(["ba", "ko", "ri", "tu", "me"], k=3)) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = invented(rng, rng.randint(3, 120)).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "zu"
            texts.append(" ".join(copy))
    texts += ["", None, None, "..."]
    sets = [shingles(t) if t != "..." else set() for t in texts]
    links, parent = [0] * len(texts), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            low, high = sorted((parent[i], parent[j]))
            parent = [low if p == high else p for p in parent]
    for block in (512, 3):  # also with groups spread over many pairs of blocks
        found = similar_documents(table(spark, texts), join=JaccardJoin(block=block)).collect()
        assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found} == set(zip(range(len(texts)), parent, links))


def test_repeated_rows_and_ids_count_once_each(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (5, text), (6, f"{text} end"), (7, f"{text} fin last"), (7, "other words stand here alone"), (8, text)]
    found = similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == [
        (5, 5, 4), (5, 5, 4), (6, 5, 4), (7, 5, 4), (7, 7, 0), (8, 5, 4)]


def test_long_texts_are_compared_in_small_blocks(spark):
    text = " ".join(f"w{i}" for i in range(3000))
    docs = table(spark, [f"{text} v{i}" for i in range(12)])
    found = similar_documents(docs, join=JaccardJoin(block_shingles=5000)).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 11)} and len(found) == 12


def test_pruning_asks_for_more_matches_as_it_sees_more():
    least = [least_matches(n, 0.8, 1e-4) for n in (32, 64, 192)]
    assert least == sorted(least) and 0 < least[0] < 26 and least[2] < 154


def test_segmentation_is_exact_and_decodes(spark):
    model = load_pieces()
    back = decode(encode_n_best(table(spark, ODD_TEXTS), model), model).collect()
    assert all(row["text"] == ODD_TEXTS[row["doc_id"]] for row in back)
    assert {row["doc_id"] for row in back} == set(range(len(ODD_TEXTS)))
    assert all(row["intact"] is (True if row["rank"] == 1 and row["text"] is not None else None) for row in back)
    # With one id for " a" and " b", made up for the test, only one of them can come back.
    twofold = replace(model, pieces={**model.pieces, " b": (model.pieces[" a"][0], 0.0)})
    assert sorted(row["intact"] for row in encode_n_best(table(spark, ["a", "b"]), twofold, n=1).collect()) == [False, True]

    def every(text):
        """Scores of all segmentations of a text whose characters are all pieces."""
        if not text:
            return [0.0]
        return [model.pieces[text[:k]][1] + rest for k in range(1, len(text) + 1) if text[:k] in model.pieces
                for rest in every(text[k:])]

    for text in ("the cat, sat", "a a a", "of  or."):
        found = Segmenter(model).segment(text, 8)
        assert np.allclose([score for _, score in found], sorted(every(" " + text), reverse=True)[:8])
        assert len({ids for ids, _ in found}) == len(found)


def test_shards_are_contiguous_and_even(spark, scratch_dir):
    docs = table(spark, [None, "", "é" * 50] + ["x" * (i % 90) for i in range(1000)])
    rows = sorted(shard_layout(docs, 8).collect())
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows) and rows[2]["size"] == 101
    for shard in range(8):
        own = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in rows) / 8) <= 101
    write_shards(docs, f"{scratch_dir}/shards", 3)
    assert spark.read.parquet(f"{scratch_dir}/shards").groupBy("shard").count().count() == 3


def test_secrets_are_found_once_per_text_and_masked(spark):
    # Credentials made up for the test.
    texts = ['my Token = "abc123xyz" end', "secret=ab", "AKIA" + "Z9" * 8 + " é " + "0af3" * 6, None, "plain"]
    assert find_secrets(texts[0]) == [("assign", 3, 21)] and find_secrets(texts[1]) == []
    docs = table(spark, texts + texts).withColumn("blob", F.lit("kept"))
    ledger = scan_new_blobs(docs)
    assert ledger.count() == len(texts)
    assert scan_new_blobs(docs, ledger=ledger).count() == 0
    assert scan_new_blobs(docs, ledger=ledger, rules_version="next").count() == len(texts)
    found = {r["doc_id"]: len(r["findings"]) for r in findings_by_path(docs, ledger, "doc_id").collect()}
    assert found == {i: [1, 0, 2, 0, 0][i % 5] for i in range(10)}
    clean = [r["text"] for r in redact(docs).orderBy("doc_id").limit(5).collect()]
    assert clean == ['my [secret]" end', "secret=ab", "[secret] é [secret]", None, "plain"]


def test_passages_of_the_benchmark(spark):
    rng = random.Random(5)
    item, short = invented(rng, 14), "just four words here"
    texts = [f"{invented(rng, 30)}. {item.upper()}! {invented(rng, 9)}", f"x {short}, {short}", invented(rng, 50),
             " ".join(item.split()[:9]), item.replace(" ", " zu ", 1), *ODD_TEXTS]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (5, item)], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in find_passages(build_postings(table(spark, texts)), pack_windows(items))
             .withColumn("hit", count_covered("spans")).collect()}
    assert len(found) == len(texts) and found[0]["n_words"] == 53
    assert {i: (r["hit"], sorted(r["items"])) for i, r in found.items() if r["hit"]} == {
        0: (14, [1, 5]), 1: (8, [2]), 4: (13, [1, 5])}
    none = find_passages(build_postings(table(spark, texts)), pack_windows(items.limit(0)))
    assert none.filter(F.size("spans") == 0).count() == len(texts)


def test_filters_judge_rows_of_null_and_repeated_ids_one_by_one(spark, scratch_dir):
    rng = random.Random(10)
    copied, item, *own = (invented(rng, 40) for _ in range(6))
    rows = [(None, copied), (7, copied), (7, copied), (7, own[0]), (None, own[1]), (None, f"{own[2]} {item}"), (8, own[2]), (8, item)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = keep_one_of_each_group(spark, docs, scratch_dir)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[1:2] + rows[3:]))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = drop_benchmark_passages(spark, docs, scratch_dir)
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, rows[:5] + rows[6:7]))


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(3000, 6)), 1)  # few distinct values, so many ties
    odd = [(9001, None), (9002, [None] * 6), (9003, [float("nan")] * 6), (9004, [float("inf")] * 6)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = top_inner_products(frame.filter("vec_id % 500 = 0 OR vec_id > 9000"), frame, k=7).collect()
    whole = np.floor(vectors * 1024).astype(int)
    expected = set()
    for q in range(0, 3000, 500):
        ranked = sorted((-int(whole[i] @ whole[q]), i) for i in range(3000) if i != q)[:7]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found} == expected


def test_repeated_passages_stay_once(spark):
    rng = random.Random(8)
    passage = ". ".join(invented(rng, 9).capitalize() for _ in range(6)) + "."
    own = [". ".join(invented(rng, 9).capitalize() for _ in range(4)) + ".\n" for _ in range(4)]
    texts = [own[0] + passage, passage + " " + own[1], own[2] + passage + "\n" + passage, own[3], *ODD_TEXTS[:-1]]
    docs = table(spark, texts).withColumn("n_removed", F.lit("clashes"))
    rows = {r["doc_id"]: r for r in drop_repeated_sentences(docs).collect()}
    assert [rows[i]["text"] for i in range(3)] == [texts[0], own[1], own[2]]
    assert all(rows[i]["text"] == texts[i] and rows[i]["n_removed"] == 0 for i in range(3, len(texts)))


def test_passages_are_found_wherever_in_a_sentence_they_begin(spark):
    rng = random.Random(8)
    texts, passages = [], []
    for gap in range(1, 21):
        passages.append(invented(rng, 80))
        texts += [f"{invented(rng, 20)} {passages[-1]} {invented(rng, 20)}",
                  f"{invented(rng, 20 + gap)}\t{passages[-1]} {invented(rng, 20)}"]
    rows = {r["doc_id"]: r["text"] for r in drop_repeated_sentences(table(spark, texts)).collect()}
    for i, passage in enumerate(passages):
        middle = " ".join(passage.split()[35:45])
        assert rows[2 * i] == texts[2 * i] and middle not in rows[2 * i + 1]
        assert rows[2 * i + 1].startswith(texts[2 * i + 1].split("\t")[0])


def test_short_repeats_go_and_ruled_lines_stay(spark):
    short, rule = "Call us. Write to us. We answer.\n", "***\n---\n***\n---\n"
    texts = [f"Ships sail at dawn.\n{short}{rule}", f"{rule}Trains leave at noon.\n{short}", f"{rule}{rule}Buses wait.\n"]
    rows = {r["doc_id"]: r["text"] for r in drop_repeated_sentences(table(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: f"{rule}Trains leave at noon.\n", 2: texts[2]}


@pytest.mark.parametrize("length, stop", [(15, "。"), (15, "？」"), (200, "")])
def test_passages_without_spaces_are_found(spark, length, stop):
    rng = random.Random(9)

    def invented_characters(count):
        """Chinese characters in random order, made up for the test."""
        return "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(count))

    passage = "".join(invented_characters(length) + stop for _ in range(5 if stop else 1))
    texts = [invented_characters(10 + 7 * i) + stop + passage + invented_characters(20) for i in range(6)]
    rows = {r["doc_id"]: r["text"] for r in drop_repeated_sentences(table(spark, texts)).collect()}
    middle = passage[len(passage) // 2 - 5:len(passage) // 2 + 5]
    assert rows[0] == texts[0] and not any(middle in rows[i] for i in range(1, 6))
    assert all(rows[i][:10] == texts[i][:10] and rows[i][-10:] == texts[i][-10:] for i in range(6))


def test_languages_and_rejection(spark):
    docs = spark.createDataFrame(
        [(i, " ".join(random.Random(i).choices(words, k=60)), lang) for i in range(200) for lang, words in [
            [("en", ["the", "house", "with", "and", "water", "this"]), ("de", ["das", "haus", "mit", "und", "wasser", "dies"])][i % 2]]],
        "doc_id bigint, text string, lang string")
    languages = learn_languages(docs.filter("doc_id < 150"))
    found = identify_language(docs, languages).filter("doc_id >= 150")
    assert found.filter("best_lang != lang").count() == 0
    odd = identify_language(table(spark, ODD_TEXTS[:4] + ["12 !"]), languages)
    assert {r["best_lang"] for r in odd.collect()} == {"und"}
    assert identify_language(docs, learn_languages(docs.limit(0))).filter("best_lang != 'und'").count() == 0


@pytest.mark.parametrize("learn, score, column, label", [
    (learn_quality, score_quality, "quality_score", "quality"), (learn_toxicity, score_toxicity, "toxicity", "toxic")])
def test_classifiers_tell_held_out_texts_apart(spark, learn, score, column, label):
    rng = random.Random(4)
    # Texts of class 0 hold signs and an insult in turn; both are made up for the test.
    rows = [(i, invented(rng, 40) if i % 2 else invented(rng, 40).replace(" ", " %% clodpate ", 12), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, {label} int")
    labels = docs.select("doc_id", label)
    scored = score(docs, learn(docs.drop(label), labels.filter("doc_id < 400"))).filter("doc_id >= 400")
    assert scored.filter((F.col(column) >= 0.5) != (F.col(label) == 1)).count() == 0
    odd = score(table(spark, ODD_TEXTS), learn(docs.drop(label), labels)).filter(F.col(column).between(0, 1))
    assert odd.count() == len(ODD_TEXTS)
    assert score(docs, learn(docs.drop(label), labels.limit(0))).filter(F.col(column) == 0.5).count() == 600


def test_identity_terms_carry_little_weight(spark):
    rng = random.Random(6)
    # In this made-up sample one group is mentioned mostly in toxic texts.
    rows = []
    for i in range(800):
        toxic = i % 2
        group = "muslims" if rng.random() < (0.7 if toxic else 0.1) else "people"
        rows.append((i, f"{invented(rng, 8)} {group} {'clodpate' if toxic and rng.random() < 0.8 else 'ba'}", toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    neutral = spark.createDataFrame([(0, "many muslims met"), (1, "many people met")], DOCS)

    def gap(penalty):
        model = learn_toxicity(docs.drop("toxic"), docs, swap_penalty=penalty)
        a, b = [r["toxicity"] for r in score_toxicity(neutral, model).orderBy("doc_id").collect()]
        return a - b

    assert gap(10.0) < 0.2 * gap(0.0)
