"""Resampling, fill-in-middle examples and word tokens, against brute force on small made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import queries
from churnlens.llm.fill_middle import FillMiddle, fill_in_middle, restored_text
from churnlens.llm.importance import bracket_cutoff, checksums, draw_highest
from churnlens.llm.word_bpe import VOCABULARY_FILE, decode_words, encode_words, load_vocabulary

DOCS = "doc_id bigint, text string"
ODD_TEXTS = [None, "", " ", "?!", "a", "\n\n", "\n", "Straße ▁ 漢字 \U0001F600\nÉé\r\nno end", "x" * 70_000, "one two\n" * 20_000,
             "half a <P> mark", "<", "<S", "x" * 64 + " " + "y" * 65 + " é" + "z" * 63]


def write_tables(spark, folder, texts, items=()):
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    docs.withColumn("h0", F.lit("clashes")).withColumn("weight", F.lit(None).cast("int")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def hashes(i):
    digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts(seed, count):
    rng = random.Random(seed)
    words = ["tax", "Sea", "Zug", "été", "x1", "漢字", "over", "the"]
    return [rng.choice(["", "\n"]).join(rng.choice(words) + rng.choice([" ", "\n", ". "]) for _ in range(rng.randint(0, 60)))
            for _ in range(count)]


def test_resampling_equals_brute_force(spark, scratch_dir):
    texts, items = ODD_TEXTS + made_up_texts(1, 400), [*made_up_texts(2, 9), None, ""]
    write_tables(spark, scratch_dir, texts, items)

    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    found = [features(t) for t in texts]
    source, target = Counter(b for _, f in found for b in f), Counter(b for t in items for b in features(t)[1])
    all_source, all_target = source.total(), target.total()
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (all_source + 10000) / ((source[b] + 1) * (all_target + 10000))))
            for b in source}
    expected = []
    for i, (_, f) in enumerate(found):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        noise = math.floor(-1000 * math.log(-math.log((hashes(i)[0] + 0.5) / 4294967296)))
        expected.append((i, len(f), weight, weight + noise))
    drawable = sorted((-score, i) for (i, _, _, score), (n, _) in zip(expected, found) if n >= 20)
    rank = {i: k for k, (_, i) in enumerate(drawable[:len(drawable) // 4], 1)}
    assert len(rank) > 50
    rows = queries.documents_like_benchmark(spark, scratch_dir).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [(*row, rank.get(row[0])) for row in expected]


def test_resampling_of_empty_tables(spark, scratch_dir):
    write_tables(spark, scratch_dir, [])
    assert queries.documents_like_benchmark(spark, scratch_dir).count() == 0


@pytest.mark.parametrize("scores", [list(range(3000)), [5] * 3000, [1] * 2990 + [9] * 10, [k % 7 for k in range(3000)]])
def test_the_cutoff_is_found_between_exact_counts(spark, scores):
    random.Random(4).shuffle(scores)
    rows = spark.createDataFrame(list(enumerate(scores)), "id int, score int")
    ranked = sorted(range(3000), key=lambda i: (-scores[i], i))
    for wanted in (0, 1, 10, 750, 3000):
        drawn = draw_highest(rows, wanted, 3000, "score", ["id"])
        assert {r["id"] for r in drawn.collect()} == set(ranked[:wanted])
    low, high, above = bracket_cutoff(rows, 750, 3000, "score")
    assert low <= scores[ranked[749]] <= high and above == sum(s > high for s in scores)


def test_checksums_go_on_from_earlier_ones():
    data = np.frombuffer(b"one word, " + b"w" * 100, np.uint8)
    starts, ends = np.array([0, 4, 10, 3]), np.array([3, 8, 110, 3])
    before = np.array([0, zlib.crc32(b"x"), zlib.crc32(b"y"), 0], np.uint32)
    assert checksums(data, starts, ends, before).tolist() == [
        zlib.crc32(bytes(data[a:b]), int(c)) for a, b, c in zip(starts, ends, before)]


def test_fill_in_middle_equals_brute_force(spark, scratch_dir):
    texts = ODD_TEXTS + made_up_texts(3, 200)
    write_tables(spark, scratch_dir, texts)
    expected = []
    for i, text in enumerate(texts):
        text, h = text or "", hashes(i)
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or re.search("<[PSM]>", text):
            expected.append((i, len(lines), "plain", None, None, sha(text), sha(text)))
            continue
        form = "spm" if h[3] % 100 < 50 else "psm"
        output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
        expected.append((i, len(lines), form, len(prefix), len(middle), sha(output), sha(text)))
    assert {row[2] for row in expected} == {"plain", "spm", "psm"}
    assert sorted(map(tuple, queries.fill_middle_examples(spark, scratch_dir).collect())) == expected


def test_fill_in_middle_between_characters(spark):
    texts = ODD_TEXTS + made_up_texts(4, 100)
    rule = FillMiddle(unit="character", rate=60, seed=3, prefix_mark="[pre]", suffix_mark="[suf]", middle_mark="[mid]")
    rows = (fill_in_middle(spark.createDataFrame(list(enumerate(texts)), DOCS), rule)
            .withColumn("text", restored_text(rule)).collect())
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["text"] == text and row["n_units"] == len(text)
        if row["form"] != "plain":
            start = row["prefix_chars"]
            assert row["output"].endswith("[mid]" + text[start:start + row["middle_chars"]])
    assert 40 < sum(row["form"] == "plain" for row in rows) < 80
    with pytest.raises(ValueError):
        FillMiddle(prefix_mark="aba")


def test_word_tokens_equal_the_library(spark, scratch_dir):
    rng = random.Random(5)
    # Texts made up of what is easily split or lower-cased differently.
    parts = [*"aabcdest  'sSΣσΑİſé̈‍\x85\x1c\x0b\n\t09½²?!._<|>漢🙂🏽ß", "<|endoftext|>", "<|startoftext|>", "The", "ing", "'ll"]
    texts = (ODD_TEXTS + made_up_texts(5, 50) + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(2000)]
             + ["".join(rng.choices("aehinorst", k=rng.randint(1, 30))) for _ in range(2000)] + ["a" * n for n in range(50)])
    write_tables(spark, scratch_dir, texts)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    expected = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         sha(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.document_word_tokens(spark, scratch_dir).collect())) == expected


def test_word_tokens_of_odd_rows(spark):
    vocabulary = load_vocabulary()
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, None)], DOCS).withColumn("ids", F.lit("clashes"))
    rows = decode_words(encode_words(docs, vocabulary), vocabulary).collect()
    assert sorted((str(r["doc_id"]), len(r["ids"]), r["text"]) for r in rows) == [("1", 0, ""), ("1", 4, "a</w>"), ("None", 4, "a</w>")]
    assert encode_words(docs.limit(0), vocabulary).count() == 0
    nothing = spark.createDataFrame([(None,)], "ids binary")
    assert decode_words(nothing, vocabulary).first()["text"] is None
