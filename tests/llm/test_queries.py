"""Whole corpus queries on small made-up tables, against brute force from the definitions of their columns."""

import hashlib
import random
import re
import zlib

import pytest

from churnlens.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def invented(rng, count):
    """Words without meaning, made up for the test."""
    return " ".join("".join(rng.choices(["ba", "ko", "ri", "tu", "É"], k=3)) for _ in range(count))


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_shards_equal_prefix_sums(spark, scratch_dir):
    rng = random.Random(1)
    texts = [None, ""] + [invented(rng, rng.randint(0, 40)) for _ in range(300)] + ["x" * 9000]
    write(spark, scratch_dir, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    data = [(text or "").encode() for text in texts]
    total, before, slots, expected = sum(len(d) + 1 for d in data), 0, [0] * 8, []
    for i, d in enumerate(data):
        shard = min(7, int((before + (len(d) + 1) / 2) * 8 / total))
        expected.append((i, len(d) + 1, zlib.crc32(d), "bytes", shard, slots[shard], None))
        before += len(d) + 1
        slots[shard] += 1
    assert sorted(map(tuple, queries.document_shards(spark, scratch_dir).collect())) == expected


def test_secrets_equal_plain_patterns(spark, scratch_dir):
    rng = random.Random(2)
    # Credentials put together at random for the test.
    parts = ["password", "PassWd", "api_key", "apikey", "token", "Secret", '"', "'", " ", ":", "=", "= ", "AKIA" + "AB12" * 4, "AKIA",
             "Z" * 16, "0af3" * 6, "0af3" * 5, "abc", "x.y/z+", "é", "\n", "漢"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    write(spark, scratch_dir, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    kinds = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    expected = []
    for i, text in enumerate(texts):
        found = []
        for place, (kind, pattern) in enumerate(kinds.items()):
            for m in re.finditer(pattern, text or "", re.ASCII):
                if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                    found.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
        spans = ",".join(span for *_, span in sorted(found))
        expected.append((i, *(sum(place == k for _, place, _ in found) for k in range(3)), sha(spans), spans))
    assert all(sum(row[k] for row in expected) > 20 for k in (1, 2, 3))
    assert sorted(map(tuple, queries.document_secrets(spark, scratch_dir).collect())) == expected


def test_benchmark_passages_equal_a_search_of_every_window(spark, scratch_dir):
    rng = random.Random(3)
    items = [None, "", "?!"] + [invented(rng, n) for n in (3, 9, 10, 11, 25, 40)] + ["the the the the the the the the the the the"]
    texts = [None, "", "the " * 12]
    for _ in range(150):
        words = (rng.choice(items) or "").split()
        start = rng.randint(0, len(words))
        part = words[start:start + rng.choice([5, 9, 10, 12, 40])]
        texts.append(f"{invented(rng, rng.randint(0, 9))}, {'-'.join(part).replace('b', 'B')} {invented(rng, rng.randint(0, 9))}")
    write(spark, scratch_dir, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    write(spark, scratch_dir, "benchmark", list(enumerate(items)), "item_id bigint, text string")

    def words_of(text):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for i, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for item, other in enumerate(map(words_of, items)):
            size = min(10, len(other))
            for window in {tuple(other[k:k + size]) for k in range(len(other) - size + 1)} if size else ():
                for at in range(len(words) - size + 1):
                    if tuple(words[at:at + size]) == window:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        expected.append((i, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    assert 20 < sum(row[5] for row in expected) < 150
    rows = queries.benchmark_passages(spark, scratch_dir).drop("near_items").collect()
    assert sorted(map(tuple, rows)) == expected


def test_repeated_runs_of_sentences_equal_a_full_comparison(spark, scratch_dir):
    rng = random.Random(4)
    sentences = [invented(rng, 5) + ". " for _ in range(30)]
    texts = ["".join(rng.choices(sentences, k=rng.randint(0, 6)))
             + "".join(sentences[(start := rng.randrange(26)):start + rng.randint(2, 4)]) for _ in range(80)]
    write(spark, scratch_dir, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    seen, expected = set(), []
    for i, text in enumerate(texts):
        own = re.findall(r"[^.]+\. ", text)
        gone = set()
        for at in range(len(own) - 2):
            run = tuple(own[at:at + 3])
            if run in seen:
                gone |= {at, at + 1, at + 2}
            seen.add(run)
        expected.append((i, "".join(s for k, s in enumerate(own) if k not in gone), len(own), len(gone)))
    assert sum(row[3] for row in expected) > 50
    assert sorted(map(tuple, queries.documents_without_repeats(spark, scratch_dir).collect())) == expected


@pytest.mark.parametrize("query, folds, fold, cut", [("document_quality", 5, 0, 0.3), ("document_toxicity", 5, 0, 0.5)])
def test_scores_are_cut_and_held_out_as_stated(spark, scratch_dir, query, folds, fold, cut):
    rng = random.Random(5)
    rows = [(i, invented(rng, 30) + (" vile scum filth" if i % 4 == 0 else " fine report shows")) for i in range(400)]  # made up
    write(spark, scratch_dir, "documents", rows + [(400, None)], "doc_id bigint, text string")
    # Held-out labels are wrong, so learning from them would show.
    held = {i for i in range(401) if zlib.crc32(str(i).encode()) % folds == fold}
    labels = [(i, int((i % 4 == 0) != (i in held)), int((i % 4 == 0) != (i in held))) for i in range(400)]
    write(spark, scratch_dir, "labels", labels, "doc_id bigint, quality int, toxic int")
    found = {r["doc_id"]: r for r in getattr(queries, query)(spark, scratch_dir).collect()}
    assert len(found) == 401 and {i for i, r in found.items() if r["held_out"]} == held
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= cut) for r in found.values())
    right = [found[i]["predicted"] == int(i % 4 == 0) for i in held if i < 400]
    assert sum(right) > 0.9 * len(right)
