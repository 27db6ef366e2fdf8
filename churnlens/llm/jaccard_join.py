"""Similarity join of texts on the Jaccard similarity of their word 5-grams.

Texts with equal 5-gram sets form one class and take part once. Classes that
share a band of MinHash values are connected, and each connected group of
candidates is compared in pairs of blocks, so a large group is spread over many
tasks and no pair of texts ever becomes a row. Inside a task, distances to a
common pivot settle many pairs unseen. Of the others MinHash values are compared
a few at a time; a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below the tolerance, and the
pairs left are verified on their exact 5-gram sets.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.words import WordHasher, mix, shingle_sets, text_slices
from churnlens.llm.workers import thrifty
from churnlens.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class JaccardJoin:
    """Parameters of the join.

    With 32 bands of 6 values a pair at similarity 0.8 shares a band with
    probability 0.9999. `tolerance` is the posterior probability under which a
    pair is given up; `step` is how many values are compared between two looks.
    A block of candidates holds some `block` texts or `block_shingles` 5-grams,
    whichever comes first, so a task's memory doesn't follow the texts' length.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 32
    rows: int = 6
    step: int = 32
    tolerance: float = 1e-6
    block: int = 512
    block_shingles: int = 1 << 20

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among `compared` that keep P(similarity >= threshold) at `tolerance` or more.

    The prior is uniform, so the posterior after m matches is Beta(m + 1, compared - m + 1).
    """
    grid = (np.arange(20000) + 0.5) / 20000
    for m in range(compared + 1):
        log_density = m * np.log(grid) + (compared - m) * np.log1p(-grid)
        density = np.exp(log_density - log_density.max())
        if density[grid >= threshold].sum() >= tolerance * density.sum():
            return m
    return compared


def minhashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of the hash functions."""
    best = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        part = shingles[at:at + 512, None] * factors[None, :]
        best = np.minimum(best, part.min(axis=0))
    return (best >> np.uint64(32)).astype(np.uint32)


def hash_factors(count: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 62, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signer(join: JaccardJoin):
    def sign(batches):
        hasher, factors = WordHasher(), hash_factors(join.hashes)
        weights = hash_factors(join.rows)
        salt = mix(np.arange(join.bands, dtype=np.uint64) + np.uint64(1))
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                shapes, bands, sizes = [], [], []
                for s in shingle_sets(*hasher.hash_texts(texts), join.words):
                    sizes.append(len(s))
                    if not len(s):
                        shapes.append(None)
                        bands.append(None)
                        continue
                    values = minhashes(s, factors).astype(np.uint64).reshape(join.bands, join.rows)
                    shapes.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    bands.append(mix((values * weights).sum(axis=1, dtype=np.uint64) + salt).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), batch.column("key").slice(start, len(texts)),
                     pa.array(shapes, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sizes, pa.int32())],
                    names=["id", "key", "shape", "bands", "size"])

    return sign


def _survivors(left: np.ndarray, right: np.ndarray, signatures: np.ndarray, limits: list[tuple[int, int]]):
    """Pairs (left[i], right[i]) that no look at their MinHash values has ruled out."""
    matches = np.zeros(len(left), dtype=np.int32)
    at = 0
    for compared, least in limits:
        matches += (signatures[left, at:compared] == signatures[right, at:compared]).sum(axis=1, dtype=np.int32)
        keep = matches >= least
        left, right, matches, at = left[keep], right[keep], matches[keep], compared
    return left, right


def _overlaps(i: int, ids: list[np.ndarray], order: np.ndarray, begins: np.ndarray, n: int) -> np.ndarray:
    """How many 5-grams text i shares with each text, from the postings of its own 5-grams."""
    starts, ends = begins[ids[i]], begins[ids[i] + 1]
    sizes = ends - starts
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    return np.bincount(order[shift + np.arange(sizes.sum())], minlength=n)


def _connect(roots: np.ndarray, rows: np.ndarray) -> None:
    """Give all rows of the groups that these rows are in the smallest of their roots."""
    found = roots[rows]
    if len(found) and (found != found[0]).any():
        roots[np.isin(roots, found)] = found.min()


def compare_blocks(texts, first, within: bool, copies, join: JaccardJoin, limits, hasher,
                   factors) -> tuple[np.ndarray, np.ndarray, int]:
    """Links of each text, its smallest connected row, and how many pairs were compared, over one pair of blocks.

    `first` tells which rows are of the first block. With `within`, there is one
    block and each pair in it counts, else only pairs across the two. A link
    counts as many times as its partner's class has copies.

    The Jaccard distance obeys the triangle inequality. So the texts' distances
    to a pivot, the set of the 5-grams that most of them hold, settle many pairs
    unseen: two texts near the pivot are linked, and two of unequal distance are
    not. Only the pairs between are compared.
    """
    n = len(texts)
    sets = shingle_sets(*hasher.hash_texts(texts), join.words)
    signatures = np.stack([minhashes(s, factors) for s in sets])
    lengths = np.array([len(s) for s in sets])
    shingles, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    ids = np.split(inverse, np.cumsum(lengths)[:-1])
    order = np.repeat(np.arange(n), lengths)[np.argsort(inverse, kind="stable")]
    times = np.bincount(inverse, minlength=len(shingles))
    begins = np.concatenate([[0], np.cumsum(times)])

    pivot = times > n / 2
    shared = np.array([pivot[i].sum() for i in ids])
    distances = 1 - shared / (lengths + pivot.sum() - shared)
    reach = 1 - join.threshold
    rows = np.argsort(distances, kind="stable")
    rows_a, rows_b = (rows, rows) if within else (rows[first[rows]], rows[~first[rows]])
    from_b = distances[rows_b]
    links, roots, compared = np.zeros(n, dtype=np.int64), np.arange(n), 0
    if not len(rows_a) or not len(rows_b):
        return links, roots, compared

    def settle(side, other):
        """Count links to the texts of the other side that are near enough to the pivot."""
        near = np.searchsorted(distances[other], reach - distances[side] - 1e-9, side="right")
        links[side] += np.concatenate([[0], np.cumsum(copies[other])])[near]
        if within:
            links[side] -= np.where(2 * distances[side] <= reach - 1e-9, copies[side], 0)
        if near[0]:  # whatever is linked like this is linked to the text nearest to the pivot, too
            _connect(roots, np.append(side[near > 0], other[0]))

    settle(rows_a, rows_b)
    if not within:
        settle(rows_b, rows_a)
    starts = np.searchsorted(from_b, reach - distances[rows_a] - 1e-9, side="right")
    ends = np.searchsorted(from_b, distances[rows_a] + reach + 1e-9, side="right")
    for k, (i, start, end) in enumerate(zip(rows_a, starts, ends)):
        others = rows_b[max(start, k + 1) if within else start:end]
        others = others[distances[others] >= distances[i] - reach - 1e-9]
        compared += len(others)
        _, right = _survivors(np.full(len(others), i), others, signatures, limits)
        if not len(right):
            continue
        both = _overlaps(i, ids, order, begins, n)[right]
        near = right[both >= join.threshold * (lengths[i] + lengths[right] - both) - 1e-9]
        links[i] += copies[near].sum()
        links[near] += copies[i]
        _connect(roots, np.append(near, i))
    return links, roots, compared


def _comparer(join: JaccardJoin):
    limits = [(c, least_matches(c, join.threshold, join.tolerance))
              for c in range(join.step, join.hashes + 1, join.step)]

    def compare(batches):
        hasher, factors = WordHasher(), hash_factors(join.hashes)
        for group in whole_groups(batches, ["component", "p", "q"]):
            first = (group["block"] == group["p"]).to_numpy()
            within = group["p"].iloc[0] == group["q"].iloc[0]
            links, roots, _ = compare_blocks(group["text"].tolist(), first, within, group["copies"].to_numpy(),
                                             join, limits, hasher, factors)
            yield pd.DataFrame({"node": group["node"], "links": links, "near": group["node"].to_numpy()[roots]})

    return compare


def whole_groups(batches, keys: list[str]):
    """Groups of equal keys from batches sorted by them; a group may go on in the next batch."""
    held = []
    for pdf in batches:
        if not len(pdf):
            continue
        changed = (pdf[keys] != pdf[keys].shift()).any(axis=1).to_numpy()
        changed[0] = bool(held) and tuple(held[-1][keys].iloc[-1]) != tuple(pdf[keys].iloc[0])
        cuts = np.flatnonzero(changed)
        at = 0
        for cut in cuts:
            group = held + ([pdf.iloc[at:cut]] if cut > at else [])
            yield pd.concat(group, ignore_index=True)
            held, at = [], cut
        held.append(pdf.iloc[at:])
    if held:
        yield pd.concat(held, ignore_index=True)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """One row per document: its id, `class_id` and `n_links`.

    `class_id` is the smallest id among the documents connected to it by links,
    `n_links` the number of other documents whose word 5-grams have a Jaccard
    similarity of at least the threshold with its own, copies included. Null
    texts and texts without a word have no links. A text of fewer than five
    words is linked to those of the same words. Rows of the same id stay
    separate rows and count as copies or partners of each other. Null ids are
    left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
             .withColumn("key", F.xxhash64("text")))
    signed = texts.mapInArrow(thrifty(_signer(join)), f"id {kind}, key bigint, shape binary, bands array<bigint>, size int").checkpoint()

    # A class is known by a number that the checkpoint fixes, since ids may repeat; `head` tells one of its texts.
    classes = (signed.filter("shape IS NOT NULL").groupBy("shape")
               .agg(F.min(F.struct("id", "key")).alias("head"), F.count("*").alias("copies"),
                    F.first("bands").alias("bands"), F.first("size").alias("size"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).filter("lead < last")
    # Each class is tied to the least of its bands' leads, and so are these: about one edge a class, not one a band.
    leads = (bands.join(shared.select("band", "lead"), "band").groupBy("node")
             .agg(F.collect_set("lead").alias("leads")).withColumn("least", F.array_min("leads")))
    edges = (leads.select(F.explode(F.array_union("leads", F.array("node"))).alias("node"), "least")
             .filter("node != least").distinct())
    groups = connected_components(edges, "node", "least")

    members = groups.join(classes.select("node", "head.id", "head.key", "copies", "size"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / F.lit(join.block), F.sum("size") / F.lit(join.block_shingles))).cast("int").alias("blocks"))
    # Only texts of candidate groups go on; one row per class, whatever the number of its copies.
    heads = texts.join(members.join(sizes, "component"), ["id", "key"]).dropDuplicates(["id", "key"])
    placed = (heads.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "text", "copies", "component", "block",
                      F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q")))
    tasks = placed.repartition("component", "p", "q").sortWithinPartitions("component", "p", "q")
    found = tasks.mapInPandas(thrifty(_comparer(join)), "node bigint, links bigint, near bigint").checkpoint()

    joined = connected_components(found.filter("links > 0"), "node", "near")
    smallest = (joined.join(classes.select("node", "head.id"), "node")
                .groupBy("component").agg(F.min("id").alias("class_id")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links")).filter("links > 0")
    by_class = (classes.select("shape", "node", "head.id", "copies")
                .join(counts, "node", "left")
                .join(joined.join(smallest, "component").select("node", "class_id"), "node", "left")
                .filter("copies > 1 OR links > 0")
                .select("shape", F.coalesce("class_id", "id").alias("class_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.select("id", "shape").join(by_class, "shape", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
