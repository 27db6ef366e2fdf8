"""Exact top-k inner products by MaxScore over sharded postings.

Each dimension is a query term; a shard holds its postings, one value per
vector, with their least and greatest value. These bound what a term can add to
a score. Once k vectors are known, the terms of small bounds, which together
can't lift a vector over the k-th score, are non-essential: the others are
accumulated for all vectors, and only vectors still in the race have the
non-essential terms probed. The shards' results are merged by query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.workers import thrifty

SHARD_ROWS = 8192
STEP_ROWS = 1024
PROBE_TERMS = 8


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """Rows (id, v) with every component x as floor(scale * x).

    Rows of null id or vector, and vectors with a null, NaN or infinite component, are left out.
    """
    x = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    whole = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN is above infinity
    return (vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).filter(whole)
            .select(F.col(id_col).alias("id"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v")))


def _packed(rows: DataFrame, ids: str, matrix: str, width: str) -> DataFrame:
    """Up to SHARD_ROWS vectors to a row: ids, a matrix in bytes and its width; short vectors end in zeros."""
    kind = rows.schema["id"].dataType.simpleString()

    def pack(batches):
        for pdf in batches:
            for at in range(0, len(pdf), SHARD_ROWS):
                part = pdf.iloc[at:at + SHARD_ROWS]
                size = max(1, max(map(len, part["v"])))
                values = np.stack([np.pad(np.asarray(v, dtype=np.int64), (0, size - len(v))) for v in part["v"]])
                yield pd.DataFrame({ids: [part["id"].tolist()], matrix: [values.tobytes()], width: [size]})

    return rows.mapInPandas(thrifty(pack), f"{ids} array<{kind}>, {matrix} binary, {width} int")


class Shard:
    """Postings of a block of vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low, self.high = values.min(axis=0), values.max(axis=0)
        self.largest = max(abs(int(self.low.min())), abs(int(self.high.max())))
        # Doubles hold whole numbers up to 2^53, and their products are much faster.
        self.exact = values.astype(np.float64)

    def top(self, query: np.ndarray, k: int, own) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but `own`, ties to the smaller id."""
        small = self.largest * int(np.abs(query).max()) * len(query) < 1 << 53
        values, weights = (self.exact, query.astype(np.float64)) if small else (self.values, query)
        least, most = np.minimum(self.low * weights, self.high * weights), np.maximum(self.low * weights, self.high * weights)
        terms = np.argsort(least - most, kind="stable")
        rest = np.concatenate([np.cumsum(most[terms][::-1])[::-1], [0]])  # most that terms from the i-th on can add
        floor = np.concatenate([[0], np.cumsum(least[terms])])
        ids, scores = self.ids[:0], values[:0, 0]
        for at in range(0, len(values), STEP_ROWS):
            rows = np.arange(at, min(at + STEP_ROWS, len(values)))
            rows = rows[self.ids[rows] != own]
            bar = scores[-1] if len(scores) == k else None
            # Essential terms: with them at their least, even the most the others can add stays under the bar.
            enough = np.flatnonzero(floor + rest < bar) if bar is not None else ()
            essential = max(1, enough[0]) if len(enough) else len(terms)
            first = terms[:essential]
            sums = values[np.ix_(rows, first)] @ weights[first]
            while essential < len(terms) and len(rows):
                racing = sums + rest[essential] >= bar
                rows, probe = rows[racing], terms[essential:essential + PROBE_TERMS]
                sums = sums[racing] + values[np.ix_(rows, probe)] @ weights[probe]
                essential += len(probe)
            ids, scores = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, sums])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores.astype(np.int64)


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """Rows (query_id, rank, id, score): each query's k vectors of highest inner product, exactly.

    A query never finds the vector of its own id. Ties go to the smaller id;
    with fewer than k vectors, all are returned. Vectors of different lengths
    are compared as if the shorter ended in zeros. Invalid vectors (see
    `quantized`) neither ask nor answer.
    """
    kind = vectors.schema[id_col].dataType.simpleString()

    def search(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                size = max(row.width, row.q_width)
                values = np.frombuffer(row.matrix, dtype=np.int64).reshape(-1, row.width)
                asked = np.frombuffer(row.q_matrix, dtype=np.int64).reshape(-1, row.q_width)
                shard = Shard(np.asarray(row.ids), np.pad(values, ((0, 0), (0, size - row.width))))
                for own, query in zip(row.q_ids, np.pad(asked, ((0, 0), (0, size - row.q_width)))):
                    ids, scores = shard.top(query, k, own)
                    yield pd.DataFrame({"query_id": own, "id": ids, "score": scores})

    shards = _packed(quantized(vectors, id_col, vector_col, scale), "ids", "matrix", "width")
    asked = _packed(quantized(queries, id_col, vector_col, scale), "q_ids", "q_matrix", "q_width")
    # Blocks of queries against blocks of vectors, a few rows on either side.
    found = shards.crossJoin(asked).mapInPandas(thrifty(search), f"query_id {kind}, id {kind}, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
