"""Top-k similarity search of query vectors against a corpus of vectors.

Exact search never forms all (query, item) pairs as rows. Each corpus partition
scores its items against a block of queries with one matrix product and keeps
only each query's best k, so at most k rows per query and partition reach the
final ranking. Queries are broadcast when their matrix is proven small (checked
by count); otherwise queries and items are cut into hash blocks and matched block
by block with a cogrouped Pandas function.

The approximate search ranks items by the Hamming distance of short sign codes
and computes exact scores only for the best candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from refinery.operators.vectors import dot
from refinery.session import shared_root

BROADCAST_LIMIT_BYTES = 64 << 20
ITEMS_PER_BLOCK = 50_000
QUERIES_PER_BLOCK = 4_096
SCORES_AT_ONCE = 1 << 21
NEAR_TIE = 1e-9
BROADCAST_CANDIDATES = 500_000

_HIT_SCHEMA = StructType(
    [StructField("qid", LongType()), StructField("item", StringType()), StructField("score", DoubleType())]
)


class _Best:
    """The best ``k`` items of every query so far by score, ties broken by smaller item id."""

    def __init__(self, q_ids: np.ndarray, q_mat: np.ndarray, k: int):
        self.q_ids, self.q_mat, self.k, self.held = q_ids, q_mat, k, 0
        self.scores = np.full((len(q_ids), k), -np.inf)
        self.items = np.full((len(q_ids), k), None, dtype=object)

    def add(self, items: np.ndarray, mat: np.ndarray) -> None:
        """Score more items, ``SCORES_AT_ONCE`` pairs at a time however many queries and items there are."""
        for first in range(0, len(items), SCORES_AT_ONCE):
            part = slice(first, first + SCORES_AT_ONCE)
            step = max(1, SCORES_AT_ONCE // len(items[part]))
            for start in range(0, len(self.q_ids), step):
                scores = self.q_mat[start:start + step] @ mat[part].T
                hopeful = scores.max(axis=1) >= self.scores[start:start + step, -1] - NEAR_TIE
                for j in np.flatnonzero(hopeful):
                    self._merge(start + j, scores[j], items[part], mat[part])
            self.held = min(self.k, self.held + len(items[part]))

    def _merge(self, j: int, scores: np.ndarray, items: np.ndarray, mat: np.ndarray) -> None:
        cand = np.flatnonzero(scores >= self.scores[j, -1] - NEAR_TIE)
        if len(cand) > self.k:
            cut = np.partition(scores[cand], -self.k)[-self.k]
            cand = cand[scores[cand] >= cut - NEAR_TIE]
        # A matrix product may differ in the last bit between equal vectors; a row's own sum does not.
        found = np.concatenate([self.scores[j, :self.held], (mat[cand] * self.q_mat[j]).sum(axis=1)])
        names = np.concatenate([self.items[j, :self.held], items[cand]])
        order = np.lexsort((names, -found))[:self.k]
        self.scores[j, :len(order)], self.items[j, :len(order)] = found[order], names[order]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({
            "qid": np.repeat(self.q_ids, self.held), "item": self.items[:, :self.held].ravel(),
            "score": self.scores[:, :self.held].ravel(),
        })


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


def _rank(hits: DataFrame, k: int, query_col: str, item_col: str) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("item"))
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("qid").alias(query_col), F.col("rank").cast("int").alias("rank"), F.col("item").alias(item_col), "score"
    )


def top_k_exact(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    query_col: str = "question_id",
    item_col: str = "chunk_id",
    vec: str = "embedding",
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    items_per_block: int = ITEMS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Exact top-k items per query by dot product (double precision); rank 1..k, ties by item id."""
    spark = queries.sparkSession
    q = queries.select(F.col(query_col).cast("long").alias("qid"), F.col(vec).alias("v"))
    c = corpus.select(F.col(item_col).cast("string").alias("item"), F.col(vec).alias("v"))
    stats = q.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("d")).first()
    n_q, dim = int(stats["n"]), int(stats["d"] or 0)
    if n_q == 0:
        return _rank(spark.createDataFrame([], _HIT_SCHEMA), k, query_col, item_col)

    if n_q * max(dim, 1) * 8 <= broadcast_limit_bytes:
        # The query matrix is small by the check above: ship it to every task.
        local = q.toPandas()
        shared = spark.sparkContext.broadcast((local["qid"].to_numpy(), _matrix(local["v"])))

        def score_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = _Best(*shared.value, k)
            for pdf in batches:
                best.add(pdf["item"].to_numpy(dtype=object), _matrix(pdf["v"]))
            yield best.rows()

        hits = c.mapInPandas(score_partition, _HIT_SCHEMA)
        return _rank(hits, k, query_col, item_col)

    n_c = c.count()
    q_blocks = max(1, math.ceil(n_q / queries_per_block))
    c_blocks = max(1, math.ceil(n_c / items_per_block))
    q_rep = q.select(
        "qid", "v", F.pmod(F.xxhash64("qid"), F.lit(q_blocks)).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("cb"),
    )
    c_rep = c.select(
        "item", "v", F.pmod(F.xxhash64("item"), F.lit(c_blocks)).alias("cb"),
        F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("qb"),
    )

    def score_block(qs: pd.DataFrame, cs: pd.DataFrame) -> pd.DataFrame:
        best = _Best(qs["qid"].to_numpy(), _matrix(qs["v"]), k)
        if len(qs):
            best.add(cs["item"].to_numpy(dtype=object), _matrix(cs["v"]))
        return best.rows()

    hits = q_rep.groupBy("qb", "cb").cogroup(c_rep.groupBy("qb", "cb")).applyInPandas(score_block, _HIT_SCHEMA)
    return _rank(hits, k, query_col, item_col)


def _sign_codes(mat: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Pack the signs of the projections onto ``planes`` into bytes (one row per vector)."""
    return np.packbits((mat @ planes.T) >= 0, axis=1)


def top_k_binary(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    query_col: str = "question_id",
    item_col: str = "chunk_id",
    vec: str = "embedding",
    bits: int = 512,
    candidates: int | None = None,
    seed: int = 42,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Approximate top-k: rank by Hamming distance of random-hyperplane sign codes, then re-rank exactly.

    Per query, the ``candidates`` items of the whole corpus with the nearest codes are
    found, ties by item id, so the result does not depend on partitions or batches.
    By default they are ``k`` times the square root of the corpus size, ``20 * k`` at
    least: in a larger corpus more items come between a query and its best ones. A first pass
    over the codes counts the items at each distance, which tells how near a candidate must
    be; only items that near leave their partitions. They are joined back to their vectors and
    ranked by the exact dot product. Queries are taken in blocks of about ``queries_per_block``.
    """
    spark = queries.sparkSession
    q = queries.select(F.col(query_col).cast("long").alias("qid"), F.col(vec).alias("v"))
    c = corpus.select(F.col(item_col).cast("string").alias("item"), F.col(vec).alias("v"))
    stats = q.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("d")).first()
    n_q, dim = int(stats["n"]), int(stats["d"] or 0)
    if n_q == 0 or dim == 0:
        return _rank(spark.createDataFrame([], _HIT_SCHEMA), k, query_col, item_col)
    shared_root(spark)
    planes = spark.sparkContext.broadcast(np.random.default_rng(seed).standard_normal((bits, dim)))
    codes = c.mapInPandas(_code_rows(planes), "item string, code binary").checkpoint()
    keep = candidates or k * max(20, math.isqrt(codes.count()))
    blocks = math.ceil(n_q / queries_per_block)
    found = []
    for block in range(blocks):
        local = q.where(F.pmod(F.xxhash64("qid"), F.lit(blocks)) == block).toPandas()
        if len(local):
            ids, asked = local["qid"].to_numpy(), _sign_codes(_matrix(local["v"]), planes.value)
            found.append(near_items(codes, ids, asked, keep))
    near = Window.partitionBy("qid").orderBy("distance", "item")
    cand = reduce(DataFrame.unionByName, found).withColumn("n", F.row_number().over(near)).where(F.col("n") <= keep)
    cand = cand.select("qid", "item")
    if n_q * keep <= BROADCAST_CANDIDATES:
        cand = F.broadcast(cand)
    scored = c.join(cand, "item").join(q.withColumnRenamed("v", "qv"), "qid").select(
        "qid", "item", dot(F.col("qv"), F.col("v")).alias("score")
    )
    return _rank(scored, k, query_col, item_col)


def near_items(codes: DataFrame, ids: np.ndarray, asked: np.ndarray, keep: int) -> DataFrame:
    """Per query (``ids`` and their codes ``asked``), the ``keep`` items (item, code) with the nearest codes, and a few ties."""
    context = codes.sparkSession.sparkContext
    counts = codes.mapInPandas(_distance_counts(context.broadcast((ids, asked))), "qid long, distance int, n long")
    upto = Window.partitionBy("qid").orderBy("distance")
    nearer = counts.groupBy("qid", "distance").agg(F.sum("n").alias("n")).withColumn("nearer", F.sum("n").over(upto) - F.col("n"))
    limits = dict(nearer.where(F.col("nearer") < keep).groupBy("qid").agg(F.max("distance")).collect())
    shared = context.broadcast((ids, asked, np.array([limits.get(int(i), -1) for i in ids])))
    return codes.mapInPandas(_items_within(shared, keep), "qid long, item string, distance int")


def _code_rows(planes):
    """Each item with its sign code."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"item": pdf["item"], "code": [c.tobytes() for c in _sign_codes(_matrix(pdf["v"]), planes.value)]})

    return run


def _distances(pdf: pd.DataFrame, code: np.ndarray) -> np.ndarray:
    """Differing bits between one query's code and each item's."""
    mat = np.frombuffer(b"".join(pdf["code"]), dtype=np.uint8).reshape(len(pdf), -1)
    return np.bitwise_count(mat ^ code).sum(axis=1, dtype=np.int64)


def _distance_counts(shared):
    """Per partition and query, how many items lie at each distance."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, asked = shared.value
        counts = np.zeros((len(ids), 8 * asked.shape[1] + 1), dtype=np.int64)
        for pdf in batches:
            for i, code in enumerate(asked if len(pdf) else ()):
                counts[i] += np.bincount(_distances(pdf, code), minlength=counts.shape[1])
        query, distance = np.nonzero(counts)
        yield pd.DataFrame({"qid": ids[query], "distance": distance, "n": counts[query, distance]})

    return run


def _items_within(shared, keep: int):
    """Per batch and query, the items within the query's limit; of those exactly at it, the first ``keep`` by id."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, asked, limits = shared.value
        for pdf in batches:
            pdf = pdf.sort_values("item")
            for qid, code, limit in zip(ids, asked, limits) if len(pdf) else ():
                distance = _distances(pdf, code)
                chosen = np.concatenate([np.flatnonzero(distance < limit), np.flatnonzero(distance == limit)[:keep]])
                yield pd.DataFrame({"qid": int(qid), "item": pdf["item"].to_numpy()[chosen], "distance": distance[chosen]})

    return run
