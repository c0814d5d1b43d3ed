"""Nearest neighbours by an index of pivot permutations.

Every vector is described by its nearest pivots in order of closeness. Vectors
that list the same pivots in about the same order lie close together, so a
query first ranks the indexed vectors by the footrule distance between the
lists: the sum over pivots of how far their places differ. Inverted files, one
per pivot, hold the place each vector gives it; a query reads only the files of
its own pivots. The best candidates are then ranked by the exact measure.

Pivots compare directions, but the largest inner product also depends on the
length of a vector. So each indexed vector gets one more component that brings
all of them to the same length; queries have 0 there, which leaves their inner
products as they are.

Vectors are indexed in blocks of bounded size. Each block stays in one place
and all queries pass through it in batches, so no task grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_PIVOTS = 128
LIST_LENGTH = 48
# Rows the pivots are drawn from; every row is indexed.
PIVOT_SAMPLE = 4096
BLOCK_ROWS = 8192
# Share of a block's rows that is ranked exactly, and the least number.
RERANK_SHARE = 0.2
RERANK_LEAST = 500


def valid(vector: str) -> F.Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def equal_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors in units of the ``longest`` length, with a component that brings each to length 1."""
    scaled = vectors / longest
    return np.column_stack((scaled, np.sqrt(np.maximum(1.0 - np.square(scaled).sum(axis=1), 0.0))))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` spread-out directions: each next one is the row least similar to those chosen."""
    rows = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen = [0]
    closest = rows @ rows[0]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, rows @ rows[chosen[-1]])
    return rows[chosen]


def pivot_places(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """For each vector (row) and pivot, ``length`` for its nearest pivot down to 0 for those not listed."""
    near = vectors @ pivots.T
    length = min(length, len(pivots))
    listed = np.argsort(-near, axis=1, kind="stable")[:, :length]
    places = np.zeros(near.shape, np.uint8)
    np.put_along_axis(places, listed, np.arange(length, 0, -1, dtype=np.uint8)[None, :], axis=1)
    return places


def footrule_closeness(inverted: np.ndarray, query: np.ndarray) -> np.ndarray:
    """How much the footrule distance of each indexed list falls short of its largest value, halved.

    With places counted down from the list length and 0 for absent pivots, the
    distance is a constant minus twice the sum of the smaller places, and only
    the inverted files of the query's own pivots add to that sum.
    """
    total = np.zeros(inverted.shape[1], np.uint16)
    for pivot in np.flatnonzero(query):
        total += np.minimum(inverted[pivot], query[pivot])
    return total


class Block:
    """Some indexed vectors with their inverted files."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, pivots: np.ndarray, length: int, share: float):
        self.ids, self.vectors, self.pivots, self.length = ids, vectors, pivots, length
        self.inverted = np.ascontiguousarray(pivot_places(equal_length(vectors, longest), pivots, length).T)
        self.share = share

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        """The ``k`` best rows of the block for each query, by exact inner product."""
        ids = self.ids
        wanted = pivot_places(np.column_stack((queries, np.zeros(len(queries)))), self.pivots, self.length)
        kept = min(len(ids), max(RERANK_LEAST, k + 1, int(self.share * len(ids))))
        found = []
        for query_id, query, places in zip(query_ids, queries, wanted):
            close = footrule_closeness(self.inverted, places)
            # Everything as close as the last one kept is ranked too, so ties are not cut.
            level = np.partition(close, len(close) - kept)[len(close) - kept]
            rows = np.flatnonzero((close >= level) & (ids != query_id))
            rough = self.vectors[rows] @ query
            if len(rows) > k:
                # Rounding may differ between equal vectors, so near-equal products stay in.
                rows = rows[rough >= np.partition(rough, len(rows) - k)[len(rows) - k] - 1e-9 * np.abs(rough).max()]
            scores = np.multiply(self.vectors[rows], query).sum(axis=1)
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[rows][best], scores[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            n_pivots: int = N_PIVOTS, length: int = LIST_LENGTH, share: float = RERANK_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` found for each of ``queries``.

    Nearness is the inner product; a row is no neighbour of the query with its
    own key, and ties go to the smaller key. Keys are whole numbers. Rows with
    a null key and vectors that are null, zero or hold a null or non-finite
    component take no part. Vectors of different lengths are never compared.
    Fewer than ``k`` candidates are all returned.
    """
    table = lambda df: (df.filter(F.col(key).isNotNull() & valid(vector))
                        .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"), F.size(vector).alias("width")))
    base, asked = table(vectors), table(queries)
    length_of = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v))
    # Lengths beyond the ten most frequent choose pivots within their blocks.
    sizes = {r["width"]: r for r in base.groupBy("width").agg(F.count("*").alias("n"), F.max(length_of).alias("longest"))
             .orderBy(F.desc("n")).limit(10).collect()}
    blocks = max(1, -(-max((r["n"] for r in sizes.values()), default=0) // BLOCK_ROWS))

    # One bounded sample for each length, distinct so that copies do not become pivots twice.
    pivots = {}
    for width, found in sizes.items():
        rows = (base.filter(F.col("width") == width).orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).select("x").toPandas())
        sample = equal_length(np.unique(np.array(rows["x"].tolist()), axis=0), found["longest"])
        pivots[width] = found["longest"], choose_pivots(sample, n_pivots)
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def build(rows: pd.DataFrame) -> Block:
        x = np.array(rows["x"].tolist(), dtype=np.float64)
        own = shared.value.get(x.shape[1])
        if own is None:
            longest = float(np.linalg.norm(x, axis=1).max())
            own = longest, choose_pivots(equal_length(x, longest), n_pivots)
        return Block(rows["id"].to_numpy(), x, *own, length, share)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come block by block, the indexed ones of each before its queries.
        cell, held, block = None, [], None
        for frame in frames:
            for now, rows in frame.groupby(["width", "block", "asked"], sort=True):
                if now[:2] != cell:
                    cell, held, block = now[:2], [], None
                if not now[2]:
                    held.append(rows)
                elif held or block is not None:
                    if block is None:
                        block, held = build(pd.concat(held)), []
                    yield block.search(rows["id"].to_numpy(), np.array(rows["x"].tolist(), dtype=np.float64), k)

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    indexed = base.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("asked", F.lit(False))
    posed = asked.withColumn("block", every).withColumn("asked", F.lit(True))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hits = (indexed.unionByName(posed).repartition(tasks, "width", "block").sortWithinPartitions("width", "block", "asked")
            .mapInPandas(search, "query_id long, vec_id long, score double"))
    # Each block sends k rows per query; the k best are put in order.
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id", "score")))
    return (hits.groupBy("query_id").agg(F.slice(order, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))
