"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Each task sorts its vectors once per dimension. For a query it reads all those
lists from the favourable end in step, scores what it meets, and stops when
even a vector that had the last value read in every list could not enter the
best results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Queries answered in one scan of the vectors; more queries take several scans.
SCAN_QUERIES = 20_000
#: Components are rounded down to multiples of 1 / SCALE and compared as integers.
SCALE = 256
#: Depth of the first read; each further read doubles it.
FIRST_DEPTH = 16


def whole_vectors(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and integer components (as doubles) of the usable vectors, by number of components."""
    lengths = np.array([len(v) if v is not None else 0 for v in vectors.to_pylist()])
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    ids = ids.to_numpy(zero_copy_only=False)
    for n in np.unique(lengths[lengths > 0]):
        of = np.flatnonzero(lengths == n)
        rows = values[(ends[of] - n)[:, None] + np.arange(n)]
        usable = np.isfinite(rows).all(1)
        yield ids[of][usable].astype(np.int64), np.floor(rows[usable] * SCALE)


class Best:
    """The k best (score, id) so far for each query, each id once; equal scores rank by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.scores[query, -1]
        scores = np.concatenate((self.scores[query], scores[enough]))
        ids = np.concatenate((self.ids[query], ids[enough]))
        order = np.lexsort((ids, -scores))
        first = order[: self.k]
        if len(set(ids[first].tolist())) < len(first):
            first = order[np.sort(np.unique(ids[order], return_index=True)[1])[: self.k]]
            self.scores[query], self.ids[query] = -np.inf, np.iinfo(np.int64).max
        self.scores[query, : len(first)], self.ids[query, : len(first)] = scores[first], ids[first]


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, best: Best, chosen: np.ndarray) -> None:
    """Add to ``best`` what the ``vectors`` have for each query; ``chosen`` are its rows in ``best``."""
    n = len(vectors)
    order = np.argsort(vectors, axis=0)
    ranked = np.take_along_axis(vectors, order, axis=0)
    for q, query_id, row in zip(queries, query_ids, chosen.tolist()):
        rising, falling = np.flatnonzero(q < 0), np.flatnonzero(q > 0)
        seen = query_id == ids
        depth, step = 0, FIRST_DEPTH
        while depth < n:
            # The best score of anything not met so far.
            bound = ranked[depth, rising] @ q[rising] + ranked[n - 1 - depth, falling] @ q[falling]
            if bound < best.scores[row, -1]:
                break
            end = min(n, depth + step)
            met = np.zeros(n, bool)
            met[order[depth:end, rising]] = True
            met[order[n - end : n - depth, falling]] = True
            if end == n:  # all-zero queries have no list to read
                met[:] = True
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            best.add(row, vectors[fresh] @ q, ids[fresh])
            depth, step = end, 2 * step


def _nearest(batches: Iterator[pa.RecordBatch], shared: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    groups = shared.value
    best = {n: Best(len(ids), k) for n, (_, ids, _) in groups.items()}
    for batch in batches:
        for ids, vectors in whole_vectors(batch.column("vec_id"), batch.column("embedding")):
            if (n := vectors.shape[1]) in groups and len(vectors):
                search(*groups[n][1:], ids, vectors, best[n], np.arange(len(groups[n][0])))
    for n, found in best.items():
        real = np.isfinite(found.scores)
        yield pa.record_batch({
            "query": pa.array(np.repeat(groups[n][0], real.sum(1))),
            "query_id": pa.array(np.repeat(groups[n][1], real.sum(1))),
            "vec_id": pa.array(found.ids[real]),
            "score": pa.array(found.scores[real].astype(np.int64)),
        })


def _portions(queries: DataFrame, size: int) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Numbers, ids and vectors of up to ``size`` queries at a time, by number of components."""
    rows, start = [], 0
    for row in queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).distinct().toLocalIterator():
        rows.append(row)
        if len(rows) == size:
            yield _by_length(rows, start)
            rows, start = [], start + size
    if rows:
        yield _by_length(rows, start)


def _by_length(rows: list, start: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = np.array([r[0] for r in rows], np.int64)
    places = pa.array(range(len(rows)), pa.int64())
    return {v.shape[1]: (start + i, ids[i], v) for i, v in whole_vectors(places, pa.array([r[1] for r in rows], pa.list_(pa.float64())))}


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, scan_queries: int = SCAN_QUERIES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``: the inner product of the
    components times 256, rounded down. Equal scores rank by smaller
    ``vec_id``; rows with the query's own id are left out; fewer than ``k``
    others are all returned. A vector that is null, empty or holds a null or
    non-finite component takes no part, nor do rows without id, and vectors
    are compared only with queries of as many components. Scores are exact
    below 2**53. An empty table of either kind gives an empty result.

    Repeated rows change nothing: equal queries are answered once, and a
    ``vec_id`` is listed once for a query, with its highest score. Queries that
    share an id but not their vector each have their own ranks under that id.
    """
    spark = vectors.sparkSession
    usable = lambda df: df.filter("vec_id is not null and embedding is not null").select("vec_id", "embedding")
    found = spark.createDataFrame([], "query long, query_id long, vec_id long, score long")
    for portion in _portions(usable(queries), scan_queries):
        shared = spark.sparkContext.broadcast(portion)
        found = found.union(usable(vectors).mapInArrow(lambda it, b=shared: _nearest(it, b, k), found.schema))
    # Dealt out by query once, for both the highest scores and the ranks.
    found = found.repartition("query").groupBy("query", "query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
