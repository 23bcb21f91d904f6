"""Nearest neighbours through vantage-point trees, one tree per shard of the vectors.

A tree node keeps one vector, its vantage point, and the ranges of distances from it to the vectors of both halves.
The triangle inequality then bounds how near a half can come to a query; a half is skipped when that bound is beyond
``factor`` times the query's worst neighbour so far. Factor one gives exact results, smaller factors skip more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 2048
QUERY_ROWS = 4096
LEAF_ROWS = 128


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    apart = vectors - point
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


class VantageTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF_ROWS):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)), leaf)

    def _build(self, rows: np.ndarray, leaf: int):
        """A leaf's rows, or (vantage point, ((least, most, half), (least, most, half)))."""
        if len(rows) <= leaf:
            return rows
        # The row farthest from another one: a vantage point at the edge separates best.
        point = self.vectors[rows[np.argmax(distances(self.vectors[rows], self.vectors[rows[0]]))]]
        away = distances(self.vectors[rows], point)
        order = np.argsort(away, kind="stable")  # halves by rank: equal vectors cannot unbalance the tree
        rows, away, half = rows[order], away[order], len(rows) // 2
        return point, tuple((away[s][0], away[s][-1], self._build(rows[s], leaf)) for s in (slice(half), slice(half, None)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of each query's ``k`` nearest vectors of other ids, nearest first, ties to smaller ids."""
        far = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                for q in who:
                    away = distances(self.vectors[node], queries[q])
                    near = np.flatnonzero((away <= far[q, -1]) & (self.ids[node] != query_ids[q]))
                    if len(near):
                        away = np.concatenate([far[q], away[near]])
                        ids = np.concatenate([found[q], self.ids[node[near]]])
                        first = np.lexsort((ids, away))[:k]
                        far[q], found[q] = away[first], ids[first]
                return
            point, halves = node
            away = distances(queries[who], point)
            bounds = [np.maximum(0, np.maximum(least - away, away - most)) for least, most, _ in halves]
            inner_first = bounds[0] <= bounds[1]
            for nearer in (True, False):
                for side, (_, _, half) in enumerate(halves):
                    turn = inner_first if (side == 0) == nearer else ~inner_first
                    # A hair of slack, so that rounding never costs an exact tie.
                    open_ = turn & (bounds[side] <= factor * far[who, -1] * (1 + 1e-9) + 1e-12)
                    visit(half, who[open_])

        visit(self.root, np.arange(len(queries)))
        return far, found


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` (doubles) of the rows with an id and a vector of finite numbers that are not all zero."""
    vector = F.col("vector")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .filter(F.col("id").isNotNull() & vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0))
    )


def nearest(
    table: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``table`` nearest to every row of ``queries``.

    Both tables have ``id_col`` and ``vector_col``. The score is the Euclidean distance in double precision, nearest first,
    ties to the smaller id; rows with the query's own id are left out, and a query with fewer candidates gets them all.
    Vectors that are null, zero or hold null or non-finite numbers take no part, and only vectors of equal length meet.
    An id that stands in several rows counts once, with the smallest of its vectors.
    Shards of about SHARD_ROWS vectors meet blocks of about QUERY_ROWS queries, each pair in a task of bounded size.
    """
    vectors, asked = (usable_vectors(rows, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector")) for rows in (table, queries))
    shards, blocks = (max(1, -(-x.count() // n)) for x, n in ((vectors, SHARD_ROWS), (asked, QUERY_ROWS)))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.select(
            F.size("vector").alias("dim"),
            F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other),
            "id",
            "vector",
        )

    def search(here: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if here.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        tree = VantageTree(here["id"].to_numpy(), np.stack(here["vector"].to_numpy()))
        ids = asking["id"].to_numpy()
        away, found = tree.search(ids, np.stack(asking["vector"].to_numpy()), k, factor)
        out = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": found.ravel(), "score": away.ravel()})
        return out[np.isfinite(out["score"])]

    key = ["dim", "shard", "block"]
    near = (
        dealt(vectors, "shard", shards, "block", blocks)
        .groupBy(*key)
        .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*key))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
