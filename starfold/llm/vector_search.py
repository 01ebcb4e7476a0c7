"""Exact top-k search by inner product with pivot-table elimination."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2000
CANDIDATE_BLOCK = 8000


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null for a vector that is null or has a null or
    non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class PivotTable:
    """Distances from a block of integer vectors to pivots chosen among them.

    The largest inner product is the smallest distance once every vector gets one more component
    that brings all of them to the same length, and queries get a 0 there. By the triangle
    inequality each pivot then gives a lower bound for the distance to a query.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int = 16):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.most_rows = int(np.unique(ids, return_counts=True)[1].max())
        squares = (self.vectors.astype(np.float64) ** 2).sum(axis=1)
        self.square = squares.max()
        points = np.column_stack([self.vectors, np.sqrt(self.square - squares)])
        self.pivots, distances, nearest = [], [], np.full(len(points), np.inf)
        while len(distances) < min(pivots, len(points)):
            self.pivots.append(points[int(nearest.argmax()) if distances else 0])
            distances.append(np.sqrt(((points - self.pivots[-1]) ** 2).sum(axis=1)))
            nearest = np.minimum(nearest, distances[-1])
        self.distances = np.array(distances)
        self.largest, self.copies = float(np.abs(self.vectors).max(initial=0)), {}

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (id, score), higher scores first and smaller ids first among equals.

        An id with several rows counts once, with its best score.
        """
        best: dict[int, int] = {}
        for i, score in self._best_rows(query_id, query, k * self.most_rows):
            best.setdefault(i, score)
        return list(best.items())[:k]

    def _best_rows(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best rows. Candidates are scored in the order of their bounds, until the next
        bound is below the k-th score."""
        point = np.append(query.astype(np.float64), 0.0)
        away = [math.sqrt(((point - pivot) ** 2).sum()) for pivot in self.pivots]
        least = np.zeros(len(self.ids))
        for distances, distance in zip(self.distances, away):
            np.maximum(least, np.abs(distances - distance), out=least)
        most = ((point ** 2).sum() + self.square - least ** 2) / 2
        most += 0.5 + 1e-9 * self.square
        order = np.argsort(-most, kind="stable")
        vectors = self._exact_copy(float(np.abs(query).max(initial=0)))
        query = query.astype(vectors.dtype)
        best, at, step = [], 0, 64
        while at < len(order) and (len(best) < k or most[order[at]] >= best[-1][0]):
            places = order[at:at + step]
            scores = (vectors.take(places, axis=0) @ query).astype(np.int64)
            able = (self.ids[places] != query_id) & (scores >= (best[-1][0] if len(best) == k else scores.min()))
            if len(best) < k < able.sum():
                able &= scores >= np.partition(scores[able], -k)[-k]
            found = zip(scores[able].tolist(), self.ids[places][able].tolist())
            best = sorted([*best, *found], key=lambda x: (-x[0], x[1]))[:k]
            at, step = at + step, step * 2
        return [(i, score) for score, i in best]

    def _exact_copy(self, largest: float) -> np.ndarray:
        """The vectors in the fastest type that holds every sum of products exactly."""
        most = self.largest * largest * self.vectors.shape[1]
        kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
        if kind not in self.copies:
            self.copies[kind] = self.vectors.astype(kind)
        return self.copies[kind]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 16) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, without itself.

    Both tables hold (vec_id, vector) with arrays of integers; scores must fit 64 bits. Returns
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id. A query with fewer than
    ``k`` candidates returns all. Null vectors and ids take no part, and only vectors with the
    same number of components are compared. Rows repeated under one id count as one vector; if
    they differ, a pair of ids has the best score of its rows.

    Queries and candidates are dealt into blocks by a hash of their id. Every pair of blocks is one
    group of a shuffle with its own pivot table, so memory per task is fixed and no side is
    broadcast; the best of all blocks are ranked per query.
    """
    def dealt(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        usable = rows.where("vector IS NOT NULL AND vec_id IS NOT NULL")
        blocks = max(1, math.ceil(usable.count() / size))
        return usable.select("vec_id", "vector", F.size("vector").alias("width"),
                             F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")), blocks

    (asked, query_blocks), (given, given_blocks) = dealt(queries, QUERY_BLOCK), dealt(vectors, CANDIDATE_BLOCK)
    asked = asked.withColumnRenamed("block", "query_block").withColumn("block", F.explode(_numbers(given_blocks)))
    given = given.withColumn("query_block", F.explode(_numbers(query_blocks)))

    def search(questions: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(questions) and len(candidates):
            table = PivotTable(candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]), pivots)
            distinct = {(i, query.tobytes()): query for i, query in zip(questions["vec_id"], questions["vector"])}
            for (query_id, _), query in distinct.items():
                rows += [(query_id, i, score) for i, score in table.search(query_id, query, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["width", "query_block", "block"]
    found = (asked.groupBy(*keys).cogroup(given.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
