"""Approximate nearest neighbours by a permutation index.

A vector is known by the order in which it meets a set of pivots.  Each pivot
has an inverted file of the vectors that rank it among their nearest, with the
rank.  A query reads the files of its own nearest pivots, ranks what it finds
by footrule distance (the sum of rank differences), and reranks the best by
their true inner product.

Index and queries are cut into blocks of bounded size, and each pair of blocks
is searched in one task, so neither a common vector nor a full pivot ends up in
one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


# Vectors that the index is fitted to.
SAMPLE = 2048


class PivotSpace:
    """Where vectors and queries meet the pivots, so that near means a large inner product.

    Shifting all vectors by their mean changes a query's products alike.  One more
    coordinate brings the shifted vectors to a common length, and queries, whose
    own length orders nothing, are given the same.  The few vectors beyond the
    common length just keep theirs.
    """

    def __init__(self, sample: np.ndarray, pivots: int):
        """Fit to a ``sample`` of the vectors, the first ``pivots`` of which serve as pivots."""
        if not len(sample):  # then there is nothing to search, either
            return
        self._mean = sample.mean(axis=0)
        self._square = np.quantile(((sample - self._mean) ** 2).sum(axis=1), 0.95)
        self.pivots = self.place(sample[:pivots])

    def place(self, vectors: np.ndarray) -> np.ndarray:
        shifted = vectors - self._mean
        rest = np.maximum(self._square - (shifted**2).sum(axis=1), 0.0)
        return np.column_stack([shifted, np.sqrt(rest)])

    def ask(self, queries: np.ndarray) -> np.ndarray:
        # Largest components first come to 1, for squares of huge numbers overflow.
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        scaled *= np.sqrt(self._square) / np.linalg.norm(scaled, axis=1, keepdims=True)
        return np.column_stack([scaled, np.zeros(len(queries))])

    def nearest(self, placed: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` pivots nearest to each place, nearest first."""
        away = (self.pivots**2).sum(axis=1) - 2 * placed @ self.pivots.T
        return np.argsort(away, axis=1, kind="stable")[:, :count]


class InvertedFiles:
    """Pivot files over one block of vectors, which come in order of their ids."""

    def __init__(self, vectors: np.ndarray, space: PivotSpace, posted: int):
        pivots = len(space.pivots)
        self._vectors, self._posted = vectors, min(posted, pivots)
        order = space.nearest(space.place(vectors), self._posted)
        rows = np.repeat(np.arange(len(vectors)), self._posted)
        ranks = np.tile(np.arange(self._posted, dtype=np.int32), len(vectors))
        by_pivot = np.argsort(order.ravel(), kind="stable")
        cuts = np.searchsorted(order.ravel()[by_pivot], np.arange(1, pivots))
        self._rows, self._ranks = np.split(rows[by_pivot], cuts), np.split(ranks[by_pivot], cuts)

    def search(self, query: np.ndarray, pivots: np.ndarray, share: float, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the candidates of smallest footrule distance.

        A vector missing from a pivot's file counts as ranking it just after the
        posted ones.  Takes ``share`` of the block, ``least`` rows at least;
        equal distances go to smaller ids.
        """
        total = np.full(len(self._vectors), sum(self._posted - i for i in range(len(pivots))), np.int64)
        for rank, pivot in enumerate(pivots):
            total[self._rows[pivot]] += np.abs(self._ranks[pivot] - rank) - (self._posted - rank)
        count = min(len(total), max(least, int(np.ceil(share * len(total)))))
        keyed = total * len(total) + np.arange(len(total))
        rows = np.argpartition(keyed, count - 1)[:count]
        # Row-wise sums give equal vectors equal products.
        return rows, (self._vectors[rows] * query).sum(axis=1)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    pivots: int = 128,
    posted: int = 64,
    visited: int = 32,
    share: float = 0.4,
    block_rows: int = 16384,
) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, nearest first.

    Both inputs need vec_id and embedding (array of numbers, one length).  The
    index covers every row of ``vectors``; only its ``pivots``, the mean and the common
    length come from a sample of 2,048, chosen by the hash of their ids.  ``posted`` is how many pivots' files a
    vector enters, ``visited`` how many a query reads, ``share`` the part of
    each block reranked: more of each means better recall and more work.

    Null or zero vectors, those with null or non-finite components and null ids
    take no part.  Rows repeated under one id count once (the smallest vector).
    A query never finds its own id.  Returns query_id, rank (from 1), vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
        return rows.groupBy("vec_id").agg(F.min("v").alias("v"))

    checkpoint_dir(vectors.sparkSession)
    indexed, asked = usable(vectors).checkpoint(), usable(queries)
    sample = indexed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(pivots, SAMPLE))
    space = PivotSpace(np.array([row["v"] for row in sample.collect()]), pivots)

    def dealt(rows: DataFrame, count: int) -> DataFrame:
        return rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))

    index_blocks = -(-indexed.count() // block_rows) or 1
    query_blocks = -(-asked.count() // block_rows) or 1
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = dealt(indexed, index_blocks).withColumn("query_block", each(query_blocks))
    right = dealt(asked, query_blocks).withColumnRenamed("block", "query_block").withColumn("block", each(index_blocks))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("vec_id")
        values = table["v"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy(), values.reshape(len(table), -1)

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(index) and len(asked):
            (ids, block), (query_ids, wanted) = matrix(index), matrix(asked)
            files = InvertedFiles(block, space, posted)
            for query_id, query, near in zip(query_ids, wanted, space.nearest(space.ask(wanted), min(visited, posted)), strict=True):
                rows, scores = files.search(query, near, share, k + 1)
                rows, scores = rows[ids[rows] != query_id], scores[ids[rows] != query_id]
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
        columns = [np.concatenate([x[i] for x in found]) if found else np.empty(0) for i in range(3)]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)], ["query_id", "vec_id", "score"])

    cells = ["block", "query_block"]
    found = left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
