"""Coreset k-median in three rounds.

Round 1 splits each group's points into ``n_parts`` parts by a keyed hash and
clusters every part on its own; each local center is weighted by the points
nearest it.  Round 2 clusters the weighted local centers into k final ones.
Round 3 scores every point against these.

Rounds 1 and 2 are the same tree.  A group, be it a part of the points or a
set's local centers, is cut into pieces that fit a task.  Each piece is
reduced to some weighted centers; the centers of many pieces make a new piece,
and so on until one is left, which gets the group's centers.  Most groups
consist of one piece, so that the first level is the last.  Whatever the number
of points, each point is moved once, to the task that holds its piece.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.functions.random import keyed_uniform
from quarry.operators import kernels
from quarry.operators.clustering import final_stats
from quarry.operators.sampling import assign_parts
from quarry.operators.vectors import CenterSet
from quarry.session import stable

log = logging.getLogger(__name__)

# Rows that one task clusters at once.
PIECE_ROWS = 1 << 16
# Centers that a piece of several keeps, for each center wanted in the end.
SPARE = 16


def _check(k: int, n_parts: int, iters: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")
    if n_parts < 1:
        raise ValueError("n_parts must be at least 1")
    if iters < 0:
        raise ValueError("iters must be at least 0")


def cluster_groups(rows: DataFrame, keys: Sequence[str], ks: Sequence[int], iters: int, seed: int,
                   own_k: str | None = None, carry_previous: bool = False, idle: bool = False,
                   piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Cluster the weighted rows of each group: seeding by weight times distance, then ``iters`` means.

    ``rows`` has the keys, row_id (long, telling a group's rows apart), vec and
    weight.  Each group is clustered once for every number of centers in ``ks``,
    or into as many as its key column ``own_k`` says (at most max(ks)).  Returns
    keys, k, center_id, vec and weight, the total weight nearest the center.
    Centers without weight are left out unless ``idle``.  A group's weights sum to
    those of its rows at every level of the tree.
    """
    keys = list(keys)
    spare = SPARE * max(ks)
    if piece_rows < 2 * spare:
        raise ValueError(f"piece_rows must be at least {2 * spare}, to merge two pieces or more")
    pieces = F.ceil(F.count(F.lit(1)) / piece_rows).cast("int").alias("left")
    sizes = rows.groupBy(*keys).agg(pieces)
    most = sizes.agg(F.max("left")).first()[0] or 1
    sized = rows.join(sizes, keys) if keys else rows.crossJoin(sizes)
    piece = F.floor(keyed_uniform(seed, "piece", 0, "row_id") * F.col("left")).cast("int")
    k_column = [] if own_k else [F.lit(0).alias("k")]
    level = sized.select(*keys, *k_column, piece.alias("piece"), "left", F.col("row_id").cast("long").alias("row_id"),
                         "vec", F.col("weight").cast("long").alias("weight"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in level.schema])
    level = level.to(schema)
    body = kernels.cluster_groups(keys, list(ks), own_k, spare, iters, seed, carry_previous, idle, to_arrow_schema(schema))
    merged = piece_rows // spare
    while True:
        level = level.groupBy(*keys, "piece").applyInArrow(body, schema)
        if most == 1:
            return level.select(*keys, *([] if own_k else ["k"]), F.col("row_id").cast("int").alias("center_id"), "vec", "weight")
        most = math.ceil(most / merged)
        number = F.when(F.col("left") > 0, F.pmod("piece", F.lit(merged)) * spare).otherwise(0) + F.col("row_id")
        level = level.withColumns({
            "row_id": number.cast("long"),
            "piece": F.floor(F.col("piece") / merged).cast("int"),
            "left": F.ceil(F.col("left") / merged).cast("int"),
        }).to(schema)


def build_coreset(points: DataFrame, k: int, n_parts: "int | str", iters: int, seed: int = 42,
                  keys: Sequence[str] = ("set_id",), id_col: str = "point_id", vec_col: str = "vec",
                  carry_previous: bool = False, weight_col: str | None = None) -> DataFrame:
    """Round 1: cluster each part alone and weight its centers by what they serve.

    ``n_parts`` is a number or the name of a column holding each group's.  With
    unit weights (``weight_col`` None) a center's weight is the number of part
    points nearest it; with ``weight_col`` (re-coresetting weighted rows) it is
    their total weight.  Returns keys, part, center_id, vec, weight; zero-weight
    centers and empty parts give no rows, and the weights of a group sum to its
    point count (or total weight).
    """
    _check(k, 1 if isinstance(n_parts, str) else n_parts, iters)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    parted = assign_parts(points, id_col, n_parts, seed)
    rows = parted.select(*keys, "part", F.col(id_col).alias("row_id"), F.col(vec_col).alias("vec"), weight.alias("weight"))
    return cluster_groups(rows, [*keys, "part"], [k], iters, seed, carry_previous=carry_previous).drop("k")


def coreset_rows(coreset: DataFrame, k: int) -> DataFrame:
    """Give each coreset row a long id that is unique in its group (part * k + center_id) for keyed draws."""
    return coreset.withColumn("row_id", F.col("part").cast("long") * k + F.col("center_id"))


def cluster_coreset(coreset: DataFrame, k: int, iters: int, seed: int = 42, keys: Sequence[str] = ("set_id",),
                    local_k: int | None = None, carry_previous: bool = False, own_k: str | None = None) -> DataFrame:
    """Round 2: weighted clustering of the coreset rows into at most k centers per group.

    ``local_k`` is the most centers that a part has (by default k).  ``own_k``
    names a key column with each group's own k (at most ``k``).  Returns keys,
    center_id, center and weight, the total coreset weight nearest it.
    """
    out = cluster_groups(coreset_rows(coreset, local_k or k), keys, [k], iters, seed, own_k, carry_previous, idle=True)
    return out.select(*keys, "center_id", F.col("vec").alias("center"), "weight")


@dataclass
class CoresetResult:
    """Final centers with n_served and objective, the coreset, and seconds per round."""

    centers: DataFrame
    coreset: DataFrame
    timings: dict[str, float] = field(default_factory=dict)


def _three_rounds(points: DataFrame, k: int, n_parts: "int | str", iters: int, seed: int, keys: Sequence[str],
                  id_col: str, vec_col: str, carry_previous: bool) -> CoresetResult:
    t0 = time.perf_counter()
    coreset = stable(build_coreset(points, k, n_parts, iters, seed, keys, id_col, vec_col, carry_previous))
    t1 = time.perf_counter()
    final = CenterSet.from_df(cluster_coreset(coreset, k, iters, seed, keys, k, carry_previous).drop("weight"))
    if not final.rows:
        raise ValueError("there are no points to cluster")
    t2 = time.perf_counter()
    stats = final_stats(points, final, keys, None, vec_col)
    timings = {"round1": t1 - t0, "round2": t2 - t1, "round3": time.perf_counter() - t2}
    log.info("coreset k-median rounds (s): %s", timings)
    return CoresetResult(stats.select(*keys, "center_id", "center", F.col("n").alias("n_served"), "objective"), coreset, timings)


def coreset_kmedian(points: DataFrame, k: int, n_parts: int, iters: int, seed: int = 42,
                    keys: Sequence[str] = ("set_id",), id_col: str = "point_id", vec_col: str = "vec",
                    carry_previous: bool = False) -> CoresetResult:
    """Coreset k-median of each group, scored over all of its points.

    ``centers`` has keys, center_id, center, n_served (points nearest it,
    ties to the lowest center_id) and objective (the group's mean Euclidean
    distance to its nearest center, over every point).  Raises ValueError
    without any points, for then there is no mean distance.
    """
    _check(k, n_parts, iters)
    pts = stable(points.select(*keys, id_col, vec_col))
    return _three_rounds(pts, k, n_parts, iters, seed, keys, id_col, vec_col, carry_previous)


def coreset_kmedian_by_worker(points: DataFrame, k: int, rows_per_part: int, iters: int, seed: int = 42,
                              keys: Sequence[str] = ("set_id",), id_col: str = "point_id",
                              vec_col: str = "vec") -> CoresetResult:
    """Coreset k-median with parts of about ``rows_per_part`` points, as many as each group needs.

    ``points`` should be a table or checkpoint, for it is read a few times.
    ``centers`` has the columns of :func:`coreset_kmedian` and ``n_parts``.
    """
    _check(k, 1, iters)
    if rows_per_part < 1:
        raise ValueError("rows_per_part must be at least 1")
    n_parts = F.ceil(F.count(F.lit(1)) / rows_per_part).cast("int").alias("n_parts")
    sizes = points.groupBy(*keys).agg(n_parts)
    sized = points.select(*keys, id_col, vec_col)
    sized = sized.join(sizes, list(keys)) if keys else sized.crossJoin(sizes)
    res = _three_rounds(sized, k, "n_parts", iters, seed, keys, id_col, vec_col, False)
    res.centers = res.centers.join(sizes, list(keys)) if keys else res.centers.crossJoin(sizes)
    res.centers = res.centers.select(*keys, "center_id", "center", "n_served", "n_parts", "objective")
    return res


def coreset_kmedian_sweep(points: DataFrame, ks: Sequence[int], n_parts: int, iters: int, seed: int = 42,
                          keys: Sequence[str] = ("set_id",), id_col: str = "point_id",
                          vec_col: str = "vec") -> DataFrame:
    """Coreset k-median for several k at once, sharing every pass over the data.

    A smaller k has the first seeds of a larger one, so each part is seeded once
    and refined for all k together; round 2 clusters each (group, k) coreset.
    Returns keys, k, center_id, center, n_served, objective, equal to those of
    :func:`coreset_kmedian` for each k.
    """
    ks = sorted(set(ks))
    if not ks:
        raise ValueError("ks must not be empty")
    _check(ks[0], n_parts, iters)
    pts = stable(points.select(*keys, id_col, vec_col))
    parted = assign_parts(pts, id_col, n_parts, seed)
    rows = parted.select(*keys, "part", F.col(id_col).alias("row_id"), F.col(vec_col).alias("vec"), F.lit(1).alias("weight"))
    coreset = stable(cluster_groups(rows, [*keys, "part"], ks, iters, seed))
    final = cluster_coreset(coreset, ks[-1], iters, seed, [*keys, "k"], own_k="k")
    scored = final_stats(pts, final.drop("weight"), keys, None, vec_col)
    return scored.select(*keys, "k", "center_id", "center", F.col("n").alias("n_served"), "objective")
