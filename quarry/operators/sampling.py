"""Repeatable random choices: parts, uniform picks and distance-weighted draws.

Every draw comes from :func:`quarry.functions.keyed_uniform`, so a result
depends only on the seed and the ids, never on partitioning or row order.

Weighted draws use the exponential race (Efraimidis and Spirakis, 2006): the
row with the smallest -ln(u) / mass is drawn with probability mass / total
mass.  Each task keeps its own best row per group, so a group holding a
third of all rows still costs one row per task in the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql.pandas.types import to_arrow_schema

from quarry.functions.random import keyed_uniform
from quarry.operators import kernels
from quarry.operators.vectors import CenterSet, as_center_set
from quarry.session import stable

# Draws that a pass over the points may serve, and the points that it brings back for each.
STEPS_AHEAD = 16
CANDIDATES = 16


def assign_parts(points: DataFrame, id_col: str, n_parts: "int | str", seed: int, out: str = "part") -> DataFrame:
    """Add ``part`` in [0, n_parts): uniform, independent per id, repeatable from a seed.

    ``n_parts`` is a number or the name of a column holding each row's.
    """
    if not isinstance(n_parts, str) and n_parts < 1:
        raise ValueError("n_parts must be at least 1")
    parts = F.col(n_parts) if isinstance(n_parts, str) else F.lit(n_parts)
    u = keyed_uniform(seed, "part", 0, id_col)
    return points.withColumn(out, F.least(F.floor(u * parts), parts - 1).cast("int"))


def _weight(weight_col: str | None) -> Column:
    return F.col(weight_col).cast("double") if weight_col else F.lit(1.0)


def pick_rows(points: DataFrame, centers: "DataFrame | CenterSet | None", keys: Sequence[str], id_col: str, vec_col: str,
              weight_col: str | None, seed: int, stream: str, step: int, k_col: str | None = None) -> list[Row]:
    """Per group, the winner of one draw: returns Rows of keys, id, vec.

    Without ``centers`` the draw is uniform (the smallest keyed uniform).
    With centers it is the exponential race over w*d, d the distance to the
    nearest center; groups with no positive mass give no row.  Each task
    keeps only its own best row per group, so the shuffle is tiny.
    """
    cols = list(dict.fromkeys([*keys, id_col, vec_col] + ([weight_col] if weight_col else [])
                              + ([k_col] if k_col else [])))
    pts = points.select(*cols, keyed_uniform(seed, stream, step, id_col).alias("_u"))
    lookup = as_center_set(centers).lookup() if centers is not None else None
    out_schema = T.StructType(
        [points.schema[k] for k in keys]
        + [points.schema[id_col], T.StructField("_key", T.DoubleType()), points.schema[vec_col]]
    )
    body = kernels.race_batches(lookup, list(keys), id_col, vec_col, weight_col, "_u", k_col, step,
                                to_arrow_schema(out_schema))
    partial = pts.mapInArrow(body, out_schema)
    # Ties in the race go to the smallest id, so the winner never depends on task order.
    best = F.min_by(F.struct(id_col, vec_col), F.struct("_key", id_col)).alias("_w")
    agg = partial.groupBy(*keys).agg(best) if keys else partial.agg(best)
    return [r for r in agg.select(*keys, f"_w.{id_col}", f"_w.{vec_col}").collect() if r[id_col] is not None]


def sample_next_center(points: DataFrame, centers: DataFrame, keys: Sequence[str] = ("set_id",), weight_col: str | None = "weight",
                       seed: int = 42, step: int = 1, id_col: str = "point_id", vec_col: str = "vec",
                       stream: str = "seed") -> DataFrame:
    """Draw one point per group with probability w*d / sum(w*d).

    d is the distance to the nearest given center of the group.  Groups with
    no positive mass give no row.  Returns keys, id, vec.
    """
    rows = pick_rows(points, centers, keys, id_col, vec_col, weight_col, seed, stream, step)
    schema = T.StructType([points.schema[c] for c in [*keys, id_col, vec_col]])
    return points.sparkSession.createDataFrame(rows, schema=schema)


def _candidates(points: DataFrame, chosen: CenterSet, starts: dict[tuple, int], last: int, keys: Sequence[str], id_col: str,
                vec_col: str, weight_col: str | None, seed: int, stream: str) -> dict[tuple, list[Row]]:
    """Per (group, step), the CANDIDATES rows that lead the race if no further center were chosen before that step."""
    first = min(starts.values())
    us = F.array(*[keyed_uniform(seed, stream, step, id_col) for step in range(first, last)])
    cols = list(dict.fromkeys([*keys, id_col, vec_col] + ([weight_col] if weight_col else [])))
    schema = T.StructType(
        [points.schema[c] for c in keys]
        + [T.StructField("step", T.IntegerType()), T.StructField("_key", T.DoubleType()), points.schema[id_col],
           T.StructField("_d", T.DoubleType()), T.StructField(vec_col, T.ArrayType(T.DoubleType()))]
    )
    body = kernels.candidate_batches(chosen.lookup(), starts, list(keys), id_col, vec_col, weight_col, "_u", first,
                                     CANDIDATES, to_arrow_schema(schema))
    best = points.select(*cols, us.alias("_u")).mapInArrow(body, schema)
    place = F.row_number().over(Window.partitionBy(*keys, "step").orderBy("_key", id_col))
    found: dict[tuple, list[Row]] = {}
    for row in best.withColumn("_place", place).where(F.col("_place") <= CANDIDATES).collect():
        found.setdefault((tuple(row[c] for c in keys), row["step"]), []).append(row)
    return found


def seed_centers(points: DataFrame, k: int, keys: Sequence[str] = ("set_id",), weight_col: str | None = "weight",
                 seed: int = 42, id_col: str = "point_id", vec_col: str = "vec", stream: str = "seed",
                 checkpoint: bool = True, as_set: bool = False) -> "DataFrame | CenterSet":
    """Pick up to k centers per group: one uniformly, then each by weight times distance.

    Center 0 is the point with the smallest keyed uniform (weights ignored).
    Center i is drawn by the exponential race over w*d, d the distance to the
    nearest of centers 0..i-1.  A group stops early when no positive mass is
    left, so its centers are distinct points.

    A pass over the points serves several draws.  A center chosen later can
    only lower a point's distance, and so only raise its race key.  Each pass
    therefore brings back, for every coming step, the points with the smallest
    keys so far; with the centers chosen meanwhile their true keys follow, and
    the best of them has won if it still beats the last one brought back, which
    no other point can undercut.  Else the next pass starts at that step.

    Returns keys, center_id (draw order), id, center; or, with ``as_set``,
    the centers as a :class:`CenterSet`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    pts = stable(points) if checkpoint else points
    key_fields = [pts.schema[c] for c in keys]
    first = pick_rows(pts, None, keys, id_col, vec_col, None, seed, stream, 0)
    chosen = {tuple(r[c] for c in keys): [(r[id_col], list(r[vec_col]))] for r in first}
    waiting = set(chosen) if k > 1 else set()
    while waiting:
        starts = {key: len(chosen[key]) for key in waiting}
        last = min(k, min(starts.values()) + STEPS_AHEAD)
        so_far = CenterSet(key_fields, [(key, i, vec) for key in waiting for i, (_, vec) in enumerate(chosen[key])])
        found = _candidates(pts, so_far, starts, last, keys, id_col, vec_col, weight_col, seed, stream)
        for key, start in starts.items():
            for step in range(start, last):
                rows = found.get((key, step), [])
                best = _winner(rows, [vec for _, vec in chosen[key][start:]], id_col, vec_col)
                if best is None and len(rows) < CANDIDATES:
                    waiting.discard(key)  # no point has any mass left
                    break
                if best is None or (step > start and len(rows) == CANDIDATES and best[0] >= max(r["_key"] for r in rows)):
                    break
                chosen[key].append(best[1:])
            if len(chosen[key]) == k:
                waiting.discard(key)
    if as_set:
        return CenterSet(key_fields, [(key, i, vec) for key, own in chosen.items() for i, (_, vec) in enumerate(own)])
    schema = T.StructType(
        [pts.schema[c] for c in keys]
        + [T.StructField("center_id", T.IntegerType()), pts.schema[id_col],
           T.StructField("center", T.ArrayType(T.DoubleType()))]
    )
    rows = [(*key, i, point, vec) for key, own in chosen.items() for i, (point, vec) in enumerate(own)]
    return pts.sparkSession.createDataFrame(rows, schema=schema)


def _winner(rows: list[Row], new_centers: list[list[float]], id_col: str, vec_col: str) -> tuple[float, int, list[float]] | None:
    """The row (race key, id, vec) that leads once ``new_centers`` count as well; None if none has mass left."""
    best = None
    for row in rows:
        d = min([row["_d"], *(math.dist(row[vec_col], center) for center in new_centers)])
        if d > 0 and (best is None or (row["_key"] * row["_d"] / d, row[id_col]) < best[:2]):
            best = (row["_key"] * row["_d"] / d, row[id_col], list(row[vec_col]))
    return best
