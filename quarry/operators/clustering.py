"""Weighted Lloyd refinement and seeded weighted clustering.

A refinement step is one pass over the points: each task labels its points
with their nearest center and pre-sums weight and weighted coordinates per
(group, center); one hash aggregate adds those partial rows up, with one
column per dimension so that the buffer stays fixed-width.  Only k rows per
group come back to the driver, where the new centers are formed, so every
step is exactly one Spark job with a constant plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.sampling import seed_centers
from quarry.operators.vectors import CenterSet, as_center_set, center_totals
from quarry.session import stable


@dataclass
class StepStats:
    """What one pass measured for each center: served count, weight, distances, sums."""

    n: dict[tuple, int] = field(default_factory=dict)
    mass: dict[tuple, int] = field(default_factory=dict)
    sum_dist: dict[tuple, float] = field(default_factory=dict)
    wdist: dict[tuple, float] = field(default_factory=dict)
    max_dist: dict[tuple, float] = field(default_factory=dict)
    sums: dict[tuple, np.ndarray] = field(default_factory=dict)


def measure(points: DataFrame, cs: CenterSet, keys: Sequence[str], weight_col: str | None,
            vec_col: str = "vec", sums: bool = True) -> StepStats:
    """One pass: per center, the totals of the points nearest it (one Spark job)."""
    tot = center_totals(points, cs, keys, weight_col, vec_col, sums=sums)
    rows = tot.collect()  # at most one row per given center
    dim = cs.dim()
    st = StepStats()
    if not rows:
        return st
    pos = {name: i for i, name in enumerate(rows[0].__fields__)}
    nk = len(cs.keys)
    i_cid, i_n, i_mass, i_sd, i_wd, i_md = (pos[c] for c in ("center_id", "n", "mass", "sum_dist", "wdist", "max_dist"))
    i_s0 = pos["_s0"] if sums and dim else None
    for r in rows:
        t = tuple(r)
        key = (t[:nk], int(t[i_cid]))
        st.n[key] = int(t[i_n])
        st.mass[key] = int(t[i_mass])
        st.sum_dist[key] = float(t[i_sd])
        st.wdist[key] = float(t[i_wd])
        st.max_dist[key] = float(t[i_md])
        if i_s0 is not None:
            st.sums[key] = np.array([v if v is not None else 0.0 for v in t[i_s0:i_s0 + dim]], dtype=np.float64)
    return st


def move(cs: CenterSet, st: StepStats, carry: bool = False) -> CenterSet:
    """New centers from one pass: weighted means, or the carried recurrence.

    A center with no points or zero total weight keeps its place.
    """
    rows = []
    for key, cid, center in cs.rows:
        w = st.mass.get((key, cid), 0)
        if w > 0:
            c = np.asarray(center, dtype=np.float64)
            s = st.sums[(key, cid)][: len(c)]
            new = (c + s) / w if carry else s / w
            rows.append((key, cid, new.tolist()))
        else:
            rows.append((key, cid, list(center)))
    return CenterSet(cs.key_fields, rows)


def group_objectives(cs: CenterSet, st: StepStats) -> dict[tuple, tuple[int, float]]:
    """Per group: (points, unweighted mean distance) from one pass."""
    acc: dict[tuple, list[float]] = {}
    for key, cid, _ in cs.rows:
        n = st.n.get((key, cid), 0)
        a = acc.setdefault(key, [0, 0.0])
        a[0] += n
        a[1] += st.sum_dist.get((key, cid), 0.0)
    return {k: (int(n), d / n) for k, (n, d) in acc.items() if n > 0}


def stats_frame(points: DataFrame, cs: CenterSet, st: StepStats) -> DataFrame:
    """Every center with n, mass, sum_dist, wdist, max_dist and the group objective."""
    obj = group_objectives(cs, st)
    data = []
    for key, cid, center in cs.rows:
        k = (key, cid)
        n = st.n.get(k, 0)
        data.append((*key, cid, center, n, st.mass.get(k, 0), st.sum_dist.get(k, 0.0),
                     st.wdist.get(k) if n else None, st.max_dist.get(k) if n else None,
                     obj.get(key, (0, None))[1]))
    schema = T.StructType(
        cs.schema().fields
        + [T.StructField("n", T.LongType()), T.StructField("mass", T.LongType()),
           T.StructField("sum_dist", T.DoubleType()), T.StructField("wdist", T.DoubleType()),
           T.StructField("max_dist", T.DoubleType()), T.StructField("objective", T.DoubleType())]
    )
    return points.sparkSession.createDataFrame(data, schema=schema)


def update_centroids(points: DataFrame, centers: "DataFrame | CenterSet", keys: Sequence[str] = ("set_id",),
                     weight_col: str | None = "weight", carry: bool = False, vec_col: str = "vec") -> DataFrame:
    """One step: move each center to the weighted mean of the points nearest it.

    With ``carry`` the step adds the previous center to the weighted sum
    before dividing (the carried recurrence).  A
    center with no points or zero total weight keeps its place.  Returns the
    center keys, center_id, center and ``weight`` (total weight served).
    """
    cs = as_center_set(centers)
    st = measure(points, cs, keys, weight_col, vec_col)
    moved = move(cs, st, carry)
    data = [(*key, cid, c, st.mass.get((key, cid), 0)) for key, cid, c in moved.rows]
    schema = T.StructType(moved.schema().fields + [T.StructField("weight", T.LongType())])
    return points.sparkSession.createDataFrame(data, schema=schema)


@dataclass
class LloydResult:
    """Centers after the last step and, per step t, each group's (n, objective) for the centers after t steps."""

    centers: CenterSet
    trace: list[dict[tuple, tuple[int, float]]] = field(default_factory=list)


def lloyd(points: DataFrame, centers: "DataFrame | CenterSet", iters: int, keys: Sequence[str] = ("set_id",),
          weight_col: str | None = "weight", carry_previous: bool = False, vec_col: str = "vec",
          checkpoint: bool = True, trace: bool = False) -> LloydResult:
    """Exactly ``iters`` refinement steps, with no convergence test.

    ``iters = 0`` returns the given centers.  ``carry_previous`` uses the carried
    recurrence (step 1 is a plain mean; step t > 1 divides the
    previous center plus the weighted sum).  With ``trace`` the result lists,
    for t = 0..iters, each group's mean distance to the centers after t
    steps; the pass that moves the centers measures the previous ones, so the
    trace costs one extra pass in all.
    """
    if iters < 0:
        raise ValueError("iters must be at least 0")
    pts = stable(points) if checkpoint and iters > 0 else points
    cur = as_center_set(centers)
    traces = []
    for t in range(1, iters + 1):
        st = measure(pts, cur, keys, weight_col, vec_col)
        if trace:
            traces.append(group_objectives(cur, st))
        cur = move(cur, st, carry_previous and t > 1)
    if trace:
        traces.append(group_objectives(cur, measure(pts, cur, keys, weight_col, vec_col, sums=False)))
    return LloydResult(cur, traces)


def final_stats(points: DataFrame, centers: "DataFrame | CenterSet", keys: Sequence[str] = ("set_id",),
                weight_col: str | None = "weight", vec_col: str = "vec") -> DataFrame:
    """Every center with n, mass, sum_dist, max_dist, wdist and its group's objective (one pass)."""
    cs = as_center_set(centers)
    return stats_frame(points, cs, measure(points, cs, keys, weight_col, vec_col, sums=False))


def weighted_clustering(points: DataFrame, k: int, iters: int, keys: Sequence[str] = ("set_id",),
                        weight_col: str | None = "weight", seed: int = 42, id_col: str = "point_id",
                        vec_col: str = "vec", carry_previous: bool = False, stream: str = "seed",
                        checkpoint: bool = True) -> DataFrame:
    """Seeding by weight times distance, then ``iters`` weighted Lloyd steps, per group.

    Returns, per final center: keys, center_id, center, n (points nearest
    it), mass (their total weight), sum_dist, wdist, max_dist and the group's
    unweighted mean distance ``objective``.  Takes iters + 1 passes and those of the seeding.
    A negative weight makes the job fail.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if iters < 0:
        raise ValueError("iters must be at least 0")
    if weight_col:
        weight = F.col(weight_col)
        negative = F.raise_error(F.lit("weights must not be negative"))
        points = points.withColumn(weight_col, F.when(weight < 0, negative).otherwise(weight))
    pts = stable(points) if checkpoint else points
    seeds = seed_centers(pts, k, keys, weight_col, seed, id_col, vec_col, stream,
                         checkpoint=False, as_set=True)
    centers = lloyd(pts, seeds, iters, keys, weight_col, carry_previous, vec_col, checkpoint=False).centers
    return final_stats(pts, centers, keys, weight_col, vec_col)
