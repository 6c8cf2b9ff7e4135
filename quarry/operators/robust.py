"""Clustering by distance rather than by means: outliers left out, geometric medians, unbiased samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.functions.random import keyed_uniform
from quarry.operators import kernels
from quarry.operators.coreset import build_coreset, coreset_kmedian, coreset_rows
from quarry.operators.ranking import largest
from quarry.operators.vectors import CenterSet, assign_nearest
from quarry.session import stable

# Local centers for each center wanted, and runs to choose from, where outliers are left out.
DETAIL = 8
TRIES = 10
# A point this near to a center, against the mean distance of its points, counts as being at it.
TOUCHING = 1e-4


def clustering_with_outliers(points: DataFrame, k: int, share: float = 0.01, iters: int = 10, n_parts: int = 16, seed: int = 42,
                             keys: Sequence[str] = ("set_id",), id_col: str = "point_id",
                             vec_col: str = "vec") -> tuple[DataFrame, DataFrame]:
    """Cluster each group while leaving out the ``share`` of its points that lie farthest from their centers.

    A coreset with ``DETAIL`` times more local centers than k keeps far points apart
    from the rest.  It is clustered several times, every step leaving out the
    farthest share of its weight, and the best result is used.  All points are
    then placed, and exactly floor(n * share) of each group, the farthest, with
    ties to the lowest id, are its outliers.

    Returns the centers (keys, center_id, center, n_served, n_outliers, cutoff,
    objective) and the outliers (id, keys, distance).  ``n_served`` and the mean
    distance ``objective`` are over the inliers, ``cutoff`` is the smallest
    distance of an outlier, null without any.
    """
    keys = list(keys)
    pts = stable(points.select(*keys, id_col, vec_col))
    local = coreset_rows(build_coreset(pts, DETAIL * k, n_parts, 1, seed, keys, id_col, vec_col), DETAIL * k)
    schema = T.StructType([*[pts.schema[c] for c in keys], *T.StructType.fromDDL("center_id int, center array<double>")])
    body = kernels.cluster_inliers(keys, k, share, iters, TRIES, seed, to_arrow_schema(schema))
    # At most DETAIL * k rows for each part of a group.
    centers = CenterSet.from_df(local.groupBy(*keys).applyInArrow(body, schema))

    placed = assign_nearest(pts, centers.to_df(pts.sparkSession), keys, vec_col).drop(vec_col).checkpoint()
    # The tolerance keeps, say, 0.01 * 300 from counting as just below 3.
    out = largest(placed, keys, "dist", id_col, F.floor(F.col("n") * share + 1e-9)).checkpoint()
    last = out.groupBy(*keys).agg(F.max_by(F.struct("dist", id_col), "place").alias("last"))
    nearer = F.col("dist") < F.col("last.dist")
    tied = (F.col("dist") == F.col("last.dist")) & (F.col(id_col) > F.col(f"last.{id_col}"))
    kept = placed.join(last, keys, "left").where(F.col("last").isNull() | nearer | tied)
    served = kept.groupBy(*keys, "center_id").agg(F.count("*").alias("n_served"), F.sum("dist").alias("_sum"))
    groups = served.groupBy(*keys).agg((F.sum("_sum") / F.sum("n_served")).alias("objective"))
    beyond = out.groupBy(*keys).agg(F.count("*").alias("n_outliers"), F.min("dist").alias("cutoff"))
    result = centers.to_df(pts.sparkSession).join(served, [*keys, "center_id"], "left").join(groups, keys).join(beyond, keys, "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (
        result.select(*keys, "center_id", "center", zero("n_served"), zero("n_outliers"), "cutoff", "objective"),
        out.select(id_col, *keys, F.col("dist").alias("distance")),
    )


def pull(points: DataFrame, centers: CenterSet, reach: dict[tuple, float], keys: Sequence[str], vec_col: str) -> dict[tuple, tuple]:
    """Per (key, center_id): points served, of these within ``reach`` of the center, total distance, sum of 1/d and of x/d."""
    schema = T.StructType(
        [*centers.key_fields, *T.StructType.fromDDL("center_id int, n long, n_at long, d double, w double, s array<double>")]
    )
    body = kernels.pull_batches(centers.lookup(), reach, list(keys), vec_col, to_arrow_schema(schema))
    sums = [F.sum(c).alias(c) for c in ("n", "n_at", "d", "w")] + [F.array(*[F.sum(F.get("s", F.lit(i))) for i in range(centers.dim())]).alias("s")]
    found = points.select(*keys, vec_col).mapInArrow(body, schema).groupBy(*keys, "center_id").agg(*sums).collect()
    return {(tuple(r[c] for c in keys), r["center_id"]): (r["n"], r["n_at"], r["d"], r["w"], r["s"]) for r in found}


def toward_median(center: Sequence[float], n_at: int, w: float, s: Sequence[float]) -> list[float]:
    """Next place on the way to the geometric median (Weiszfeld, with Vardi and Zhang's care for points at the center)."""
    if w == 0:
        return list(center)
    c = np.asarray(center)
    s = np.array(s[: len(c)])
    force = np.linalg.norm(s - w * c)
    stay = min(1.0, n_at / force) if force > 0 else 1.0
    return ((1 - stay) * s / w + stay * c).tolist()


def refine_to_medians(points: DataFrame, centers: "DataFrame | CenterSet", keys: Sequence[str] = ("set_id",), vec_col: str = "vec",
                      tolerance: float = 1e-5, most_steps: int = 200) -> DataFrame:
    """Move centers to the geometric medians of the points nearest them.

    Each step assigns the points anew and brings every center closer to the
    median of its own, which never raises a group's mean distance.  A group is
    done once a step lowers it by less than ``tolerance``, relative to it; it
    drops out of later passes.

    Returns keys, center_id, center, n_served, start_objective and objective.
    """
    pts = stable(points.select(*keys, vec_col))
    cur = centers if isinstance(centers, CenterSet) else CenterSet.from_df(centers)
    start, last, done, reach = {}, {}, {}, {}
    for step in range(most_steps + 1):
        found = pull(pts, cur, reach, keys, vec_col)
        totals: dict[tuple, list[float]] = {}
        for (key, _), (n, _, d, _, _) in found.items():
            total = totals.setdefault(key, [0, 0.0])
            total[0], total[1] = total[0] + n, total[1] + d
        moving = []
        for key, center_id, center in cur.rows:
            n, d = totals.get(key, (0, 0.0))
            objective = d / n if n else None
            start.setdefault(key, objective)
            settled = not n or step == most_steps or key in last and last[key] - objective <= tolerance * objective
            served = found.get((key, center_id), (0, 0, 0.0, 0.0, []))
            if settled:
                done[key, center_id] = (*key, center_id, list(center), served[0], start[key], objective)
            else:
                moving.append((key, center_id, toward_median(center, served[1], served[3], served[4])))
        if not moving:
            break
        last = {key: d / n for key, (n, d) in totals.items()}
        reach = {center: TOUCHING * d / n for center, (n, _, d, _, _) in found.items() if n}
        cur = CenterSet(cur.key_fields, moving)
    fields = T.StructType.fromDDL("center_id int, center array<double>, n_served long, start_objective double, objective double")
    return pts.sparkSession.createDataFrame(list(done.values()), T.StructType([*cur.key_fields, *fields]))


def importance_coreset(points: DataFrame, size: int, k: int = 8, n_parts: int = 16, iters: int = 3, seed: int = 42,
                       keys: Sequence[str] = ("set_id",), id_col: str = "point_id", vec_col: str = "vec") -> DataFrame:
    """At most ``size`` weighted points per group that give its mean distance to any centers without bias.

    A point's importance grows with its distance from its center in a k-median
    clustering, and is higher in small clusters.  Priority sampling (Duffield,
    Lund and Thorup, 2007) keeps the points of largest importance / u, u uniform;
    the first one left out sets the threshold that the weights make up for.
    Groups of at most ``size`` points keep all with weight 1.

    Returns id, keys, vec and weight.
    """
    keys = list(keys)
    pts = stable(points.select(*keys, id_col, vec_col))
    centers = coreset_kmedian(pts, k, n_parts, iters, seed, keys, id_col, vec_col).centers
    placed = assign_nearest(pts, centers.select(*keys, "center_id", "center"), keys, vec_col)
    whole = centers.groupBy(*keys).agg(F.sum("n_served").alias("_n"))
    # A center that serves no point has no share of the set, and no point asks for it.
    facts = centers.where("n_served > 0").join(whole, keys).select(*keys, "center_id", "objective", (F.col("_n") / (k * F.col("n_served"))).alias("_rare"))
    importance = 1 + F.col("_rare") + F.coalesce(F.try_divide("dist", "objective"), F.lit(0.0))
    scored = placed.join(facts, [*keys, "center_id"]).withColumn("_importance", importance)
    scored = scored.withColumn("_priority", F.col("_importance") / keyed_uniform(seed, "importance", 0, id_col))
    scored = scored.select(*keys, id_col, vec_col, "_importance", "_priority").checkpoint()
    best = largest(scored, keys, "_priority", id_col, F.lit(size + 1)).checkpoint()
    threshold = best.where(F.col("place") == size).select(*keys, F.col("_priority").alias("_threshold"))
    weight = F.greatest(F.lit(1.0), F.coalesce("_threshold", F.lit(0.0)) / F.col("_importance"))
    return best.where(F.col("place") < size).join(threshold, keys, "left").select(id_col, *keys, vec_col, weight.alias("weight"))
