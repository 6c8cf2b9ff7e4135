"""Point-to-center joins: distances, nearest-center labels, cluster totals.

Points are never shuffled to meet their centers.  The centers of every group
(at most k per group, checked when they are collected) travel to the tasks
inside the task closure, and each task labels its own points with an
Arrow-batched NumPy kernel.  Totals per center are pre-aggregated inside
each task, so the shuffle carries one row per task, group and center.

Convention: a centers table has group key columns plus ``center_id`` (int)
and ``center`` (array<double>).  Key columns shared with the points join
them; any further key columns (for example ``k`` when several k are fitted at
once) replicate each point once per variant.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.functions.vectors import euclidean
from quarry.operators import kernels
from quarry.session import BROADCAST_ROW_LIMIT

CENTER_COLS = ("center_id", "center")


def center_keys(centers: DataFrame) -> list[str]:
    """The key columns of a centers table: all but ``center_id`` and ``center``."""
    return [c for c in centers.columns if c not in CENTER_COLS]


@dataclass
class CenterSet:
    """A small set of centers held on the driver: at most k per group.

    ``rows`` are (key tuple, center_id, center) with the key values in the
    order of ``key_fields``.  Iterative jobs pass a CenterSet from one step
    to the next, so each step costs one Spark job.
    """

    key_fields: list[T.StructField]
    rows: list[tuple[tuple, int, list[float]]]

    @property
    def keys(self) -> list[str]:
        return [f.name for f in self.key_fields]

    @classmethod
    def from_df(cls, centers: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> "CenterSet":
        """Collect a centers table; more than ``limit`` rows is an error."""
        ckeys = center_keys(centers)
        rows = centers.select(*ckeys, "center_id", "center").limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError("too many centers to ship to every task")
        fields = [centers.schema[k] for k in ckeys]
        return cls(fields, [(tuple(r[k] for k in ckeys), int(r["center_id"]), list(r["center"])) for r in rows])

    def lookup(self) -> kernels.CenterLookup:
        return kernels.build_lookup(self.rows)

    def dim(self) -> int:
        return max((len(c) for _, _, c in self.rows), default=0)

    def schema(self) -> T.StructType:
        return T.StructType(self.key_fields + [T.StructField("center_id", T.IntegerType()),
                                               T.StructField("center", T.ArrayType(T.DoubleType()))])

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(*k, cid, c) for k, cid, c in self.rows], schema=self.schema())


def as_center_set(centers: "DataFrame | CenterSet") -> CenterSet:
    return centers if isinstance(centers, CenterSet) else CenterSet.from_df(centers)


def with_variants(points: DataFrame, centers: "DataFrame | CenterSet", keys: Sequence[str]) -> DataFrame:
    """Replicate points once per variant key of the centers (a no-op without variants)."""
    cs = as_center_set(centers)
    extra = [f for f in cs.key_fields if f.name not in keys]
    if not extra:
        return points
    pos = [cs.keys.index(k) for k in [*keys, *[f.name for f in extra]]]
    values = sorted({tuple(key[i] for i in pos) for key, _, _ in cs.rows})
    schema = T.StructType([cs.key_fields[i] for i in pos])
    variants = points.sparkSession.createDataFrame(values, schema=schema)
    return points.join(F.broadcast(variants), list(keys)) if keys else points.crossJoin(F.broadcast(variants))


def center_distances(points: DataFrame, centers: DataFrame, keys: Sequence[str] = ("set_id",), vec_col: str = "vec") -> DataFrame:
    """One row per point and center of its group, with the Euclidean ``dist``."""
    c = centers.withColumnRenamed("center", "_center")
    joined = points.join(c, list(keys)) if keys else points.crossJoin(F.broadcast(c))
    return joined.withColumn("dist", euclidean(vec_col, "_center")).drop("_center")


def assign_nearest(points: DataFrame, centers: DataFrame, keys: Sequence[str] = ("set_id",), vec_col: str = "vec",
                   keep_unplaced: bool = False) -> DataFrame:
    """Add ``center_id`` and ``dist`` of each point's nearest center (ties: lowest id).

    Points whose group has no center are dropped or, with ``keep_unplaced``,
    get nulls.  The result keeps the point columns plus any variant key of the
    centers.
    """
    cs = as_center_set(centers)
    pts = with_variants(points, cs, keys)
    schema = T.StructType(
        pts.schema.fields
        + [T.StructField("center_id", T.IntegerType()), T.StructField("dist", T.DoubleType())]
    )
    out = pts.mapInArrow(kernels.assign_batches(cs.lookup(), cs.keys, vec_col), schema)
    return out if keep_unplaced else out.filter(F.col("center_id").isNotNull())


def center_partials(points: DataFrame, centers: "DataFrame | CenterSet", keys: Sequence[str] = ("set_id",),
                    weight_col: str | None = None, vec_col: str = "vec") -> DataFrame:
    """Per task, group and served center: n, w, d, wd, dmax and weighted coordinate sums ``s``.

    One pass with no shuffle; at most one row per task and center.
    """
    cs = as_center_set(centers)
    needed = list(dict.fromkeys([*keys, vec_col] + ([weight_col] if weight_col else [])))
    pts = points.select(*needed)  # variants are looped inside the kernel, not replicated
    out_schema = T.StructType(
        list(cs.key_fields)
        + [T.StructField("center_id", T.IntegerType()), T.StructField("n", T.LongType()),
           T.StructField("w", T.DoubleType()), T.StructField("d", T.DoubleType()),
           T.StructField("wd", T.DoubleType()), T.StructField("dmax", T.DoubleType()),
           T.StructField("s", T.ArrayType(T.DoubleType()))]
    )
    return pts.mapInArrow(
        kernels.partial_sum_batches(cs.lookup(), cs.keys, vec_col, weight_col, to_arrow_schema(out_schema),
                                    point_keys=list(keys)),
        out_schema,
    )


def center_totals(points: DataFrame, centers: "DataFrame | CenterSet", keys: Sequence[str] = ("set_id",),
                  weight_col: str | None = None, vec_col: str = "vec", sums: bool = True) -> DataFrame:
    """Per served center: n, mass, sum_dist, wdist, max_dist and (optionally) ``_s0..``.

    ``_s{i}`` is the weighted sum of coordinate i.  Each task emits one row per
    group and center it saw; the final aggregate adds them up, with one column
    per dimension so that the buffer stays fixed-width.
    """
    cs = as_center_set(centers)
    ckeys = cs.keys
    dim = cs.dim()
    partial = center_partials(points, cs, keys, weight_col, vec_col)
    # One SQL statement keeps planning to a single call however many dimensions there are.
    view = f"quarry_partial_{uuid.uuid4().hex}"
    partial.createOrReplaceTempView(view)
    group = ", ".join(f"`{k}`" for k in [*ckeys, "center_id"])
    cols = ["sum(n) AS n", "CAST(sum(w) AS BIGINT) AS mass", "sum(d) AS sum_dist", "sum(wd) AS wdist",
            "max(dmax) AS max_dist"]
    if sums:
        cols += [f"sum(get(s, {i})) AS _s{i}" for i in range(dim)]
    out = points.sparkSession.sql(f"SELECT {group}, {', '.join(cols)} FROM {view} GROUP BY {group}")
    points.sparkSession.catalog.dropTempView(view)
    return out


def cluster_stats(points: DataFrame, centers: "DataFrame | CenterSet", keys: Sequence[str] = ("set_id",),
                  weight_col: str | None = None, vec_col: str = "vec") -> DataFrame:
    """Every center (served or not): n, mass, sum_dist, wdist, max_dist.

    Centers that serve no point get n = 0 and mass = 0 and null distances.
    """
    cs = as_center_set(centers)
    tot = center_totals(points, cs, keys, weight_col, vec_col, sums=False)
    return (
        cs.to_df(points.sparkSession).join(tot, [*cs.keys, "center_id"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
        .withColumn("mass", F.coalesce("mass", F.lit(0)).cast("long"))
    )


def cluster_weights(points: DataFrame, centers: DataFrame, keys: Sequence[str] = ("set_id",)) -> DataFrame:
    """Number of points nearest each center, 0 for centers that serve none."""
    stats = cluster_stats(points, centers, keys)
    return stats.select(*center_keys(centers), "center_id", F.col("n").alias("weight"))


def assigned_stats(assigned: DataFrame, centers: DataFrame, weight_col: str | None = None) -> DataFrame:
    """``cluster_stats`` from points already labelled with center_id and dist."""
    keys = center_keys(centers)
    w = F.col(weight_col) if weight_col else F.lit(1)
    agg = assigned.groupBy(*keys, "center_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(w).cast("long").alias("mass"),
        F.sum("dist").alias("sum_dist"),
        F.max("dist").alias("max_dist"),
        F.sum(w * F.col("dist")).alias("wdist"),
    )
    return (
        centers.join(agg, [*keys, "center_id"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
        .withColumn("mass", F.coalesce("mass", F.lit(0)).cast("long"))
    )


def kmedian_objective(assigned: DataFrame, keys: Sequence[str] = ("set_id",)) -> DataFrame:
    """Per group: ``n``, ``total_dist`` and the unweighted mean distance ``objective``."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum("dist").alias("total_dist"),
        (F.sum("dist") / F.count(F.lit(1))).alias("objective"),
    ]
    return assigned.groupBy(*keys).agg(*aggs) if keys else assigned.agg(*aggs)
