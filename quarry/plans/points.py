"""Point jobs: scoring given centers, refinement, seeding and k-median clustering.

Valid points are those whose vector has exactly the set's dimension, with no
null, NaN or infinite coordinate; a point delivered several times counts
once.  Jobs that reduce each point to a few scalars (a label, a distance)
compute them first and remove repeated deliveries on those slim rows; jobs
that pass over the points many times remove repeats once and checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.random import keyed_uniform
from quarry.functions.vectors import vector_problem
from quarry.operators import clustering, coreset, nearest, robust, sampling, vectors
from quarry.plans.sql import valid_points_sql
from quarry.session import collect_small, stable, table_dir
from quarry.sources.points import classify_points, earliest, valid_point_rows, valid_points
from quarry.sources.tables import read_table, write_table

K = 8
N_PARTS = 16
ITERS = 3
SEED = 42
CORESET_SIZE = 4000
LLOYD_ITERS = 5
SAMPLE_FRACTION = 0.01
SAMPLE_MIN_SET = 20_000
CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def point_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid point rows, repeats still present."""
    return valid_point_rows(read_table(spark, root, "points"), read_table(spark, root, "point_sets"))


def points(spark: SparkSession, root: str) -> DataFrame:
    """Valid points, one per point_id."""
    return valid_points(read_table(spark, root, "points"), read_table(spark, root, "point_sets"))


def given_centers(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's centers: set_id, center_id, center (copies removed)."""
    return read_table(spark, root, "center_sets").select("set_id", "center_id", "center").dropDuplicates(
        ["set_id", "center_id"]
    )


_VALID = valid_points_sql()


# ------------------------------------------------------------- given centers

def center_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every valid point to every center of its set."""
    d = vectors.center_distances(point_rows(spark, root).select("point_id", "set_id", "vec"),
                                 given_centers(spark, root))
    return d.select("point_id", "set_id", "center_id", "dist").dropDuplicates(["point_id", "center_id"])


CENTER_DISTANCES_SQL = f"""
SELECT p.point_id, p.set_id, c.center_id, list_distance(p.vec, c.center) AS dist
FROM ({_VALID}) p JOIN center_sets c USING (set_id)
"""


def _assigned(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    rows = point_rows(spark, root).select("point_id", "set_id", "vec", "ingested_at", *extra)
    a = vectors.assign_nearest(rows, given_centers(spark, root))
    return earliest(a.drop("vec")).drop("ingested_at")


def assign_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Every valid point with its nearest center of the set and the distance."""
    return _assigned(spark, root).select("point_id", "set_id", "center_id", "dist")


_NEAREST = f"""
SELECT point_id, set_id, weight, observed_at, source,
       arg_min(center_id, (list_distance(vec, center), center_id)) AS center_id,
       min(list_distance(vec, center)) AS dist
FROM ({_VALID}) p JOIN center_sets c USING (set_id)
GROUP BY point_id, set_id, weight, observed_at, source
"""

ASSIGN_NEAREST_SQL = f"SELECT point_id, set_id, center_id, dist FROM ({_NEAREST})"

LABELS_WITH_OBSERVATION_SQL = f"SELECT point_id, set_id, center_id, dist, observed_at FROM ({_NEAREST})"

DAILY_OBJECTIVE_SQL = f"""
SELECT set_id, CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS n, avg(dist) AS objective
FROM ({_NEAREST}) GROUP BY 1, 2
"""


def _center_stats(spark: SparkSession, root: str) -> DataFrame:
    a = _assigned(spark, root, "weight")
    return vectors.assigned_stats(a, given_centers(spark, root), "weight")


def cluster_weights(spark: SparkSession, root: str) -> DataFrame:
    """Valid points nearest each given center, 0 for centers that serve none."""
    return _center_stats(spark, root).select("set_id", "center_id", F.col("n").alias("weight"))


CLUSTER_WEIGHTS_SQL = f"""
SELECT c.set_id, c.center_id, count(a.point_id) AS weight
FROM center_sets c LEFT JOIN ({_NEAREST}) a ON a.set_id = c.set_id AND a.center_id = c.center_id
GROUP BY 1, 2
"""


def weighted_cluster_mass(spark: SparkSession, root: str) -> DataFrame:
    """Per given center: points, total weight and weight-averaged distance."""
    s = _center_stats(spark, root)
    return s.select(
        "set_id", "center_id", "n", "mass",
        F.when(F.col("mass") > 0, F.col("wdist") / F.col("mass")).alias("mean_dist"),
    )


WEIGHTED_CLUSTER_MASS_SQL = f"""
SELECT c.set_id, c.center_id, count(a.point_id) AS n, CAST(coalesce(sum(a.weight), 0) AS BIGINT) AS mass,
       CASE WHEN sum(a.weight) > 0 THEN sum(a.weight * a.dist) / sum(a.weight) END AS mean_dist
FROM center_sets c LEFT JOIN ({_NEAREST}) a ON a.set_id = c.set_id AND a.center_id = c.center_id
GROUP BY 1, 2
"""


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per given center: points served, weight, mean and max distance, share of the set."""
    s = _center_stats(spark, root).withColumn("_set_n", F.sum("n").over(Window.partitionBy("set_id")))
    return s.select(
        "set_id", "center_id", "n", "mass",
        F.when(F.col("n") > 0, F.col("sum_dist") / F.col("n")).alias("mean_dist"),
        "max_dist",
        F.when(F.col("_set_n") > 0, F.col("n") / F.col("_set_n")).alias("share"),
    )


CLUSTER_SUMMARY_SQL = f"""
WITH s AS (
  SELECT c.set_id, c.center_id, count(a.point_id) AS n, CAST(coalesce(sum(a.weight), 0) AS BIGINT) AS mass,
         avg(a.dist) AS mean_dist, max(a.dist) AS max_dist
  FROM center_sets c LEFT JOIN ({_NEAREST}) a ON a.set_id = c.set_id AND a.center_id = c.center_id
  GROUP BY 1, 2)
SELECT set_id, center_id, n, mass, mean_dist, max_dist,
       CASE WHEN sum(n) OVER (PARTITION BY set_id) > 0 THEN n / sum(n) OVER (PARTITION BY set_id) END AS share
FROM s
"""


def kmedian_objective(spark: SparkSession, root: str) -> DataFrame:
    """Per set: valid points, total and mean distance to the nearest given center."""
    return vectors.kmedian_objective(_assigned(spark, root), ["set_id"])


KMEDIAN_OBJECTIVE_SQL = f"""
SELECT set_id, count(*) AS n, sum(dist) AS total_dist, avg(dist) AS objective FROM ({_NEAREST}) GROUP BY 1
"""


def objective_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per set and source: valid points, mean and largest distance to the nearest center."""
    a = _assigned(spark, root, "source")
    return a.groupBy("set_id", "source").agg(
        F.count(F.lit(1)).alias("n"), F.avg("dist").alias("objective"), F.max("dist").alias("max_dist")
    )


OBJECTIVE_BY_SOURCE_SQL = f"""
SELECT set_id, source, count(*) AS n, avg(dist) AS objective, max(dist) AS max_dist FROM ({_NEAREST}) GROUP BY 1, 2
"""


def sampled_kmedian_objective(spark: SparkSession, root: str) -> DataFrame:
    """Per set, the mean nearest-center distance of a 1% keyed sample of its points.

    Sets with fewer than 20,000 valid points are scored in full.  The sample
    is a keyed uniform of the point_id, so it is repeatable and independent
    of partitioning.  Sets are counted on slim rows; only the sample is scored.
    """
    rows = point_rows(spark, root)
    sizes = rows.select("set_id", "point_id").distinct().groupBy("set_id").agg(F.count(F.lit(1)).alias("_size"))
    sampled = keyed_uniform(SEED, "sample", 0, "point_id") < SAMPLE_FRACTION
    some = rows.select("point_id", "set_id", "vec", "ingested_at").join(sizes, "set_id").filter(
        (F.col("_size") < SAMPLE_MIN_SET) | sampled
    )
    kept = earliest(vectors.assign_nearest(some.drop("_size"), given_centers(spark, root)).drop("vec"))
    return kept.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_sample"), F.avg("dist").alias("objective_est"))


def embeddings_points(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """The shared embeddings as points: point_id = vec_id, coordinates as doubles, and the ``keep`` columns.

    Rows without a vector, or with a null or non-finite coordinate, cannot be
    placed and are left out.
    """
    e = read_table(spark, root, "embeddings")
    pts = e.select(F.col("vec_id").alias("point_id"), F.col("embedding").cast("array<double>").alias("vec"), *keep)
    return pts.filter(vector_problem("vec", F.size("vec")) == "ok")


def embeddings_objective(spark: SparkSession, root: str) -> DataFrame:
    """Mean distance of every embedding to the nearest of the eight with the lowest ids."""
    pts = embeddings_points(spark, root)
    centers = pts.filter(F.col("point_id") < 8).select(
        F.col("point_id").cast("int").alias("center_id"), F.col("vec").alias("center")
    )
    return vectors.kmedian_objective(vectors.assign_nearest(pts, centers, []), [])


EMBEDDINGS_OBJECTIVE_SQL = """
WITH p AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
           WHERE embedding IS NOT NULL
             AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))),
     d AS (SELECT p.vec_id, min(list_distance(p.v, c.v)) AS dist FROM p, p c WHERE c.vec_id < 8 GROUP BY 1)
SELECT count(*) AS n, sum(dist) AS total_dist, sum(dist) / count(*) AS objective FROM d
"""


# -------------------------------------------------------------- refinement

def _stable_points(spark: SparkSession, root: str) -> DataFrame:
    return stable(points(spark, root).select("point_id", "set_id", "vec", "weight"))


def update_centroids(spark: SparkSession, root: str) -> DataFrame:
    """One weighted-mean step from the given centers."""
    out = clustering.update_centroids(points(spark, root).select("point_id", "set_id", "vec", "weight"),
                                      given_centers(spark, root))
    return out.select("set_id", "center_id", "center", "weight")


UPDATE_CENTROIDS_SQL = f"""
WITH a AS (
  SELECT p.point_id, p.set_id, p.vec, p.weight,
         arg_min(c.center_id, (list_distance(p.vec, c.center), c.center_id)) AS center_id
  FROM ({_VALID}) p JOIN center_sets c USING (set_id)
  GROUP BY p.point_id, p.set_id, p.vec, p.weight),
e AS (SELECT set_id, center_id, weight, unnest(vec) AS x, generate_subscripts(vec, 1) AS i FROM a),
s AS (SELECT set_id, center_id, i, sum(weight * x) AS sx FROM e GROUP BY ALL),
w AS (SELECT set_id, center_id, sum(weight) AS w FROM a GROUP BY ALL),
m AS (SELECT s.set_id, s.center_id, list(sx / w.w ORDER BY i) AS center
      FROM s JOIN w USING (set_id, center_id) WHERE w.w > 0 GROUP BY ALL)
SELECT c.set_id, c.center_id, coalesce(m.center, c.center) AS center, CAST(coalesce(w.w, 0) AS BIGINT) AS weight
FROM center_sets c LEFT JOIN m USING (set_id, center_id) LEFT JOIN w USING (set_id, center_id)
"""


def lloyd_steps_sql(iters: int, carry: bool) -> list[str]:
    """DuckDB CTEs ``c0 .. c{iters}``: the given centers and the centers after each step."""
    ctes = [f"p AS MATERIALIZED ({_VALID})",
            "c0 AS MATERIALIZED (SELECT set_id, center_id, center FROM center_sets)"]
    for t in range(1, iters + 1):
        prev = f"c{t - 1}"
        ctes.append(
            f"a{t} AS MATERIALIZED (SELECT p.point_id, p.set_id, p.vec, p.weight, "
            f"arg_min(c.center_id, (list_distance(p.vec, c.center), c.center_id)) AS center_id "
            f"FROM p JOIN {prev} c USING (set_id) GROUP BY p.point_id, p.set_id, p.vec, p.weight)")
        ctes.append(f"s{t} AS MATERIALIZED (SELECT set_id, center_id, i, sum(weight * x) AS sx FROM "
                    f"(SELECT set_id, center_id, weight, unnest(vec) AS x, generate_subscripts(vec, 1) AS i FROM a{t}) "
                    f"GROUP BY ALL)")
        ctes.append(f"w{t} AS MATERIALIZED (SELECT set_id, center_id, sum(weight) AS w FROM a{t} GROUP BY ALL)")
        value = "(pc.center[s.i] + s.sx) / w.w" if carry and t > 1 else "s.sx / w.w"
        ctes.append(
            f"m{t} AS MATERIALIZED (SELECT s.set_id, s.center_id, list({value} ORDER BY s.i) AS center "
            f"FROM s{t} s JOIN w{t} w USING (set_id, center_id) JOIN {prev} pc USING (set_id, center_id) "
            f"WHERE w.w > 0 GROUP BY ALL)")
        ctes.append(
            f"c{t} AS MATERIALIZED (SELECT c.set_id, c.center_id, coalesce(m.center, c.center) AS center "
            f"FROM {prev} c LEFT JOIN m{t} m USING (set_id, center_id))")
    return ctes


def _objective_sql(step: int) -> str:
    return (f"SELECT set_id, {step} AS step, avg(d) AS objective FROM (SELECT p.point_id, p.set_id, "
            f"min(list_distance(p.vec, c.center)) AS d FROM p JOIN c{step} c USING (set_id) GROUP BY ALL) GROUP BY ALL")


LLOYD_SQL = ("WITH " + ",\n".join(lloyd_steps_sql(5, False)) + f"""
SELECT c.set_id, c.center_id, c.center, o.objective
FROM c5 c LEFT JOIN ({_objective_sql(5)}) o USING (set_id)
""")

LLOYD_CARRY_PREVIOUS_SQL = ("WITH " + ",\n".join(lloyd_steps_sql(3, True))
                            + "\nSELECT set_id, center_id, center FROM c3")

LLOYD_OBJECTIVE_TRACE_SQL = ("WITH " + ",\n".join(lloyd_steps_sql(5, False)) + "\n"
                             + "\nUNION ALL\n".join(_objective_sql(t) for t in range(6)))


def _lloyd(spark: SparkSession, root: str, iters: int, carry: bool, trace: bool = False):
    pts = _stable_points(spark, root)
    res = clustering.lloyd(pts, given_centers(spark, root), iters, carry_previous=carry,
                           checkpoint=False, trace=trace)
    return pts, res


def lloyd(spark: SparkSession, root: str) -> DataFrame:
    """Five weighted Lloyd steps from the given centers, with the final objective."""
    pts, res = _lloyd(spark, root, LLOYD_ITERS, False)
    stats = clustering.final_stats(pts, res.centers)
    return stats.select("set_id", "center_id", "center", "objective")


def lloyd_carry_previous(spark: SparkSession, root: str) -> DataFrame:
    """Three steps of the carried recurrence, which adds the previous center before dividing."""
    _, res = _lloyd(spark, root, ITERS, True)
    return res.centers.to_df(spark).select("set_id", "center_id", "center")


def lloyd_objective_trace(spark: SparkSession, root: str) -> DataFrame:
    """Objective of the centers after each of 0..5 Lloyd steps, per set."""
    _, res = _lloyd(spark, root, LLOYD_ITERS, False, trace=True)
    rows = [(key[0], step, obj) for step, per_set in enumerate(res.trace) for key, (_, obj) in per_set.items()]
    return spark.createDataFrame(rows, "set_id int, step int, objective double")


# ------------------------------------------------------------ seeding

def assign_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each valid point's part (0..15), a keyed hash of its id and the seed."""
    p = earliest(point_rows(spark, root).select("point_id", "set_id", "ingested_at")).drop("ingested_at")
    return sampling.assign_parts(p, "point_id", N_PARTS, SEED)


def sample_next_center(spark: SparkSession, root: str) -> DataFrame:
    """One point per set drawn by weight times distance to the nearest given center."""
    out = sampling.sample_next_center(_stable_points(spark, root), given_centers(spark, root), seed=SEED)
    return out.select("set_id", "point_id", "vec")


def seed_centers(spark: SparkSession, root: str) -> DataFrame:
    """Eight distance-weighted seeds per set."""
    out = sampling.seed_centers(_stable_points(spark, root), K, seed=SEED, checkpoint=False)
    return out.select("set_id", "center_id", "point_id", "center")


def weighted_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Seeding then three weighted Lloyd steps per set; weight served by each center."""
    out = clustering.weighted_clustering(_stable_points(spark, root), K, ITERS, seed=SEED, checkpoint=False)
    return out.select("set_id", "center_id", "center", F.col("mass").alias("weight"))


def direct_kmedian_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Weighted clustering of all points per set, with points served and the objective."""
    out = clustering.weighted_clustering(_stable_points(spark, root), K, ITERS, seed=SEED, checkpoint=False)
    return out.select("set_id", "center_id", "center", F.col("n").alias("n_served"), "objective")


# ------------------------------------------------------------ coreset k-median

def _unit_points(spark: SparkSession, root: str) -> DataFrame:
    return points(spark, root).select("point_id", "set_id", "vec")


def build_coreset(spark: SparkSession, root: str) -> DataFrame:
    """Round 1: local centers of every part with the number of points they serve."""
    return coreset.build_coreset(stable(_unit_points(spark, root)), K, N_PARTS, ITERS, SEED)


def cluster_coreset(spark: SparkSession, root: str) -> DataFrame:
    """Round 2: the weighted coreset of each set clustered into eight centers."""
    cs = stable(build_coreset(spark, root))
    out = coreset.cluster_coreset(cs, K, ITERS, SEED)
    return out.select("set_id", "center_id", "center", "weight")


def coreset_kmedian(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Coreset k-median per set, scored over all valid points.

    The seconds that each round took go to the table ``rounds`` under ``out``
    (by default a folder beneath the session's shared checkpoint folder).
    """
    res = coreset.coreset_kmedian(_unit_points(spark, root), K, N_PARTS, ITERS, SEED)
    rounds = spark.createDataFrame(list(res.timings.items()), "round string, seconds double")
    write_table(rounds, f"{out or table_dir(spark, 'coreset_kmedian', root)}/rounds")
    return res.centers


def embeddings_coreset_kmedian(spark: SparkSession, root: str) -> DataFrame:
    """Coreset k-median (k 8, 4 parts) of the shared embeddings."""
    res = coreset.coreset_kmedian(embeddings_points(spark, root), K, 4, ITERS, SEED, keys=())
    return res.centers


def embedding_cluster_labels(spark: SparkSession, root: str) -> DataFrame:
    """How well the clusters of the shared embeddings match their labels, one row per center.

    ``purity`` is the share of the most frequent label among a cluster's
    labelled points, ``entropy`` that of its labels (0 for a single label);
    both are null without labelled points.
    """
    centers = embeddings_coreset_kmedian(spark, root).select("center_id", "center")
    placed = vectors.assign_nearest(embeddings_points(spark, root, "label"), centers, [])
    # From here on one row per cluster and label.
    counts = placed.groupBy("center_id", "label").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("label").isNotNull(), F.col("n"))
    found = counts.groupBy("center_id").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(known), F.lit(0)).alias("n_labelled"),
        F.min_by("label", F.when(known.isNotNull(), F.struct(-known, F.col("label")))).alias("top_label"),
        F.max(known).alias("_top"),
        F.sum(known * F.ln(known)).alias("_spread"),
    )
    # -sum(p ln p) with p = n / N is ln N - sum(n ln n) / N.
    size = F.nullif("n_labelled", F.lit(0))
    entropy = F.greatest(F.ln(size) - F.col("_spread") / size, F.lit(0.0))
    return centers.join(found, "center_id", "left").select(
        "center_id", "center", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_labelled", F.lit(0)).alias("n_labelled"),
        F.col("top_label").cast("int").alias("top_label"), (F.col("_top") / size).alias("purity"),
        F.when(size.isNotNull(), entropy).alias("entropy"),
    )


def kmedian_with_outliers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clusters of each set without its farthest 1% of points, which go to the table ``outliers`` under ``out``."""
    centers, far = robust.clustering_with_outliers(_unit_points(spark, root), K, 0.01, n_parts=N_PARTS, seed=SEED)
    write_table(far, f"{out or table_dir(spark, 'kmedian_with_outliers', root)}/outliers")
    return centers


def kmedian_true_medians(spark: SparkSession, root: str) -> DataFrame:
    """Coreset k-median centers moved on to the geometric medians of their points."""
    pts = stable(_unit_points(spark, root))
    start = coreset.coreset_kmedian(pts, K, N_PARTS, ITERS, SEED).centers
    return robust.refine_to_medians(pts, start.select("set_id", "center_id", "center"))


def importance_coreset(spark: SparkSession, root: str) -> DataFrame:
    """At most 4,000 weighted points per set that estimate its mean distance to any centers."""
    return robust.importance_coreset(_unit_points(spark, root), CORESET_SIZE, K, N_PARTS, ITERS, SEED)


def novel_points(spark: SparkSession, root: str, since: dt.datetime = CUTOFF) -> DataFrame:
    """Every point observed from ``since`` on, with the nearest earlier point of its set."""
    pts = points(spark, root).select("point_id", "set_id", "vec", "observed_at")
    recent = F.col("observed_at") >= F.lit(since)
    found = nearest.nearest_rows(pts.where(recent), pts.where(~recent))
    return found.select("point_id", "set_id", "nearest_id", "dist")


def kmedian_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Coreset k-median objective for k = 1..12 per set, sharing passes across k."""
    res = coreset.coreset_kmedian_sweep(_unit_points(spark, root), range(1, 13), N_PARTS, ITERS, SEED)
    return res.groupBy("set_id", "k").agg(
        F.sort_array(F.collect_list(F.struct("center_id", "center"))).alias("_c"),
        F.first("objective").alias("objective"),
    ).select("set_id", F.col("k").cast("int"), F.col("_c.center").alias("centers"), "objective")


def coreset_vs_direct(spark: SparkSession, root: str) -> DataFrame:
    """Per set: objective and wall time of coreset k-median against direct clustering."""
    import time

    pts = stable(_unit_points(spark, root))
    t0 = time.perf_counter()
    cs = collect_small(coreset.coreset_kmedian(pts, K, N_PARTS, ITERS, SEED).centers)
    t1 = time.perf_counter()
    direct = collect_small(
        clustering.weighted_clustering(pts, K, ITERS, weight_col=None, seed=SEED, checkpoint=False)
    )
    t2 = time.perf_counter()
    a = cs.groupBy("set_id").agg(F.first("objective").alias("coreset_objective"))
    b = direct.groupBy("set_id").agg(F.first("objective").alias("direct_objective"))
    return a.join(b, "set_id").select(
        "set_id", "coreset_objective", "direct_objective",
        (F.col("coreset_objective") / F.col("direct_objective")).alias("ratio"),
        F.lit(t1 - t0).alias("coreset_seconds"), F.lit(t2 - t1).alias("direct_seconds"),
    )


# ------------------------------------------------------------ validation

def point_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every point_id with its status, weight and number of deliveries."""
    c = classify_points(read_table(spark, root, "points"), read_table(spark, root, "point_sets"))
    return c.select("point_id", "set_id", "status", "weight", "copies")


POINT_VALIDATION_SQL = """
SELECT point_id, arg_min(set_id, ingested_at) AS set_id,
       arg_min(CASE WHEN vec IS NULL THEN 'null'
                    WHEN dim IS NULL OR len(vec) <> dim THEN 'dim'
                    WHEN list_bool_or(list_transform(vec, lambda x: x IS NULL)) THEN 'null_value'
                    WHEN list_bool_or(list_transform(vec, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
                    ELSE 'ok' END, ingested_at) AS status,
       CAST(coalesce(arg_min(weight, ingested_at), 1) AS BIGINT) AS weight, count(*) AS copies
FROM points LEFT JOIN point_sets USING (set_id) GROUP BY point_id
"""
