"""Saved k-median models: fitting, scoring new points, drift and refitting.

A model is a table of centers per point set.  It is fitted once and saved in
the folder given as ``out`` (by default one beneath the session's shared
checkpoint folder, keyed by the input folder); the other jobs read it there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering, coreset, vectors
from quarry.plans.numbers import utc_day
from quarry.plans.points import CUTOFF, ITERS, K, N_PARTS, SEED, point_rows, points
from quarry.session import stable, table_dir
from quarry.sources.points import earliest
from quarry.sources.tables import table_exists, write_table

REFIT_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def _fit_centers(train: DataFrame, k: int, seed: int) -> DataFrame:
    res = coreset.coreset_kmedian(train.select("point_id", "set_id", "vec"), k, N_PARTS, ITERS, seed)
    return res.centers.select("set_id", "center_id", "center")


def fit_model(spark: SparkSession, root: str, out: str | None = None, cutoff: dt.datetime = CUTOFF,
              k: int = K, seed: int = SEED) -> DataFrame:
    """Fit coreset k-median centers per set on points observed before ``cutoff``.

    Saves the centers with k, seed and cutoff as a model table and returns
    them with the training and held-out objectives.
    """
    path = f"{out or table_dir(spark, 'kmedian_model', root)}/model"
    pts = stable(points(spark, root).select("point_id", "set_id", "vec", "observed_at"))
    train = pts.filter(F.col("observed_at") < F.lit(cutoff))
    hold = pts.filter(F.col("observed_at") >= F.lit(cutoff))
    model = write_table(
        _fit_centers(train, k, seed).withColumn("k", F.lit(k)).withColumn("seed", F.lit(seed)).withColumn("cutoff", F.lit(cutoff)),
        path,
    )
    cs = vectors.CenterSet.from_df(model.select("set_id", "center_id", "center"))

    def objective(df: DataFrame, name: str) -> DataFrame:
        return vectors.kmedian_objective(vectors.assign_nearest(df, cs), ["set_id"]).select(
            "set_id", F.col("objective").alias(name))

    return (model.select("set_id", "center_id", "center")
            .join(objective(train, "train_objective"), "set_id", "left")
            .join(objective(hold, "holdout_objective"), "set_id", "left"))


def fit_kmedian_model(spark: SparkSession, root: str) -> DataFrame:
    """Train per-set k-median centers before the cutoff; report both objectives."""
    return fit_model(spark, root)


def saved_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The centers that :func:`fit_model` saved (set_id, center_id, center); fits them first if there are none."""
    path = path or f"{table_dir(spark, 'kmedian_model', root)}/model"
    if not table_exists(spark, path):
        fit_model(spark, root)
    return spark.read.parquet(path).select("set_id", "center_id", "center")


def score_points(spark: SparkSession, root: str, model_path: str | None = None, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Label valid points observed on or after ``cutoff`` with the nearest model center.

    ``model_path`` is a table written by :func:`fit_model`.
    """
    cs = vectors.CenterSet.from_df(saved_model(spark, root, model_path))
    # Deliveries of a point share its date.  Repeats go after labelling, on slim rows.
    new = point_rows(spark, root).filter(F.col("observed_at") >= F.lit(cutoff))
    labelled = vectors.assign_nearest(new.select("point_id", "set_id", "vec", "ingested_at"), cs).drop("vec")
    return earliest(labelled).select("point_id", "set_id", "center_id", "dist")


def score_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Score new points with the saved k-median model (see :func:`score_points`)."""
    return score_points(spark, root)


def model_drift(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Per set and week of observation, the points and their mean distance to the saved model.

    Weeks start on Monday, UTC.  Weeks before the model's cutoff show the level
    to compare with.  A set without a model has null distances.
    """
    cs = vectors.CenterSet.from_df(saved_model(spark, root, model_path))
    rows = point_rows(spark, root).select("point_id", "set_id", "vec", "observed_at", "ingested_at")
    # Repeats go after measuring, on slim rows.
    measured = earliest(vectors.assign_nearest(rows, cs, keep_unplaced=True).drop("vec"))
    week = F.trunc(utc_day("observed_at"), "week").alias("week_start")
    return measured.groupBy("set_id", week).agg(F.count(F.lit(1)).alias("n"), F.avg("dist").alias("mean_dist"))


def kmedian_model_drift(spark: SparkSession, root: str) -> DataFrame:
    """When does the saved model need refitting?  (See :func:`model_drift`.)"""
    return model_drift(spark, root)


def refit_model(spark: SparkSession, root: str, out: str | None = None, model_path: str | None = None,
                cutoff: dt.datetime = REFIT_CUTOFF, k: int = K, seed: int = SEED) -> DataFrame:
    """Fit a new model on points observed before ``cutoff``; it replaces a set's saved one where it is better.

    Better means a smaller mean distance of the points observed from ``cutoff``
    on; a set without a saved model takes the new one, one without later points
    keeps what it has.  The models in force are written as the version of that
    cutoff, and the saved model stays as it is.
    """
    pts = stable(points(spark, root).select("point_id", "set_id", "vec", "observed_at"))
    saved = saved_model(spark, root, model_path).withColumn("is_new", F.lit(False))
    fitted = _fit_centers(pts.filter(F.col("observed_at") < F.lit(cutoff)), k, seed).withColumn("is_new", F.lit(True))
    # Both models are measured in one pass over the later points.
    later = pts.filter(F.col("observed_at") >= F.lit(cutoff))
    measured = clustering.final_stats(later, saved.unionByName(fitted), ["set_id"], None)
    new = F.col("is_new")
    sets = measured.groupBy("set_id").agg(
        F.greatest(F.sum(F.when(new, F.col("n"))), F.sum(F.when(~new, F.col("n")))).alias("n_test"),
        F.max(F.when(~new, F.col("objective"))).alias("old_objective"),
        F.max(F.when(new, F.col("objective"))).alias("new_objective"),
        F.bool_and(new).alias("_first"),
    )
    better = F.coalesce(F.col("new_objective") < F.col("old_objective"), F.lit(False))
    in_force = measured.select("set_id", "center_id", "center", "is_new").join(
        sets.withColumn("replaced", F.col("_first") | better), "set_id"
    ).where("is_new = replaced")
    path = f"{out or table_dir(spark, 'refit_kmedian_model', root)}/version={cutoff:%Y-%m-%d}"
    return write_table(
        in_force.select("set_id", "center_id", "center", "replaced", "n_test", "old_objective", "new_objective"), path
    )


def refit_kmedian_model(spark: SparkSession, root: str) -> DataFrame:
    """Refit every set's model with newer points (see :func:`refit_model`)."""
    return refit_model(spark, root)
