"""Saved models and clusterings, measured again from their centers with NumPy."""

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import coreset
from quarry.plans import loads, models, points


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarry-model-")
    return f"{out}/model", models.fit_model(spark, sf001, out).collect()


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return points.points(spark, sf001).select("point_id", "set_id", "vec", "observed_at").collect()


def by_set(rows):
    """Per set, its centers in order of center_id."""
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["set_id"], r["center_id"])):
        found[row["set_id"]].append(row["center"])
    return {key: np.array(centers) for key, centers in found.items()}


def nearest(centers, vecs):
    distances = np.linalg.norm(np.array(vecs)[:, None] - centers[None], axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def mean_distance(centers, rows):
    return nearest(centers, [r["vec"] for r in rows])[1].mean() if rows else None


def test_model_objectives(spark, fitted, valid):
    path, rows = fitted
    assert set(spark.read.parquet(path).columns) >= {"set_id", "center_id", "center", "k", "seed", "cutoff"}
    centers = by_set(rows)
    for row in rows:
        own = [r for r in valid if r["set_id"] == row["set_id"]]
        cutoff = models.CUTOFF.replace(tzinfo=None)
        train = [r for r in own if r["observed_at"] < cutoff]
        hold = [r for r in own if r["observed_at"] >= cutoff]
        assert row["train_objective"] == pytest.approx(mean_distance(centers[row["set_id"]], train))
        assert row["holdout_objective"] == pytest.approx(mean_distance(centers[row["set_id"]], hold))


def test_scores_cover_held_out_points(spark, sf001, fitted, valid):
    scored = models.score_points(spark, sf001, fitted[0]).collect()
    held = {r["point_id"] for r in valid if r["observed_at"] >= models.CUTOFF.replace(tzinfo=None)}
    assert len(scored) == len(held) and {r["point_id"] for r in scored} == held


def test_drift_by_week(spark, sf001, fitted, valid):
    centers, weeks = by_set(fitted[1]), defaultdict(list)
    for r in valid:
        day = r["observed_at"].date()
        weeks[r["set_id"], day - dt.timedelta(days=day.weekday())].append(r)
    found = {(r["set_id"], r["week_start"]): r for r in models.model_drift(spark, sf001, fitted[0]).collect()}
    assert found.keys() == weeks.keys()
    for key, rows in weeks.items():
        assert found[key]["n"] == len(rows)
        assert found[key]["mean_dist"] == pytest.approx(mean_distance(centers[key[0]], rows))


def test_drift_of_a_set_without_model(spark, sf001, fitted):
    path = tempfile.mkdtemp(prefix="quarry-model-") + "/model"
    spark.read.parquet(fitted[0]).where("set_id <> 1").write.parquet(path)
    found = models.model_drift(spark, sf001, path).where("set_id = 1").collect()
    assert found and all(r["n"] > 0 and r["mean_dist"] is None for r in found)


def test_refit_keeps_the_better_model(spark, sf001, fitted, valid):
    out = tempfile.mkdtemp(prefix="quarry-refit-")
    path = tempfile.mkdtemp(prefix="quarry-model-") + "/model"
    # Set 1 has no saved model; that of set 2 is far off.
    far = F.transform("center", lambda x: x + 1e6)
    old = spark.read.parquet(fitted[0]).where("set_id <> 1")
    old.withColumn("center", F.when(F.col("set_id") == 2, far).otherwise(F.col("center"))).write.parquet(path)
    rows = models.refit_model(spark, sf001, out, path).collect()
    centers, saved = by_set(rows), by_set(spark.read.parquet(path).collect())
    assert centers.keys() == {r["set_id"] for r in valid}
    assert {r["replaced"] for r in rows if r["set_id"] in (1, 2)} == {True}
    for row in rows:
        key = row["set_id"]
        test = [r for r in valid if r["set_id"] == key and r["observed_at"] >= models.REFIT_CUTOFF.replace(tzinfo=None)]
        assert row["n_test"] == len(test)
        objectives = [x for x in (row["old_objective"], row["new_objective"]) if x is not None]
        assert mean_distance(centers[key], test) == pytest.approx(min(objectives))
        if not row["replaced"]:
            assert np.array_equal(centers[key], saved[key])


def test_point_files_to_clusters(spark, sf001):
    out = tempfile.mkdtemp(prefix="quarry-files-")
    rows = loads.cluster_point_files(spark, sf001, out, rows_per_part=50).collect()
    lines = spark.read.parquet(f"{out}/points").collect()
    report = {r["set_id"]: r for r in spark.read.parquet(f"{out}/clusters").collect()}
    for key, centers in by_set(rows).items():
        own = [r for r in rows if r["set_id"] == key]
        vecs = [r["vec"] for r in lines if r["set_id"] == key]
        label, dist = nearest(centers, vecs)
        assert {r["n_parts"] for r in own} == {math.ceil(len(vecs) / 50)} and len(own) <= 8
        assert [r["n_served"] for r in sorted(own, key=lambda r: r["center_id"])] == np.bincount(label, minlength=len(own)).tolist()
        assert own[0]["objective"] == pytest.approx(dist.mean())
        assert report[key]["n"] == len(vecs) and report[key]["objective"] == own[0]["objective"]
        assert min(report[key][f"round{i}_seconds"] for i in (1, 2, 3)) > 0


@pytest.mark.parametrize("k, rows, iters", [(0, 10, 1), (1, 0, 1), (1, 10, -1)])
def test_few_passes_reject_bad_parameters(spark, k, rows, iters):
    pts = spark.createDataFrame([(1, 1, [0.0])], "set_id int, point_id long, vec array<double>")
    with pytest.raises(ValueError):
        coreset.coreset_kmedian_by_worker(pts, k, rows, iters)
    with pytest.raises(ValueError):
        coreset.coreset_kmedian_by_worker(pts.limit(0), 1, 10, 1)


def test_cluster_labels(spark, sf001):
    rows = points.embedding_cluster_labels(spark, sf001).orderBy("center_id").collect()
    data = points.embeddings_points(spark, sf001, "label").collect()
    label, _ = nearest(np.array([r["center"] for r in rows]), [r["vec"] for r in data])
    for i, row in enumerate(rows):
        own = [r["label"] for r, j in zip(data, label) if j == i]
        known = Counter(x for x in own if x is not None)
        total = sum(known.values())
        assert (row["n"], row["n_labelled"]) == (len(own), total)
        top, n = min(known.items(), key=lambda item: (-item[1], item[0]))
        assert (row["top_label"], row["purity"]) == (top, pytest.approx(n / total))
        assert row["entropy"] == pytest.approx(-sum(c / total * math.log(c / total) for c in known.values()), abs=1e-9)
