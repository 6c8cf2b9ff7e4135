"""The streaming jobs.  Each ``run_*`` function processes all data available
at ``source`` and returns the current result; calling it again later (or
after a crash) continues from the checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import is_finite
from quarry.functions.text import space_tokens
from quarry.operators import vectors
from quarry.operators.numeric import sum_sq_of
from quarry.plans.numbers import utc_day
from quarry.sources.points import with_set_dim
from quarry.functions.vectors import vector_problem
from quarry.streaming.common import VersionedTable, file_system, keep_current, latest_rows, run_available, stream_source


# ------------------------------------------------------------------ words

def _stream_words(spark: SparkSession, source: str, max_files: int | None, *keep: str) -> DataFrame:
    lines = stream_source(spark, source, max_files).dropDuplicates(["line_id"])
    return lines.select(*keep, F.explode(space_tokens("text")).alias("word"))


def run_word_count(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Corpus word counts kept current as lines arrive; repeated line_ids count once."""
    counts = _stream_words(spark, source, max_files).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    keep_current(counts, f"{out}/word_counts", f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/word_counts", ["word"], "word string, n bigint")


def run_hourly_word_count(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Word counts per UTC hour of arrival (loaded_at)."""
    w = _stream_words(spark, source, max_files, "loaded_at")
    counts = w.groupBy(F.window("loaded_at", "1 hour").start.alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    keep_current(counts, f"{out}/hourly_word_counts", f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/hourly_word_counts", ["window_start", "word"], "window_start timestamp, word string, n bigint")


def _new_words(state: DataFrame) -> DataFrame:
    first = state.groupBy("word").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("n_new"))
    seen = state.groupBy("day").agg(F.count(F.lit(1)).alias("n_seen"))
    return new.join(seen, "day", "left").select("day", "n_new", "n_seen")


def run_new_words_by_day(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Per UTC day: words seen for the first time that day, and distinct words seen that day.

    The table kept is that of (word, day) pairs; the figures per day are
    counted from it when they are read.
    """
    w = _stream_words(spark, source, max_files, "loaded_at")
    pairs = w.groupBy("word", utc_day("loaded_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    keep_current(pairs, f"{out}/words_by_day", f"{out}/checkpoint")
    return _new_words(latest_rows(spark, f"{out}/words_by_day", ["word", "day"], "word string, day date, n bigint"))


# ------------------------------------------------------------- readings

def _stream_readings(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return stream_source(spark, source, max_files).dropDuplicates(["measure_id"])


def run_series_max(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Running maximum, reading count and latest arrival of each series."""
    r = _stream_readings(spark, source, max_files).filter(F.col("value").isNotNull())
    agg = r.groupBy("series").agg(
        F.max("value").alias("max_value"), F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last_received")
    )
    keep_current(agg, f"{out}/series_max", f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/series_max", ["series"], "series string, max_value double, n bigint, last_received timestamp")


def run_series_window_stats(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Ten-minute statistics per series by measurement time; late readings update their window."""
    r = _stream_readings(spark, source, max_files)
    fin = F.when(is_finite("value"), F.col("value"))
    agg = r.groupBy("series", F.window("measured_at", "10 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count(fin).alias("n_finite"), F.max(fin).alias("max_value"),
        sum_sq_of(fin).alias("sum_sq"),
    )
    keep_current(agg, f"{out}/series_window_stats", f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/series_window_stats", ["series", "window_start"], "series string, window_start timestamp, n bigint, n_finite bigint, max_value double, sum_sq double")


def run_silent_series(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Spans of more than an hour without a reading, per series by measurement time.

    The table kept has the first and last reading of each series and hour.  No
    silence fits within an hour, so all of them lie between its rows, and a late
    or repeated reading just updates a row.  Returns series, silent_from,
    silent_until and seconds; a silence that still lasts at the latest reading of
    all series has no end, and its length counts up to there.
    """
    readings = stream_source(spark, source, max_files)
    hours = readings.groupBy("series", F.window("measured_at", "1 hour").start.alias("hour")).agg(
        F.min("measured_at").alias("first"), F.max("measured_at").alias("last")
    )
    keep_current(hours, f"{out}/series_hours", f"{out}/checkpoint")
    schema = "series string, hour timestamp, first timestamp, last timestamp"
    kept = latest_rows(spark, f"{out}/series_hours", ["series", "hour"], schema)
    until = F.lead("first").over(Window.partitionBy("series").orderBy("hour"))
    now = kept.agg(F.max("last").alias("now"))
    spans = kept.select("series", F.col("last").alias("silent_from"), until.alias("silent_until")).crossJoin(F.broadcast(now))
    micros = F.unix_micros(F.coalesce("silent_until", "now")) - F.unix_micros("silent_from")
    return spans.where(micros > 3_600_000_000).select("series", "silent_from", "silent_until", (micros / 1e6).alias("seconds"))


def run_measurement_ingest(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Append each reading once to a Parquet table (file sink, exactly once)."""
    path = f"{out}/readings"
    r = _stream_readings(spark, source, max_files).select(
        "measure_id", "series", "value", "measured_at", "received_at"
    )
    run_available(r.writeStream.format("parquet").option("path", path), f"{out}/checkpoint")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- points

def _stream_points(spark: SparkSession, source: str, point_sets: DataFrame, max_files: int | None) -> DataFrame:
    """Arriving deliveries with their ``status``, repeats included."""
    return with_set_dim(stream_source(spark, source, max_files), point_sets).withColumn(
        "status", vector_problem("vec", "dim")
    )


def _stream_valid_points(spark: SparkSession, source: str, point_sets: DataFrame, max_files: int | None) -> DataFrame:
    """The first valid delivery of each point; an invalid one before it does not count."""
    pts = _stream_points(spark, source, point_sets, max_files)
    return pts.filter(F.col("status") == "ok").dropDuplicates(["point_id"])


def run_point_assignment(spark: SparkSession, source: str, point_sets: DataFrame, centers: DataFrame,
                         out: str, max_files: int | None = None) -> DataFrame:
    """Label arriving valid points with their nearest center; set invalid deliveries aside.

    Two streams read the source, each with its own progress: one labels the
    first valid delivery of each point, the other keeps what is invalid.
    """
    cs = vectors.CenterSet.from_df(centers)
    labels, quarantine = f"{out}/labels", f"{out}/quarantine"

    def label(batch: DataFrame, batch_id: int) -> None:
        found = vectors.assign_nearest(batch.select("point_id", "set_id", "vec", "observed_at"), cs)
        found = found.select("point_id", "set_id", "center_id", "dist", "observed_at")
        found.write.mode("overwrite").parquet(f"{labels}/batch={batch_id}")

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    valid = _stream_valid_points(spark, source, point_sets, max_files)
    run_available(valid.writeStream.foreachBatch(label), f"{out}/checkpoint")
    invalid = _stream_points(spark, source, point_sets, max_files).filter(F.col("status") != "ok").drop("dim")
    run_available(invalid.writeStream.foreachBatch(set_aside), f"{out}/checkpoint-quarantine")
    path, fs = file_system(spark, labels)
    if not fs.exists(path):  # no data has arrived yet
        return spark.createDataFrame([], "point_id bigint, set_id int, center_id int, dist double, observed_at timestamp")
    return spark.read.parquet(labels).drop("batch")


def run_daily_objective(spark: SparkSession, source: str, point_sets: DataFrame, centers: DataFrame,
                        out: str, max_files: int | None = None) -> DataFrame:
    """Per set and UTC observation day: points and their mean distance to the nearest center."""
    cs = vectors.CenterSet.from_df(centers)
    pts = _stream_valid_points(spark, source, point_sets, max_files)
    lab = vectors.assign_nearest(pts.select("point_id", "set_id", "vec", "observed_at"), cs)
    agg = lab.groupBy("set_id", utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("dist").alias("objective")
    )
    keep_current(agg, f"{out}/daily_objective", f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/daily_objective", ["set_id", "day"], "set_id int, day date, n bigint, objective double")


def run_coreset_maintenance(spark: SparkSession, source: str, point_sets: DataFrame, out: str, k: int = 8,
                            n_parts: int = 16, iters: int = 3, seed: int = 42, max_files: int | None = None,
                            max_rows_per_set: int | None = None) -> DataFrame:
    """Keep a bounded weighted coreset per set as points arrive (merge and reduce).

    Each batch of new valid points is reduced to its own coreset (at most
    k * n_parts weighted rows per set) and merged with the previous coreset.
    A set whose merged coreset exceeds ``max_rows_per_set`` (default
    4 * k * n_parts) is reduced again by a weighted coreset of its rows, so
    the state stays bounded however long the stream runs.  Each batch writes
    a new version keyed by its batch id, built from the version before it,
    so a replayed batch gives the same state.

    Returns the current coreset: set_id, gen, part, center_id, vec, weight.
    """
    from quarry.operators import coreset

    table = VersionedTable(f"{out}/coreset")
    bound = max_rows_per_set or 4 * k * n_parts

    def write(batch: DataFrame, batch_id: int) -> None:
        ok = batch.select("point_id", "set_id", "vec").persist()
        local = coreset.build_coreset(ok, k, n_parts, iters, seed).withColumn("gen", F.lit(2 * batch_id).cast("long"))
        prev_path = table.latest(spark, before=batch_id)
        merged = local if prev_path is None else spark.read.parquet(prev_path).unionByName(local)
        held = merged.cache()
        sizes = merged.groupBy("set_id").count()
        big = [r["set_id"] for r in sizes.filter(F.col("count") > bound).collect()]
        if big:
            rows = merged.filter(F.col("set_id").isin(big)).withColumn(
                "row_id", ((F.col("gen") * n_parts + F.col("part")) * k + F.col("center_id")).cast("long"))
            reduced = coreset.build_coreset(rows, k, n_parts, iters, seed, id_col="row_id", weight_col="weight")
            merged = merged.filter(~F.col("set_id").isin(big)).unionByName(
                reduced.withColumn("gen", F.lit(2 * batch_id + 1).cast("long")))
        table.write(merged.select("set_id", "gen", "part", "center_id", "vec", "weight"), batch_id)
        held.unpersist()
        ok.unpersist()

    pts = _stream_valid_points(spark, source, point_sets, max_files)
    run_available(pts.writeStream.foreachBatch(write), f"{out}/checkpoint")
    kept = table.read(spark)
    schema = "set_id int, gen bigint, part int, center_id int, vec array<double>, weight bigint"
    return spark.createDataFrame([], schema) if kept is None else kept


def recluster(coreset_table: DataFrame, k: int = 8, iters: int = 3, seed: int = 42, n_parts: int = 16) -> DataFrame:
    """Cluster an accumulated coreset into at most k weighted centers per set."""
    from quarry.operators import coreset

    rows = coreset_table.withColumn("part", (F.col("gen") * n_parts + F.col("part")).cast("long"))
    return coreset.cluster_coreset(rows.drop("gen"), k, iters, seed, local_k=k)
