"""Stream sources, runs to completion and the tables that streams keep."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files under ``path`` as a stream (a single file is read as one batch).

    The schema is taken from the files present now; files added later must
    share it.
    """
    p, fs = file_system(spark, path)
    is_file = fs.exists(p) and fs.getFileStatus(p).isFile()
    glob = f"{path.rsplit('/', 1)[0]}/{{{path.rsplit('/', 1)[1]}}}" if is_file else path
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    w.start().awaitTermination()


def keep_current(result: DataFrame, folder: str, checkpoint: str) -> None:
    """Write the groups of a streaming aggregate that each micro-batch changes, one ``batch`` partition each.

    A batch written again replaces its own partition and changes nothing else.
    """

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/batch={batch}")

    run_available(result.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def latest_rows(spark: SparkSession, folder: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest row per ``keys`` of a table that :func:`keep_current` writes; empty before its first batch."""
    path, fs = file_system(spark, folder)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(folder)
    values = [c for c in rows.columns if c not in {*keys, "batch"}]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
    return latest.select(*keys, "_row.*")


@dataclass
class VersionedTable:
    """A table rewritten whole by each micro-batch, one folder per batch id.

    Writing version ``b`` again (a replayed batch) replaces that version, so
    results are exactly once; readers take the newest complete version.
    """

    path: str

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))

    def latest(self, spark: SparkSession, before: int | None = None) -> str | None:
        """Newest complete version, or the newest one older than version ``before``."""
        p, fs = file_system(spark, self.path)
        if not fs.exists(p):
            return None
        done = [s.getPath().getName() for s in fs.listStatus(p)
                if s.isDirectory() and s.getPath().getName().startswith("v=")
                and fs.exists(s.getPath().suffix("/_SUCCESS"))]
        if before is not None:
            done = [d for d in done if d < f"v={before:012d}"]
        return f"{self.path}/{max(done)}" if done else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        latest = self.latest(spark)
        return spark.read.parquet(latest) if latest else None
