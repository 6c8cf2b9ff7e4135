"""Access to a folder of Parquet tables, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as written.

    A rerun replaces the previous contents instead of appending to them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed table (with its _SUCCESS marker) is at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath.suffix("/_SUCCESS"))


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not in the table yet; return the table.

    Reruns and late deliveries therefore add no second copy of a row.  The
    anti join reads only the key columns of the existing table.
    """
    spark = df.sparkSession
    new = df.dropDuplicates(key)
    if table_exists(spark, path):
        existing = spark.read.parquet(path).select(*key)
        new = new.join(existing, key, "left_anti")
        mode = "append"
    else:
        mode = "overwrite"
    writer = new.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
