"""Session helpers: where durable intermediate data goes."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Default row bound under which a side is small enough to broadcast.
BROADCAST_ROW_LIMIT = 100_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, making it active.

    The cluster names the folder in ``spark.checkpoint.dir``.  Only a local
    session without that setting gets a fresh private folder, because a
    machine-local folder is meaningless for executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for iterative jobs"
            )
        configured = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


# Raised only when saved tables or stream state change their layout.
STATE_LAYOUT = 3


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """A durable folder for table ``name`` derived from input ``source``.

    Written tables live next to the checkpoints, in the folder shared by the
    cluster.  The input's URI as given is hashed into the name, so jobs over
    different inputs never mix and a restart finds its state again from any
    working directory, session or release.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        # Spark puts each session's checkpoints into a folder of its own below the one set.
        base = checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/quarry-tables-{STATE_LAYOUT}/{name}/{tag}"


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it from there.

    For loops whose steps join their own results.  A checkpoint keeps the
    estimated size of its plan, and joins multiply estimates, so that they grow
    beyond all bounds within some ten steps; a table has its true size.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs scan their input once per step; a reliable checkpoint
    keeps each step's plan short and survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if out.rdd.getNumPartitions() < parallelism:
        # Small inputs collapse into few partitions; spread them over the
        # cluster's cores so the per-step work runs in parallel.  The spread
        # copy is cached; if it is lost it is rebuilt from the checkpoint.
        out = out.repartition(parallelism).persist()
    return out


def collect_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Bring a small result (such as k centers per group) back as a local relation.

    Raises if ``df`` has more than ``limit`` rows.  The returned DataFrame has
    no lineage, so loops that feed centers from one step to the next keep a
    constant plan size.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows, got more")
    return df.sparkSession.createDataFrame(rows, schema=df.schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's cores when its scan yields fewer partitions.

    Large inputs already split into many scan partitions and pass through
    unchanged; a file written as one row group would otherwise be tokenized
    by a single task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
