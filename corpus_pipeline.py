"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, written as
Parquet and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, packing, secret_scan, simhash
from quarry.operators.joins import unbroadcast
from quarry.session import checkpoint_dir


def with_key(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, with a ``key`` that tells rows apart even where their doc_id is null or repeated.

    Keys sort by doc_id, null first; only equal rows share one.
    """
    key = F.struct("doc_id", F.xxhash64(*docs.columns).alias("content"))
    return docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be made out.

    The declared language serves as the markup's and the source as the host.
    Each row is judged by itself, whatever its doc_id; equal rows all stay.
    Without any labelled text there is nothing to judge by, and all rows stay.
    """
    model = language.TrigramModel.fit(docs)
    if model.languages == [language.UNKNOWN]:
        return docs
    keyed = with_key(docs)
    evidence = keyed.select(
        "key", "row.text", F.col("row.lang").alias("declared"), F.col("row.source").alias("host"), F.lit(None).cast("string").alias("suffix")
    )
    known = language.identify(evidence, model).where(F.col("language") != language.UNKNOWN)
    return keyed.join(unbroadcast(known.select("key").distinct()), "key", "left_semi").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that of the smallest doc_id.

    A null doc_id comes before all others.  Of equal rows one stays.
    """
    keyed = with_key(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(unbroadcast(first), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays.

    Each row is searched for its own secrets only, whatever its doc_id.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"])
    keyed = with_key(docs).select(F.col("key").alias("doc_id"), "row.source", "row.text")
    secrets = secret_scan.scan(keyed).where("is_secret")
    key = F.struct("doc_id", F.xxhash64(*docs.columns).alias("content"))
    clean = secret_scan.redact(docs.select(key.alias("doc_id"), others.alias("others"), "text"), secrets)
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.col("text"), "n_chars": size}
    return clean.select(*[changed.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root`` and return the last one's result.

    Intermediate documents go to a new folder beside the session's checkpoints.
    """
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
