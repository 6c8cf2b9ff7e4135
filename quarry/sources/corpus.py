"""Corpus inputs: one document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts take several times more memory than in the compressed file splits that they are read from.
PARTS_PER_SPLIT = 8


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Load text files as documents, one per line; blank lines are documents.

    ``doc_id`` comes from ``monotonically_increasing_id`` and so is stable only
    for the same files and splits.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("doc_id"), F.col("value").alias("text")
    )


def corpus_documents(corpus_lines: DataFrame) -> DataFrame:
    """One row per document: lines delivered twice are exact copies of one line.

    Because copies are exact, whole-row ``distinct`` removes them with a hash
    aggregate (partial before the shuffle) instead of a sort by id.
    """
    return corpus_lines.distinct()


def corpus_documents_by_id(corpus_lines: DataFrame) -> DataFrame:
    """As :func:`corpus_documents`, for work that groups the documents by id.

    Lines are dealt out by id before the copies are removed, so that no task
    holds the texts of all lines it has read, and later groupings by id need no
    shuffle of their own.  The number of parts follows the size of the table,
    so a part stays small however large the corpus is.
    """
    parts = PARTS_PER_SPLIT * corpus_lines.rdd.getNumPartitions()
    return corpus_lines.repartition(parts, "line_id").distinct()
