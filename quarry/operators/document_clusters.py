"""Clusters of documents by the words they use, for vocabularies of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quarry.operators import kernels
from quarry.operators.joins import join_frequent, unbroadcast
from quarry.operators.text import doc_term_counts
from quarry.session import checkpoint_dir, written

# Distances below this are rounding errors.
SAME = 1e-6

# So many words at most, those in most documents, have term numbers below this; what belongs to them is sent to every worker.
COMMON = 200_000


def number_words(held: DataFrame, common: int = COMMON) -> DataFrame:
    """Number the words of ``held`` (word, n: documents that hold it): term, word, n.

    The words that most documents hold get the numbers from 0, at most
    ``common`` of them and all that are equally frequent or none; the others get
    numbers from ``common``.
    """
    left, least = common, None
    for n, words in held.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(common).collect():
        left -= words
        if left < 0:
            break
        least = n
    often = F.lit(False) if least is None else F.col("n") >= least
    first = held.where(often).select((F.row_number().over(Window.orderBy("word")) - 1).cast("long").alias("term"), "word", "n")
    # Written once, a word keeps its number even if executors are lost.
    return written(first.unionByName(held.where(~often).select((F.monotonically_increasing_id() + common).alias("term"), "word", "n")))


def word_vectors(docs: DataFrame, id_col: str, text_col: str, common: int = COMMON) -> tuple[DataFrame, DataFrame]:
    """Vectors of length 1 over the words of each document, and the dictionary of the words.

    A word's value is its occurrences in the document times ln(documents /
    documents that hold it), before scaling.  The empty word does not count.
    Documents whose values are all 0, such as empty ones, have no vector.
    ``docs`` has one row per document.  Returns (``id_col``, vector: array of
    term and value) and (term, word, n: documents that hold it), numbered as in
    :func:`number_words`.
    """
    checkpoint_dir(docs.sparkSession)
    counts = written(doc_term_counts(docs, id_col, text_col).where(F.col("word") != "").withColumnRenamed("n", "_times"))
    words = number_words(written(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))), common)
    documents = docs.count()
    value = F.col("_times") * F.ln(F.lit(documents) / F.col("n"))
    valued = join_frequent(counts, words, "word", F.col("term") < common).select(id_col, "term", value.alias("value")).where("value > 0")
    raw = valued.groupBy(id_col).agg(F.collect_list(F.struct("term", "value")).alias("vector"), F.sqrt(F.sum(F.col("value") ** 2)).alias("_length"))
    scaled = F.transform("vector", lambda v: F.struct(v.term.alias("term"), (v.value / F.col("_length")).alias("value")))
    return raw.select(id_col, F.array_sort(scaled).alias("vector")), words


def cluster_centers(labelled: DataFrame, k: int) -> tuple[DataFrame, list[float | None]]:
    """The mean vector of each cluster, and its squared length (None for a cluster without documents).

    Returns (term, center: the term's value in each of the ``k`` means).
    """
    sizes = {r["cluster_id"]: r["n"] for r in labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    terms = labelled.select("cluster_id", F.inline("vector"))
    means = [F.sum(F.when(F.col("cluster_id") == c, F.col("value")).otherwise(0.0)) / sizes.get(c, 1) for c in range(k)]
    centers = written(terms.groupBy("term").agg(F.array(*means).alias("center")))
    squares = centers.agg(*[F.coalesce(F.sum(F.col("center")[c] ** 2), F.lit(0.0)) for c in range(k)]).first()
    return centers, [squares[c] if c in sizes else None for c in range(k)]


def center_distances(labelled: DataFrame, centers: DataFrame, squares: list[float | None], id_col: str, common: int = COMMON) -> DataFrame:
    """``id_col``, cluster_id and ``dists``, the distance of each document to each center (null for a cluster without documents).

    Every document is in a cluster, so each of its terms has a value in a center.
    """
    terms = labelled.select(id_col, "cluster_id", F.inline("vector"))
    dots = join_frequent(terms, centers, "term", F.col("term") < common).groupBy(id_col, "cluster_id").agg(
        *[F.sum(F.col("value") * F.col("center")[c]).alias(f"_dot{c}") for c in range(len(squares))]
    )
    far = lambda c, square: F.sqrt(F.greatest(1 + F.lit(square) - 2 * F.col(f"_dot{c}"), F.lit(0.0)))
    dists = [F.lit(None).cast("double") if square is None else far(c, square) for c, square in enumerate(squares)]
    return dots.select(id_col, "cluster_id", F.array(*dists).alias("dists"))


def settle_common(vectors: DataFrame, centers: np.ndarray, allowed: float) -> np.ndarray:
    """Move ``centers``, one column each over the common terms, until at most ``allowed`` documents lie nearer to another than before.

    Each step reads the vectors where they are and shuffles only sums per term.
    Returns the centers whose nearest documents make up the clusters.
    """
    before, (size, k) = None, centers.shape
    while True:
        sums = vectors.select("vector").mapInArrow(kernels.sparse_sum_batches(before, centers), "term long, sums array<double>")
        table = sums.groupBy("term").agg(F.array(*[F.sum(F.col("sums")[c]) for c in range(k)]).alias("sums")).toArrow()
        total = np.zeros((size + 2, k))
        total[table["term"].to_numpy()] = table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, k)
        documents, moved = total[size], total[size + 1, 0]
        if before is not None and moved <= allowed:
            return before
        # A cluster without documents has no center, and nothing is near to it.
        before, centers = centers, np.where(documents > 0, total[:size] / np.maximum(documents, 1), np.nan)


def cluster_documents(
    vectors: DataFrame, words: DataFrame, k: int, id_col: str, misplaced: float = 0.01, common: int = COMMON
) -> tuple[DataFrame, DataFrame]:
    """Group documents into ``k`` clusters, fewer only if there are fewer different vectors.

    Starts from ``k`` different vectors drawn by their hash.  Each step moves
    the documents that lie nearer to another center; a cluster left without
    documents takes over the one farthest from its center.  Ends once at most the share
    ``misplaced`` of the documents lies nearer to another center than its own.

    The first steps go by the common words alone, whose centers every worker can
    hold, so that the documents stay where they are.  The last ones go by all
    words: their centers live in a table by word and are joined with the
    documents' words, so neither the vocabulary nor a document's length is limited.

    Returns (``id_col``, cluster_id, dist to the mean of its cluster) and the
    centers (cluster_id, word, value above 0).
    """
    vectors = written(vectors)
    documents = vectors.count()
    different = vectors.groupBy(F.xxhash64("vector").alias("hash")).agg(F.min(id_col).alias(id_col))
    drawn = [r[0] for r in different.orderBy("hash").select(id_col).limit(k).collect()]
    start = np.full((words.where(F.col("term") < common).count(), k), np.nan)
    for c, row in enumerate(vectors.where(F.col(id_col).isin(drawn)).orderBy(id_col).collect()):
        start[:, c] = 0.0
        for term, value in row["vector"]:
            if term < len(start):
                start[term, c] = value
    # Half the share, so that the other words seldom ask for one more step.
    nearest_center = kernels.sparse_nearest(settle_common(vectors, start, misplaced / 2 * documents))
    labelled = vectors.withColumn("cluster_id", arrow_udf(nearest_center, "int")("vector"))
    while True:
        centers, squares = cluster_centers(labelled, k)
        nearest = (F.array_position("dists", F.array_min("dists")) - 1).cast("int")
        dist = F.get("dists", "cluster_id")
        scored = center_distances(labelled, centers, squares, id_col, common)
        scored = written(scored.select(id_col, "cluster_id", dist.alias("dist"), (F.array_min("dists") < dist).alias("moves"), nearest.alias("nearest")))
        moved = scored.where("moves").count()
        empty = [c for c, square in enumerate(squares) if square is None]
        far = scored.where(F.col("dist") > SAME).orderBy(F.desc("dist"), id_col).limit(len(empty)).collect() if empty else []
        if moved <= misplaced * documents and not far:
            break
        after = F.when(F.col("moves"), F.col("nearest")).otherwise(F.col("cluster_id"))
        after = F.coalesce(*[F.when(F.col(id_col) == r[id_col], F.lit(c)) for r, c in zip(far, empty)], after)
        labelled = vectors.join(unbroadcast(scored.select(id_col, after.alias("cluster_id"))), id_col)
    values = centers.join(words, "term").select("word", F.posexplode("center").alias("cluster_id", "value")).where("value > 0")
    return scored.select(id_col, "cluster_id", "dist"), values.select("cluster_id", "word", "value")


def marking_words(centers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of highest value in each center, ties in code-point order: cluster_id, rank, word, value."""
    best = Window.partitionBy("cluster_id").orderBy(F.desc("value"), "word")
    return centers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("cluster_id", "rank", "word", "value")
