"""Word statistics over a table of documents.

Every operator tokenizes with :func:`quarry.functions.space_tokens` and keeps
the whole text of every document.  Counting operators rely on Spark's partial
aggregation: each task folds its own tokens into a hash table before the
shuffle by word, so a very frequent word costs one row per task, not one per
occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import space_tokens, utf16_length
from quarry.operators.joins import join_counted
from quarry.session import checkpoint_dir


def tokenize(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token: ``id_col``, ``pos`` (0-based) and ``word``."""
    return docs.select(id_col, F.posexplode(space_tokens(text_col)).alias("pos", "word"))


def words(docs: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """One row per token with only the ``keep`` columns and ``word``."""
    return docs.select(*keep, F.explode(space_tokens(text_col)).alias("word"))


def doc_term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Occurrences of each word in each document: ``id_col``, ``word``, ``n``.

    The sorted words of a document are counted by the places where they change.
    A task so holds a document's words at a time and no table of all its pairs of
    document and word, which are too many to fold before a shuffle.
    """
    texts = docs.select(id_col, F.col(text_col).alias("_text")).groupBy(id_col).agg(F.collect_list("_text").alias("_texts"))
    tokens = texts.select(id_col, F.sort_array(F.flatten(F.transform("_texts", space_tokens))).alias("_words"))
    first = lambda word, i: F.when((i == 0) | (word != F.get("_words", i - 1)), i)
    runs = tokens.select(id_col, "_words", F.array_compact(F.transform("_words", first)).alias("_starts"))
    end = lambda i: F.coalesce(F.get("_starts", i + 1), F.size("_words"))
    run = lambda start, i: F.struct(F.get("_words", start).alias("word"), (end(i) - start).cast("long").alias("n"))
    return runs.select(id_col, F.inline(F.transform("_starts", run)))


def word_count(docs: DataFrame, text_col: str) -> DataFrame:
    """Corpus-wide occurrences of each word in one aggregation: ``word``, ``n``."""
    return words(docs, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_salted(docs: DataFrame, id_col: str, text_col: str, k: int) -> DataFrame:
    """Word counts in two rounds: partial sums in ``k`` buckets, then totals.

    A token's bucket is a hash of its document and position, so the
    occurrences of one hot word spread over ``k`` groups in the first round.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    toks = tokenize(docs, id_col, text_col)
    bucket = F.pmod(F.xxhash64(id_col, "pos"), F.lit(k))
    partial = toks.groupBy(bucket.alias("bucket"), "word").agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def word_count_partitioned(docs: DataFrame, id_col: str, text_col: str, k: int) -> DataFrame:
    """Word counts by spreading documents over ``k`` parts, counting within each part, then merging.

    A document's part is a hash of its id, kept as a column rather than a
    physical partition, so the count within each part runs on as many tasks
    as the data needs however small ``k`` is; the second aggregate merges
    the k partial counts of each word.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    part = F.pmod(F.xxhash64(id_col), F.lit(k)).alias("part")
    per_part = words(docs.select(id_col, text_col, part), text_col, "part").groupBy("part", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_part.groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(docs: DataFrame, text_col: str) -> DataFrame:
    """The distinct words with their UTF-16 length: ``word``, ``length``.

    Repeated documents do not change the result, so no deduplication is needed.
    """
    return words(docs, text_col).distinct().withColumn("length", utf16_length("word"))


def vocabulary_summary(vocab: DataFrame, *keys: str) -> DataFrame:
    """``n_words`` and the unweighted mean ``avg_length`` of a vocabulary."""
    aggs = [F.count(F.lit(1)).alias("n_words"), F.avg("length").alias("avg_length")]
    return vocab.groupBy(*keys).agg(*aggs) if keys else vocab.agg(*aggs)


def avg_distinct_word_length(docs: DataFrame, text_col: str) -> DataFrame:
    """One row: ``n_words`` (distinct words) and ``avg_length`` over them."""
    return vocabulary_summary(vocabulary(docs, text_col))


def word_document_frequency(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per word: ``n_docs`` (documents containing it) and ``n`` (occurrences)."""
    return doc_term_counts(docs, id_col, text_col).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n")
    )


def word_length_histogram(counts: DataFrame) -> DataFrame:
    """From word counts: per UTF-16 length, distinct words and tokens of it."""
    return (
        counts.withColumn("length", utf16_length("word"))
        .groupBy("length")
        .agg(F.count(F.lit(1)).alias("n_words"), F.sum("n").alias("n_tokens"))
    )


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by word in code-point order, ranked 1..n.

    ``orderBy().limit()`` plans a per-task top-n before a single merge of at
    most n rows per task, so the ranking never sorts the whole vocabulary.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def document_lengths(docs: DataFrame, id_col: str, text_col: str, *keep: str) -> DataFrame:
    """Per document: token count, distinct word count and UTF-16 length.  No shuffle."""
    toks = space_tokens(text_col)
    return docs.select(
        id_col,
        *keep,
        F.size(toks).cast("long").alias("n_tokens"),
        F.size(F.array_distinct(toks)).cast("long").alias("n_distinct"),
        utf16_length(text_col).cast("long").alias("n_chars"),
    )


def document_keywords(docs: DataFrame, id_col: str, text_col: str, n: int = 5) -> DataFrame:
    """The ``n`` words that most set each document apart from the others.

    A word's score is its occurrences in the document times ln(documents /
    documents that hold it), rounded to 6 decimals; words that all documents
    hold score 0 and are no keywords, nor is the empty word.  Ties go to the
    word that comes first by code points.  ``docs`` has one row per document.
    Returns ``id_col``, rank (from 1), word, n, df and score.
    """
    checkpoint_dir(docs.sparkSession)
    counts = doc_term_counts(docs, id_col, text_col).where(F.col("word") != "").checkpoint()
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    documents = docs.agg(F.count(F.lit(1))).scalar()
    score = F.round(F.col("n") * F.ln(documents / F.col("df")), 6)
    total = counts.count()
    scored = join_counted(counts, held, "word", total, "df").withColumn("score", score).where("score > 0")
    best = Window.partitionBy(id_col).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select(id_col, "rank", "word", "n", "df", "score")


def collocations(docs: DataFrame, text_col: str, n: int = 100) -> DataFrame:
    """The ``n`` word pairs that stand side by side most strikingly more often than by chance.

    Words are the pieces between spaces, empty ones left out; a pair is a word and
    the next one of its document.  The score is count * ln(count * pairs / (pairs
    with this first word * pairs with this second word)), rounded to 6 decimals;
    only pairs above 0 count.  Ties go by first, then second word, in code-point
    order.  Returns rank (from 1), first_word, second_word, n and score.
    """
    words = F.filter(F.split(text_col, " ", -1), lambda word: word != "")
    pair = lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word"))
    pairs = F.zip_with(F.slice("_words", 1, F.greatest(F.size("_words") - 1, F.lit(0))), F.slice("_words", 2, F.size("_words")), pair)
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(words.alias("_words")).select(F.inline(pairs))
    counts = rows.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = counts.agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("total")).first()
    for word, total in (("first_word", "_a"), ("second_word", "_b")):
        facts = counts.groupBy(word).agg(F.sum("n").alias(total), F.count(F.lit(1)).alias("_kinds"))
        rows = join_counted(counts if total == "_a" else rows, facts, word, sizes["kinds"], "_kinds").drop("_kinds")
    score = F.round(F.col("n") * F.ln(F.col("n") * float(sizes["total"] or 0) / (F.col("_a") * F.col("_b").cast("double"))), 6)
    order = [F.desc("score"), "first_word", "second_word"]
    best = rows.withColumn("score", score).where("score > 0").orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    return best.select(rank, "first_word", "second_word", "n", "score")
