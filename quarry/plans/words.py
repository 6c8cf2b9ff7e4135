"""Word statistics jobs over the corpus lines and the shared documents table.

Each corpus line is one document.  Lines delivered twice are exact copies
with the same ``line_id``; jobs whose result depends on multiplicity drop the
copies first, jobs over distinct words (vocabulary, lengths, estimates) skip
that shuffle because copies cannot change a set of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import document_clusters as clusters
from quarry.operators import sketches, text
from quarry.plans.sql import tokens_sql, utf16_length_sql
from quarry.functions.text import space_tokens
from quarry.plans.numbers import utc_day
from quarry.session import spread, table_dir
from quarry.sources.corpus import corpus_documents, corpus_documents_by_id
from quarry.sources.tables import read_table, table_exists, write_table

SALT_BUCKETS = 8
PARTS = 8
TOP_N = 100
CLUSTERS = 8


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "corpus_lines"))


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "documents").select("doc_id", "text"))


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """One row per document (line_id); the deduplication shuffle also spreads the rows."""
    return corpus_documents(read_table(spark, root, "corpus_lines"))


def corpus_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The rows of :func:`corpus`, dealt out by line_id."""
    return corpus_documents_by_id(read_table(spark, root, "corpus_lines"))


_TOKENS = tokens_sql("text")
_CORPUS = "(SELECT DISTINCT ON (line_id) * FROM corpus_lines)"


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every document with its 0-based position."""
    out = text.tokenize(corpus(spark, root), "line_id", "text")
    return out.select("line_id", F.col("pos").cast("int"), "word")


TOKENIZE_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT line_id, {_TOKENS} AS t FROM {_CORPUS})
"""


def doc_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word within each document."""
    return text.doc_term_counts(corpus_by_id(spark, root), "line_id", "text")


DOC_TERM_COUNTS_SQL = f"""
SELECT line_id, word, count(*) AS n
FROM (SELECT line_id, unnest({_TOKENS}) AS word FROM {_CORPUS}) GROUP BY 1, 2
"""


def corpus_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Corpus-wide occurrences of every word, in one aggregation."""
    return text.word_count(corpus(spark, root), "text")


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS}) AS word FROM {_CORPUS}) GROUP BY 1
"""


def word_count_salted(spark: SparkSession, root: str) -> DataFrame:
    """Corpus word counts in two rounds over 8 salted buckets."""
    return text.word_count_salted(corpus(spark, root), "line_id", "text", SALT_BUCKETS)


def word_count_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Corpus word counts counted within 8 parts of the documents, then merged."""
    return text.word_count_partitioned(corpus(spark, root), "line_id", "text", PARTS)


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The distinct words of the corpus with their UTF-16 length."""
    return text.vocabulary(corpus_lines(spark, root), "text")


VOCABULARY_SQL = f"""
SELECT word, CAST({utf16_length_sql('word')} AS INTEGER) AS length
FROM (SELECT DISTINCT unnest({_TOKENS}) AS word FROM corpus_lines)
"""


def avg_distinct_word_length(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words of the shared documents table and their mean UTF-16 length."""
    return text.avg_distinct_word_length(documents(spark, root), "text")


AVG_DISTINCT_WORD_LENGTH_SQL = f"""
SELECT count(*) AS n_words, avg({utf16_length_sql('word')}) AS avg_length
FROM (SELECT DISTINCT unnest({_TOKENS}) AS word FROM documents)
"""


def documents_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the shared documents table (newlines stay inside tokens)."""
    return text.word_count(documents(spark, root), "text")


DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS}) AS word FROM documents) GROUP BY 1
"""


def word_count_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per source file of the corpus."""
    w = text.words(corpus(spark, root), "text", "file_name")
    return w.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*) AS n
FROM (SELECT file_name, unnest({_TOKENS}) AS word FROM {_CORPUS}) GROUP BY 1, 2
"""


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent words, ties by word in code-point order."""
    return text.top_words(corpus_word_counts(spark, root), TOP_N)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT {TOP_N}
"""


def word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per UTF-16 word length: distinct words and tokens of that length."""
    return text.word_length_histogram(corpus_word_counts(spark, root))


WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST({utf16_length_sql('word')} AS INTEGER) AS length, count(*) AS n_words, sum(n) AS n_tokens
FROM ({WORD_COUNT_SQL}) GROUP BY 1
"""


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per word: documents containing it and total occurrences."""
    return text.word_document_frequency(corpus_by_id(spark, root), "line_id", "text")


WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(*) AS n_docs, sum(n) AS n FROM ({DOC_TERM_COUNTS_SQL}) GROUP BY 1
"""


def document_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: tokens, distinct words and UTF-16 length.

    Computed row by row before removing copies, so the deduplication shuffles
    five scalars per line instead of the whole text.
    """
    lens = text.document_lengths(corpus_lines(spark, root), "line_id", "text", "file_name")
    return lens.distinct()  # copies are exact, so their slim rows are equal too


DOCUMENT_LENGTH_STATS_SQL = f"""
SELECT line_id, file_name, CAST(len({_TOKENS}) AS BIGINT) AS n_tokens,
       CAST(len(list_distinct({_TOKENS})) AS BIGINT) AS n_distinct,
       CAST({utf16_length_sql('text')} AS BIGINT) AS n_chars
FROM {_CORPUS}
"""


def corpus_file_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus file: documents, tokens, distinct words and their mean length."""
    lines = corpus_lines(spark, root)
    docs = text.document_lengths(lines, "line_id", "text", "file_name").distinct()
    sizes = docs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    vocab = text.words(lines, "text", "file_name").distinct().withColumn("length", text.utf16_length("word"))
    summary = text.vocabulary_summary(vocab, "file_name")
    return sizes.join(summary, "file_name", "left").select(
        "file_name", "n_docs", "n_tokens",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), "avg_length",
    )


CORPUS_FILE_VOCABULARY_SQL = f"""
WITH d AS (SELECT file_name, count(*) AS n_docs, sum(len({_TOKENS})) AS n_tokens FROM {_CORPUS} GROUP BY 1),
     w AS (SELECT DISTINCT file_name, unnest({_TOKENS}) AS word FROM corpus_lines),
     v AS (SELECT file_name, count(*) AS n_words, avg({utf16_length_sql('word')}) AS avg_length FROM w GROUP BY 1)
SELECT d.file_name, n_docs, CAST(n_tokens AS BIGINT) AS n_tokens, coalesce(n_words, 0) AS n_words, avg_length
FROM d LEFT JOIN v USING (file_name)
"""


def corpus_vocabulary_report(spark: SparkSession, root: str) -> DataFrame:
    """One row: documents, tokens, distinct words and their mean UTF-16 length."""
    lines = corpus_lines(spark, root)
    docs = text.document_lengths(lines, "line_id", "text").distinct()
    sizes = docs.agg(F.count(F.lit(1)).alias("n_docs"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"))
    summary = text.avg_distinct_word_length(lines, "text")
    return sizes.crossJoin(summary).select("n_docs", "n_tokens", "n_words", "avg_length")


CORPUS_VOCABULARY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM {_CORPUS}) AS n_docs,
       (SELECT CAST(coalesce(sum(len({_TOKENS})), 0) AS BIGINT) FROM {_CORPUS}) AS n_tokens,
       count(*) AS n_words, avg({utf16_length_sql('word')}) AS avg_length
FROM (SELECT DISTINCT unnest({_TOKENS}) AS word FROM corpus_lines)
"""


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the vocabulary size in one pass."""
    w = text.words(corpus_lines(spark, root), "text")
    return sketches.approx_distinct(w, "word", rsd=0.01, out="n_words_est")


def approx_heavy_words(spark: SparkSession, root: str) -> DataFrame:
    """Words with at least 0.1% of all tokens, with counts within 0.05% of the total."""
    w = text.words(corpus(spark, root), "text")
    return sketches.heavy_hitters(w, support=0.001, tolerance=0.0005)


def document_keywords(spark: SparkSession, root: str) -> DataFrame:
    """For every document of the corpus, the five words that most set it apart."""
    return text.document_keywords(corpus_by_id(spark, root), "line_id", "text")


DOCUMENT_KEYWORDS_SQL = f"""
WITH t AS (SELECT line_id, word, count(*) AS n FROM (SELECT line_id, unnest({_TOKENS}) AS word FROM {_CORPUS})
           WHERE word <> '' GROUP BY 1, 2),
     d AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM t),
     s AS (SELECT *, round(n * ln((SELECT count(DISTINCT line_id) FROM corpus_lines) / df), 6) AS score FROM d)
SELECT line_id, CAST(row_number() OVER (PARTITION BY line_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n, df, score
FROM s WHERE score > 0 QUALIFY rank <= 5
"""


def write_document_clusters(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Group the documents of the corpus by their words; the ten words that mark each group go to ``out``/cluster_words."""
    vectors, dictionary = clusters.word_vectors(corpus_by_id(spark, root), "line_id", "text")
    labels, centers = clusters.cluster_documents(vectors, dictionary, CLUSTERS, "line_id")
    write_table(clusters.marking_words(centers), f"{out}/cluster_words")
    return labels


def document_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document of the corpus and its distance to the group's center (see :func:`write_document_clusters`)."""
    return write_document_clusters(spark, root, table_dir(spark, "document_clusters", root))


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 100 pairs of neighbouring words that most exceed what chance would bring together."""
    return text.collocations(corpus(spark, root), "text")


WORD_COLLOCATIONS_SQL = """
WITH d AS (SELECT list_filter(string_split(text, ' '), lambda w: w <> '') AS w FROM (SELECT DISTINCT ON (line_id) * FROM corpus_lines)),
     p AS (SELECT w[i] AS first_word, w[i + 1] AS second_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM d)),
     n AS (SELECT first_word, second_word, count(*) AS n FROM p GROUP BY ALL),
     s AS (SELECT *, sum(n) OVER () AS t, sum(n) OVER (PARTITION BY first_word) AS a, sum(n) OVER (PARTITION BY second_word) AS b FROM n),
     r AS (SELECT first_word, second_word, n, round(n * ln(n * CAST(t AS DOUBLE) / (CAST(a AS DOUBLE) * CAST(b AS DOUBLE))), 6) AS score FROM s)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first_word, second_word) AS INTEGER) AS rank, first_word, second_word, n, score
FROM r WHERE score > 0 QUALIFY rank <= 100
"""


def keep_vocabulary(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Distinct words per day and in the 7 and 28 days up to it, from one stored summary per day.

    Days later than the last one stored are read from the corpus and their
    summaries added under ``out``; older text is not read again and older
    summaries stay as they are.  Run it once a day is over.
    """
    path = f"{out}/day_sketches"
    lines = corpus_lines(spark, root)
    if table_exists(spark, path):
        last = spark.read.parquet(path).agg(F.max("day")).first()[0]
        if last is not None:
            lines = lines.where(F.col("loaded_at") >= F.timestamp_micros(F.unix_date(F.date_add(F.lit(last), 1)).cast("bigint") * 86_400_000_000))
    words = lines.select(utc_day("loaded_at").alias("day"), F.explode(space_tokens("text")).alias("word"))
    sketches.day_sketches(words, "day", "word").write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    return sketches.rolling_distinct(stored, {"n_words_1d": 1, "n_words_7d": 7, "n_words_28d": 28})


def rolling_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """How many different words the corpus used per day, week and four weeks (see :func:`keep_vocabulary`)."""
    return keep_vocabulary(spark, root, table_dir(spark, "rolling_vocabulary", root))
