"""Jobs of this package over the tables of a folder: functions of (spark, root)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, filter_audit, language, licenses, packing, permutation_index, secret_scan, simhash, token_counts, warc
from quarry.session import checkpoint_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate secret of all documents, with the forest's score and verdict."""
    return secret_scan.scan(_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as Zstandard WARC, read the archives back and return their index.

    The archives go to a new folder beside the session's checkpoints.  Raises if
    a record read back is damaged.
    """
    pages = _table(spark, root, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").cast("binary").alias("payload"))
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.mark_revisits(pages), folder)
    records = warc.read_archives(spark, folder)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return records.select(
        page("record_id").alias("page_id"),
        F.when(F.col("problem").isNull(), F.col("payload_bytes")).otherwise(F.raise_error(F.concat_ws(": ", "path", "problem"))).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return licenses.find_licenses(_table(spark, root, "documents"))


def identify_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page from its text, markup, address and host.

    The trigram model learns from the documents' language labels.
    """
    model = language.TrigramModel.fit(_table(spark, root, "documents"))
    host = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)
    pages = _table(spark, root, "pages").select(
        "page_id",
        language.visible_text(F.col("html")).alias("text"),
        F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z-]+)", 1).alias("declared"),
        F.when(host != "", host).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit("")).alias("suffix"),
    )
    return language.identify(pages, model)


def encode_documents(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents by byte-level BPE, decode the ids, and return counts and digests of both.

    ``ranks`` defaults to byte_bpe_50k.tiktoken in $TOKENIZER_DIR.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` defaults to byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, root, "documents").select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > limit)


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of each twentieth embedding among all others."""
    vectors = _table(spark, root, "embeddings")
    return permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash and group of near-duplicates of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents of each source, in each order of the filters."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))
