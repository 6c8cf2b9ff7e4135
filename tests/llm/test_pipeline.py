"""The pipeline on a few documents made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT = ". ".join(f"the thing number {i} and that other one" for i in range(60))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rows = [(i, f"{TEXT} of {i * 'abc '}", "en", "src", 1) for i in (1, 30)]
    rows += [(5, rows[0][1], "en", "src", 1), (6, "again password=abc123def456abc123 here and there", "en", "src", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {1, 30, 6}


def test_one_row_of_each_group_stays_where_ids_are_null_or_repeated(spark):
    other = " ".join(f"quite another word{i}" for i in range(90))
    rows = [
        (3, TEXT, "en", "src", 1),
        (3, TEXT, "en", "src", 1),  # the same row again
        (4, TEXT, None, None, None),  # a copy
        (4, other, "en", "src", 1),  # its id again, with a text of its own
        (None, "this one has no id and no copies at all", "en", None, None),
        (9, None, "en", "src", None),
        (10, "", "en", "src", 0),  # null and empty texts are alike
    ]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {tuple(r) for r in kept.collect()} == {rows[i] for i in (0, 3, 4, 5)}
    assert kept.count() == 4


def test_language_stage_judges_each_row(spark):
    rows = [(1, TEXT, "en", "src", 1), (None, TEXT, "en", None, 1), (1, "12 34 56 -- 78 !! 90", None, None, 1)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {tuple(r) for r in kept.collect()} == set(rows[:2])


def test_documents_stay_where_none_has_a_language_label(spark):
    rows = [(1, TEXT, None, "src", 1), (2, "ein ganz anderer Text", None, None, 1), (3, None, None, None, None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {tuple(r) for r in kept.collect()} == set(rows)


def test_secrets_are_replaced_in_their_own_document_only(spark):
    """An invented password, which is an ordinary name in another document without an id."""
    texts = ["so password=hunter42 it is", "the player hunter42 has won"]
    docs = spark.createDataFrame([(None, text, "en", "src", 1) for text in texts], SCHEMA)
    kept = corpus_pipeline.redact_secrets(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(None, "so password=[secret] it is"), (None, texts[1])}


def test_checksums_and_clashing_names_stay(spark):
    """Invented commits next to a made-up password, in a table with a column named like the stages' own."""
    from hashlib import sha1

    rows = [(i, f"{TEXT} fixed in commit {sha1(str(i).encode()).hexdigest()}", "en", "src", 1, "kept") for i in range(20)]
    rows.append((99, f"{TEXT} password=Tr0ub4dor3xyz9", "en", "src", 1, "kept"))
    docs = spark.createDataFrame(rows, SCHEMA + ", key string")
    kept = corpus_pipeline.redact_secrets(spark, docs, "")
    assert kept.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in kept.where("key = 'kept'").collect()}
    assert all(texts[i] == text for i, text, *_ in rows[:20]) and texts[99].endswith("password=[secret]")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").where("key = 'kept'").count() == 21
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").columns == docs.columns


def test_keys_of_kept_documents_are_never_broadcast(spark):
    """There may be as many as documents."""
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.format_string("text number %s of many", "id").alias("text"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.collect()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "LeftSemi" in line]
