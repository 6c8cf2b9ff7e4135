"""Licence detection by the Dice coefficient over word bigrams.

Texts and licence templates are normalised alike and compared as sets of word
bigrams: whole texts, their lines, and runs of words anywhere in them.  A match
needs most bigrams of its template, so a few rare ones of each template tell
which texts need a closer look.  Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.license_texts import TEMPLATES

# Runs start at this many places for each length of a template, before their ends are refined.
PLACES = 40


def words(text: Column) -> Column:
    """The words of a text: lower case, letters and digits only; one empty word if it has none."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_bigrams(text: Column) -> Column:
    """The word bigrams of a text, hashed, in order and with repeats."""
    found = words(text)
    size = F.size(found) - 1
    return F.zip_with(F.slice(found, F.lit(1), size), F.slice(found, F.lit(2), size), lambda a, b: F.xxhash64(a, b))


def size_bounds(size: int, threshold: float) -> range:
    """Sizes of sets that can reach ``threshold`` with a set of ``size``.

    At best the smaller set lies within the larger: 2 * smaller / (a + b).
    """
    least = math.ceil(size * threshold / (2 - threshold) - 1e-9)
    return range(max(least, 1), math.floor(size * (2 - threshold) / threshold + 1e-9) + 1)


def prepare(spark: SparkSession, templates: list[tuple[str, str]], threshold: float) -> list[tuple]:
    """Rows of ``PREPARED`` for each template.

    A match shares at least ``least`` of the ``known`` bigrams, so it has one
    of any ``len(known) - least + 1`` of them: those of the longest words,
    which are rare elsewhere, become the ``anchors``.
    """
    rows = spark.createDataFrame(templates, "license string, template string")
    prepared = []
    for row in rows.select("license", words(F.col("template")).alias("words"), word_bigrams(F.col("template")).alias("bigrams")).collect():
        length = {b: len(x) + len(y) for b, x, y in zip(row["bigrams"], row["words"], row["words"][1:], strict=False)}
        known, span = list(length), len(row["bigrams"])
        least = size_bounds(len(known), threshold).start
        anchors = sorted(known, key=lambda b: (-length[b], b))[: len(known) - least + 1]
        step = max(1, span // PLACES)
        reach = int(span * (2 - threshold) / threshold) - span
        lengths = [span + k * step for k in range(-(reach // step), reach // step + 1)]
        steps = [step >> k for k in range(step.bit_length())] if step > 1 else []
        prepared.append((row["license"], known, anchors, least, step, lengths, steps))
    return prepared


PREPARED = "license string, known array<bigint>, anchors array<bigint>, least int, step int, lengths array<int>, steps array<int>"


def _similarity(start: Column, length: Column) -> Column:
    """Dice coefficient of a template and the ``length`` bigrams from ``start`` (from 0)."""
    part = F.slice("bigrams", F.greatest(start, F.lit(0)) + 1, F.greatest(length, F.lit(0)))
    return 2 * F.size(F.array_intersect(part, F.col("known"))) / (F.size(F.array_distinct(part)) + F.size("known"))


def _run(start: Column, length: Column) -> Column:
    start, length = F.greatest(start, F.lit(0)), F.greatest(length, F.lit(0))
    return F.struct(_similarity(start, length).alias("similarity"), start.cast("int").alias("start"), length.cast("int").alias("length"))


def _runs(threshold: float) -> Column:
    """Runs of words that reach ``threshold``: the best length at each start, with refined ends."""
    longest = F.array_max("lengths")
    enough = lambda i: F.size(F.array_intersect(F.slice("bigrams", i + 1, longest), F.col("known"))) >= F.col("least")
    # The best run begins with a bigram of the template.
    begins = lambda i: (F.col("step") > 1) | F.array_contains("known", F.get("bigrams", i))
    starts = F.filter(F.sequence(F.lit(0), F.size("bigrams") - 1, F.col("step")), lambda i: begins(i) & enough(i))
    rough = F.transform(starts, lambda i: F.array_max(F.transform("lengths", lambda n: _run(i, n))))
    # A start between two places costs at most two steps at either end.
    near = F.filter(rough, lambda r: r["similarity"] >= threshold - F.when(F.col("step") > 1, 2 / PLACES).otherwise(0.0))

    def closer(run: Column, step: Column) -> Column:
        start, length = run["start"], run["length"]
        tries = [(start - step, length + step), (start + step, length - step), (start, length + step), (start, length - step)]
        return F.greatest(run, *[_run(*ends) for ends in tries])

    return F.filter(F.transform(near, lambda r: F.aggregate("steps", r, closer)), lambda r: r["similarity"] >= threshold)


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """Find licence texts and notices in ``docs`` (doc_id, text).

    Compares each whole text, each of its lines and its runs of words with
    ``templates`` (licence, text) of at least two words.  One row per match of
    ``threshold`` or more: doc_id, line where it starts (from 1; 0 for the whole
    text), license and similarity.  Of overlapping matches the one that shares
    most with its template counts; a licence that is the whole text is not
    repeated for runs within.  Null and empty texts match nothing; rows repeated
    under one doc_id count once.
    """
    spark = docs.sparkSession
    prepared = prepare(spark, templates, threshold)
    anchors = ",".join(f"{b}L" for b in sorted({b for row in prepared for b in row[2]}))
    # A row per template: small whatever the documents.
    known = F.broadcast(spark.createDataFrame(prepared, PREPARED))

    texts = docs.where("text is not null").select("doc_id", "text", word_bigrams(F.col("text")).alias("bigrams"))
    texts = texts.where(F.expr(f"exists(bigrams, b -> b in ({anchors}))"))
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.array_repeat(i + 1, F.size(F.filter(words(line), lambda w: w != ""))))
    texts = texts.select("doc_id", F.xxhash64("text").alias("_text"), "bigrams", F.flatten(lines).alias("lines"), F.contains("text", F.lit("\n")).alias("several"))
    likely = (
        (F.size("bigrams") >= F.col("least"))
        & F.arrays_overlap("bigrams", "anchors")
        & (F.size(F.array_intersect("bigrams", "known")) >= F.col("least"))
    )
    pairs = texts.join(known, likely)

    first = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (F.get("lines", i) != F.get("lines", i - 1)))
    after = F.concat(F.slice("first", F.lit(2), F.size("first")), F.array(F.size("lines")))
    long_enough = F.filter(F.arrays_zip("first", after.alias("after")), lambda x: F.col("several") & (x["after"] - x["first"] > F.col("least")))
    by_line = F.filter(F.transform(long_enough, lambda x: _run(x["first"], x["after"] - x["first"] - 1)), lambda r: r["similarity"] >= threshold)

    def described(runs: Column, kind: int) -> Column:
        """Sorts by what a run shares with its template, then by kind: 0 whole text, 1 line, 2 run."""
        return F.transform(runs, lambda r: F.struct(
            (-r["similarity"] * r["similarity"] * F.size("known")).alias("order"), F.lit(kind).alias("kind"), "license", r["start"].alias("start"),
            (r["start"] + r["length"]).alias("end"), F.get("lines", r["start"]).alias("line"), r["similarity"].alias("similarity"),
        ))

    whole = F.filter(F.array(_run(F.lit(0), F.size("bigrams"))), lambda r: r["similarity"] >= threshold)
    matches = F.concat(described(whole, 0), described(by_line, 1), described(_runs(threshold), 2))
    found = pairs.withColumn("first", first).select("doc_id", "_text", matches.alias("found")).where(F.size("found") > 0)

    found = found.groupBy("doc_id", "_text").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    best = F.array_max(F.transform(F.filter("found", lambda m: m["kind"] == 0), lambda m: F.struct(m["similarity"], (-F.lit(1) * m["order"]).alias("order"), m["license"])))
    found = found.select("doc_id", best.alias("whole"), F.filter("found", lambda m: m["kind"] > 0).alias("parts"))
    apart = lambda kept, m: ~F.exists(kept, lambda k: (k["start"] <= m["end"]) & (m["start"] <= k["end"]))
    parts = F.aggregate("parts", F.slice("parts", 1, 0), lambda kept, m: F.when(apart(kept, m), F.concat(kept, F.array(m))).otherwise(kept))
    parts = F.filter(parts, lambda m: (m["kind"] == 1) | F.col("whole").isNull() | (m["license"] != F.col("whole.license")))
    result = lambda line, m: F.struct(line.alias("line"), m["license"].alias("license"), m["similarity"].alias("similarity"))
    rows = F.concat(
        F.array_compact(F.array(F.when(F.col("whole").isNotNull(), result(F.lit(0), F.col("whole"))))),
        F.transform(parts, lambda m: result(m["line"], m)),
    )
    return found.select("doc_id", F.explode(rows).alias("m")).select("doc_id", "m.*").groupBy("doc_id", "line", "license").agg(F.max("similarity").alias("similarity"))
