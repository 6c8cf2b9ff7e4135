"""Language identification by Bayesian fusion of evidence.

Character trigrams give each text a likelihood under every language.  The
languages that the texts alone suggest then tell, by grouped aggregation, how
far the declared markup language and the address suffix can be trusted, and
which languages each host carries; a host with few pages leans on its domain,
and the domain on the whole collection.  All of it is combined by Bayes' rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quarry.session import checkpoint_dir

BUCKETS = 1 << 16
UNKNOWN = "und"
# Log likelihood ratio for ``und`` of a text without words.
WORDLESS = 20.0


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Per code point: 1 for a letter, 2 for a digit or other number, else 0."""
    return np.array([1 if c.isalpha() else 2 if c.isnumeric() else 0 for c in map(chr, range(0x110000))], np.uint8)


def trigram_buckets(text: str) -> np.ndarray:
    """The buckets of the trigrams around each letter of ``text``, lowered.

    What is no letter counts as a space.  Letters beside digits are left out:
    they belong to keys and addresses, not to a language.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[codes]
    codes = np.where(kinds == 1, codes, np.uint32(32))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    kept = (kinds[1:-1] == 1) & (kinds[:-2] != 2) & (kinds[2:] != 2)
    return (mixed[kept] * np.uint32(0x27D4EB2F)) >> np.uint32(16)


@dataclass(frozen=True)
class TrigramModel:
    """Log probability of each bucket (rows) in each language (columns); the last is ``und``.

    ``und`` gives every bucket the same probability, so it wins where a text
    looks like none of the languages.
    """

    languages: list[str]
    table: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, rows: int = 20_000) -> TrigramModel:
        """Learn from ``labelled`` (text, lang): at least about ``rows`` texts of each language, or all it has.

        The sample, chosen by the hash of the texts, bounds only the work of
        learning: trigram shares hardly move beyond it.  Rows without text or
        language are left out.
        """
        labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
        # By distinct texts, so that many copies of one do not crowd out the others.
        texts = F.approx_count_distinct(F.xxhash64("text"))
        sizes = labelled.groupBy("lang").agg(F.greatest(F.floor(texts / rows), F.lit(1)).alias("every"))
        labelled = labelled.join(F.broadcast(sizes), "lang").where("pmod(xxhash64(text), every) = 0").select("text", "lang")

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums: dict[str, np.ndarray] = {}
                for text, lang in zip(*batch.columns, strict=True):
                    lang = lang.as_py()
                    if lang not in sums:
                        sums[lang] = np.zeros(BUCKETS, np.int64)
                    buckets, counts = np.unique(trigram_buckets(text.as_py()), return_counts=True)
                    sums[lang][buckets] += counts
                for lang, total in sums.items():
                    buckets = np.flatnonzero(total)
                    columns = [pa.array([lang] * len(buckets)), pa.array(buckets), pa.array(total[buckets])]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

        counts = labelled.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        found = counts.toPandas()  # at most BUCKETS rows per language
        languages = sorted(set(found["lang"]) - {UNKNOWN})
        table = np.full((BUCKETS, len(languages) + 1), 0.5)
        for i, language in enumerate(languages):
            own = found[found["lang"] == language]
            table[own["bucket"].to_numpy(), i] += own["n"].to_numpy()
        return cls([*languages, UNKNOWN], np.log(table / table.sum(axis=0)))

    def likelihoods(self, text: Column, trigrams: int = 100) -> Column:
        """Log likelihood (array<double>) of whole texts in each language.

        Neighbouring trigrams are far from independent, so a longer text counts
        as ``trigrams`` of its average kind.  Null and empty texts say nothing;
        a text without words speaks for ``und``.
        """
        table = self.table

        @arrow_udf("array<double>")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = np.zeros((len(texts), table.shape[1]))
                for i, value in enumerate(texts):
                    if value := value.as_py():
                        # Counting first keeps memory flat for very long texts.
                        buckets, counts = np.unique(trigram_buckets(value), return_counts=True)
                        if len(buckets):
                            found[i] = counts @ table[buckets] * min(1.0, trigrams / counts.sum())
                        else:
                            found[i, -1] = WORDLESS
                ends = pa.array(np.arange(len(texts) + 1) * table.shape[1], pa.int32())
                yield pa.ListArray.from_arrays(ends, pa.array(found.ravel()))

        return scored(text)


def shares(logs: Column) -> Column:
    """Probabilities in proportion to the exponentials of ``logs``."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify(rows: DataFrame, model: TrigramModel, strength: float = 5.0) -> DataFrame:
    """Add ``language`` and ``confidence`` (0 to 1) to ``rows``, in place of ``text``.

    ``rows`` needs text, declared (the markup's language tag), suffix (of the
    address) and host; null says nothing.  ``strength`` is how many pages the
    parent's languages weigh in a host's or domain's prior.  The language is
    ``und`` where the text resembles none that the model knows.
    """
    languages = model.languages
    kept = [c for c in rows.columns if c not in {"text", "declared", "suffix", "host", "language", "confidence"}]
    declared = F.regexp_extract(F.lower("declared"), "^[a-z]{2,3}", 0)
    checkpoint_dir(rows.sparkSession)
    scored = rows.select(
        F.struct(*kept).alias("_row"),  # as one column, so that no name of theirs can clash
        F.when(declared != "", declared).alias("_declared"),
        F.lower("suffix").alias("_suffix"),
        F.lower("host").alias("_host"),
        F.regexp_extract(F.lower("host"), r"[^.]+\.[^.]+$|[^.]+$", 0).alias("_domain"),
        model.likelihoods(F.col("text")).alias("_text"),
    ).checkpoint()

    by_text = scored.select("_declared", "_suffix", "_host", "_domain", shares(F.col("_text")).alias("p"))
    sums = F.array(*[F.sum(F.col("p")[i]) for i in range(len(languages))]).alias("n")
    everything = [n or 0.0 for n in by_text.agg(sums).first()["n"]]
    total = sum(everything) + len(languages)
    overall = F.array(*[F.lit((n + 1) / total) for n in everything])

    def leaning(counts: Column, parent: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, parent, lambda n, p: (n + strength * p) / (size + strength))

    domains = by_text.where("_domain is not null").groupBy("_domain").agg(sums).select("_domain", leaning(F.col("n"), overall).alias("parent"))
    hosts = by_text.where("_host is not null").groupBy("_host", "_domain").agg(sums).join(domains, "_domain")
    hosts = hosts.select("_host", leaning(F.col("n"), F.col("parent")).alias("prior"))

    def told_by(column: str) -> DataFrame:
        """How often each value comes with a language, against its share of all pages."""
        counts = by_text.where(F.col(column).isNotNull()).groupBy(column).agg(sums)
        ratio = F.zip_with(leaning(F.col("n"), overall), overall, lambda p, q: p / q)
        return counts.select(column, F.transform(ratio, lambda x: F.log(x)).alias(f"{column}_ratio"))

    joined = scored.join(hosts, "_host", "left").join(told_by("_declared"), "_declared", "left").join(told_by("_suffix"), "_suffix", "left")
    silent = F.array(*[F.lit(0.0)] * len(languages))
    evidence = F.transform(F.coalesce("prior", overall), lambda x: F.log(x))
    for part in ("_text", "_declared_ratio", "_suffix_ratio"):
        evidence = F.zip_with(evidence, F.coalesce(part, silent), lambda a, b: a + b)
    fused = joined.select("_row", shares(evidence).alias("_p"))
    best = F.array_position("_p", F.array_max("_p")).cast("int") - 1
    names = F.array(*map(F.lit, languages))
    return fused.select("_row.*", names[best].alias("language"), F.array_max("_p").alias("confidence"))


def visible_text(html: Column) -> Column:
    """The text of an HTML page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
