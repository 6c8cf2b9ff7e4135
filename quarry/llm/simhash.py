"""SimHash near-duplicate detection over word shingles.

Texts become 64-bit fingerprints; fingerprints that differ in few bits are
linked, and linked documents form groups.  Work after the first pass is on
distinct fingerprints, so exact copies cost nothing further.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quarry.llm.components import connected_components
from quarry.operators.joins import join_counted, unbroadcast
from quarry.session import checkpoint_dir

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int = 4) -> int:
    """The 64-bit SimHash of ``text``: bit i is set if over half the shingle hashes set it.

    Words are runs of anything but ASCII white space, with A-Z lowered; shingles
    are ``shingle`` words joined by spaces, repeats included, and hashed by XXH64.
    A text of fewer words is one shingle; one without words gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = (xxhash.xxh64_intdigest(part, SEED) for part in parts)
    total, ones = 0, np.zeros(64, np.int64)
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), "<u8")):
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """Replace ``text`` by its ``fingerprint`` (bigint holding the 64 bits); null counts as empty."""

    @arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint(value.as_py() or "", shingle) for value in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    kept = [c for c in docs.columns if c.lower() not in {text.lower(), "fingerprint"}]
    return docs.select(*kept, hashed(F.col(text)).alias("fingerprint"))


def spanning_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links of at most ``distance`` bits that connect all ``members`` that any such links connect.

    Visits each reachable member once, so a group of n has at most n - 1 links
    even where all its pairs are close.
    """
    links, waiting, rest = [], [], members
    while len(rest) or waiting:
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
        at = waiting.pop()
        near = np.bitwise_count(rest ^ at) <= distance
        if near.any():
            found = rest[near]
            links += [(int(at), int(x)) for x in found]
            waiting += list(found)
            rest = rest[~near]
    return links


def link_fingerprints(distinct: DataFrame, distance: int = 4, blocks: int = 7, group_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    The 64 bits are cut into ``blocks`` blocks.  Two fingerprints that differ in
    at most ``distance`` bits agree on at least ``blocks - distance`` whole
    blocks, so each choice of that many blocks is a join key: 35 keys of about
    27 bits by default.  More blocks give longer and more keys, for more
    fingerprints.  Every pair under a key is then checked by its bit distance.

    Keys shared by more than ``group_rows`` fingerprints are split: their rows
    are dealt into slices, and each pair of slices is compared by itself.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - distance):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key"))
    keyed = keyed.select("fingerprint", F.xxhash64("key.i", "key.bits").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rows = keyed.join(unbroadcast(shared), "key").withColumn("slices", F.ceil(F.col("n") / group_rows).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    # A slice meets each other slice once; together with its own rows.
    pairs = F.when(
        F.col("slices") > 1,
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: s != F.col("own")),
            lambda s: F.least(s, F.col("own")) * F.col("slices") + F.greatest(s, F.col("own")),
        ),
    ).otherwise(F.array(F.lit(0)))
    rows = rows.withColumn("own", own).select("key", F.explode(pairs).alias("part"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(members: list[np.ndarray]) -> list[tuple[int, int]]:
            # Unsigned, for bitwise_count takes the absolute value of signed numbers.
            return spanning_links(np.concatenate(members).view(np.uint64), distance) if members else []

        def rows_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        group, members = None, []
        for batch in batches:
            found = []
            key, part, prints = (np.asarray(column) for column in batch.columns)
            change = np.flatnonzero((np.diff(key) != 0) | (np.diff(part) != 0)) + 1
            for start, end in pairwise([0, *change.tolist(), len(key)] if len(key) else []):
                if group != (key[start], part[start]):
                    found += links(members)
                    group, members = (key[start], part[start]), []
                members.append(prints[start:end])
            yield rows_of(found)
        yield rows_of(links(members))

    grouped = rows.repartition("key", "part").sortWithinPartitions("key", "part")
    return grouped.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, blocks: int = 7) -> DataFrame:
    """Group documents whose SimHashes are linked by at most ``distance`` differing bits.

    ``docs`` needs doc_id and text; null and empty texts have fingerprint zero
    and are linked like any others.  One row per input row: doc_id, fingerprint
    (16 hex digits) and component_id, the smallest doc_id reachable over links.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs.select("doc_id", "text"), shingle).checkpoint()
    total = prints.count()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    links = link_fingerprints(distinct.select("fingerprint"), distance, blocks)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(unbroadcast(parts), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    classes = join_counted(classes, smallest, "component", total)
    classes = classes.select("fingerprint", "component_id", F.col("copies").alias("n"))
    return join_counted(prints, classes, "fingerprint", total).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
