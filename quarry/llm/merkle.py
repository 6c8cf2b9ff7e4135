"""Merkle manifest of a data set: digests that prove each row part of the whole.

Leaves are sorted within their source and cut into aligned parts of fanout ** levels.
A part builds its own subtree in one task.  What lies above is found by a
butterfly exchange: round by round, groups of fanout neighbouring subtrees swap
their roots, each part of one sending to one part of every other, and every part
hashes the ancestors it shares with others anew.  So each part ends up with its
whole way to the root, no pass leads down again, and no message goes to more
than a few parts, however large a source is.  Sources form a tree in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.ranking import numbered
from quarry.session import checkpoint_dir

HEX = 64  # characters of a digest
PROOF = "array<struct<place:int,others:string>>"


def leaf(*values: Column) -> Column:
    """Digest of a row: SHA-256 over its values, each as length in bytes, ``:`` and text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(node: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    node, proof = (F.col(c) if isinstance(c, str) else c for c in (node, proof))

    def parent(node: Column, level: Column) -> Column:
        before = level["place"] * HEX
        run = F.concat(F.substring(level["others"], F.lit(1), before), node, F.substring(level["others"], before + 1, F.length(level["others"])))
        return F.sha2(run.cast("binary"), 256)

    return F.aggregate(proof, node, parent)


def exchange(parts: DataFrame, fanout: int) -> DataFrame:
    """Give each part of a tree its whole way to the root, by a butterfly exchange.

    ``parts`` has tree, part (from 0), parts (the tree's number of them) and node,
    the root of the part's own subtree.  Returns them with ``node`` now the tree's
    root, and ``above``, the proof that leads there from the part.

    In each round the subtrees cover ``span`` parts, but for a tree's last one,
    which may cover fewer; its parts then answer for several places.
    """
    spark = parts.sparkSession
    checkpoint_dir(spark)
    state = parts.withColumn("above", F.array().cast(PROOF)).checkpoint()
    most, span = state.agg(F.max("parts")).first()[0] or 0, 1
    while span < most:
        subtree, last = F.expr(f"part div {span}"), F.expr(f"(parts - 1) div {span}")
        run = F.expr(f"part div {span * fanout} * {fanout}")
        offset = F.expr(f"part % {span}")
        own_size = F.least(F.lit(span), F.col("parts") - subtree * span)
        partners = F.explode(F.sequence(run, F.least(run + fanout - 1, last)))
        sent = state.select("*", subtree.alias("place"), offset.alias("offset"), own_size.alias("own_size"), partners.alias("partner"))
        first = F.col("partner") * span + F.col("offset")
        end = F.least((F.col("partner") + 1) * span, F.col("parts")) - 1
        places = F.when(first <= end, F.sequence(first, end, F.col("own_size"))).otherwise(F.array())
        sent = sent.withColumn("to", F.explode(places))
        keeps = F.col("to") == F.col("part")
        swapped = sent.groupBy("tree", F.col("to").alias("part")).agg(
            F.first("parts").alias("parts"),
            F.array_sort(F.collect_list(F.struct("place", "node"))).alias("run"),
            F.max(F.when(keeps, F.col("place"))).alias("place"),
            F.first(F.when(keeps, F.col("above")), ignorenulls=True).alias("above"),
        )
        joined = lambda nodes: F.array_join(F.transform(nodes, lambda x: x["node"]), "")
        others = joined(F.filter("run", lambda x: x["place"] != F.col("place")))
        level = F.struct((F.col("place") % fanout).cast("int").alias("place"), others.alias("others"))
        climbs = F.col("parts") > span
        state = swapped.select(
            "tree",
            "part",
            "parts",
            F.when(climbs, F.sha2(joined(F.col("run")).cast("binary"), 256)).otherwise(F.col("run")[0]["node"]).alias("node"),
            F.when(climbs, F.concat("above", F.array(level))).otherwise(F.col("above")).cast(PROOF).alias("above"),
        ).checkpoint()
        span *= fanout
    return state


def subtree(leaves: list[str], fanout: int, height: int) -> list[list[str]]:
    """Levels of a part's subtree, leaves first: ``height`` above the leaves, or up to a single node if 0."""
    levels = [leaves]
    while len(levels) <= height or len(levels[-1]) > 1:
        below = levels[-1]
        runs = ("".join(below[i : i + fanout]) for i in range(0, len(below), fanout))
        levels.append([sha256(run.encode()).hexdigest() for run in runs])
    return levels


def part_roots(leaves: DataFrame, fanout: int) -> DataFrame:
    """The root of each part's subtree: tree, part, parts, height, node."""

    def root(part: pa.Table) -> pa.Table:
        first = part.slice(0, 1).select(["tree", "part", "parts", "height"])
        nodes = part.sort_by("place")["node"].to_pylist()
        return first.append_column("node", pa.array([subtree(nodes, fanout, first["height"][0].as_py())[-1][0]]))

    schema = leaves.select("tree", "part", "parts", "height", "node").schema
    return leaves.select("tree", "part", "parts", "height", "place", "node").groupBy("tree", "part").applyInArrow(root, schema)


def prove(leaves: DataFrame, fanout: int = 16, levels: int = 3) -> DataFrame:
    """Build the manifest over ``leaves`` and return each with its proof.

    ``leaves`` has doc_id, source and leaf, the row's digest.  Within a source, null
    being one of its own, leaves are sorted by doc_id, then digest.  While several
    nodes remain, each run of ``fanout`` becomes the digest of its digests, which leaves
    the source's ``subroot``.  Subroots, by source with null first, give ``root``
    likewise.  One task builds ``levels`` levels, of up to fanout ** levels leaves.
    ``proof`` lists, level by level, a node's place in its run and the
    digests of the run's other nodes, joined.

    Keeps all rows and columns, but for those named like its own results.  Extra
    columns travel along, so leave out the texts.  No leaves give no rows.
    """
    results = {"subroot", "root", "proof"}
    kept = [c for c in leaves.columns if c.lower() not in results]
    rows = leaves.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.struct("source").alias("tree"), "doc_id", F.col("leaf").alias("node")
    )
    size = fanout**levels
    rows = numbered(rows, ["tree"], ["doc_id", "node"]).select(
        "tree", F.expr(f"place div {size}").alias("part"), F.expr(f"(size + {size - 1}) div {size}").alias("parts"),
        F.when(F.col("size") > size, levels).otherwise(0).alias("height"),  # a lone part ends where one node is left
        F.expr(f"place % {size}").cast("int").alias("place"), "node", "row",
    ).checkpoint()
    parts = exchange(part_roots(rows, fanout).drop("height"), fanout)

    sources = parts.where("part = 0").select("tree", "node", F.lit(0).alias("all"))
    sources = numbered(sources, ["all"], ["tree"]).select(
        F.col("tree").alias("source"), F.struct("all").alias("tree"), F.col("place").alias("part"), F.col("size").alias("parts"), "node"
    )
    named = sources.select("source", "part").withColumnRenamed("part", "number")
    top = exchange(sources.drop("source"), fanout).select(F.col("part").alias("number"), F.col("node").alias("root"), F.col("above").alias("top"))
    top = named.join(top, "number").withColumnRenamed("source", "tree")
    # One copy for each part of a source, so that a large source is no hot key.
    top = top.join(parts.where("part = 0").select("tree", "parts"), "tree")
    top = top.select("tree", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "root", "top")
    ways = parts.join(top, ["tree", "part"]).select("tree", "part", "parts", F.col("node").alias("subroot"), "root", F.concat("above", "top").alias("above"))

    def lead_up(part: pa.Table, way: pa.Table) -> pa.Table:
        part, way = part.sort_by("place"), way.to_pylist()[0]
        levels = subtree(part["node"].to_pylist(), fanout, part["height"][0].as_py())[:-1]
        proofs = []
        for i in range(len(part)):
            proof, at = [], i
            for level in levels:
                place = at % fanout
                run = level[at - place : at - place + fanout]
                proof.append({"place": place, "others": "".join(run[:place] + run[place + 1 :])})
                at //= fanout
            proofs.append(proof + way["above"])
        steps = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))
        fixed = [pa.array([way[name]] * len(part)) for name in ("subroot", "root")]
        return pa.table([part["row"], *fixed, pa.array(proofs, steps)], ["row", "subroot", "root", "proof"])

    schema = StructType([rows.schema["row"], *StructType.fromDDL(f"subroot string, root string, proof {PROOF}")])
    proven = rows.groupBy("tree", "part").cogroup(ways.groupBy("tree", "part")).applyInArrow(lead_up, schema)
    return proven.select(*[F.col("row").getField(c).alias(c) for c in kept], "subroot", "root", "proof")
