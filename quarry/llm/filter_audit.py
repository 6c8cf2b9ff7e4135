"""How document filters act together, for every order in which they may run.

Each document has a failure mask: one bit per filter that it fails.  Counting
documents by part and mask leaves a few numbers per part, from which a decision
diagram is built: each level tests one filter, and each node carries the weight
of the documents that reach it.  Swapping two neighbouring levels turns the
diagram of one order into that of another, so all orders follow from one
diagram, and the path on which every filter passes gives the steps of an order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = (
    "part string, filter_order string, step int, filter string, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)
Counts = tuple[int, ...]


class Node(NamedTuple):
    """A test of one filter, or a leaf (filter -1), with the counts of the documents that reach it."""

    filter: int
    weight: Counts
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """Count-weighted decision diagram over failure masks; equal parts of it are shared."""

    def __init__(self, masks: dict[int, Counts], filters: int, empty: Counts = (0, 0, 0)):
        """``masks`` holds the counts of each failure mask; bit i is set where filter i fails."""
        self.order = list(range(filters))
        self._made: dict[tuple, Node] = {}

        def build(level: int, mask: int) -> Node:
            if level == filters:
                return self._shared(Node(-1, masks.get(mask, empty)))
            return self._test(level, build(level + 1, mask), build(level + 1, mask | 1 << level))

        self.root = build(0, 0)

    def _shared(self, node: Node) -> Node:
        return self._made.setdefault((node.filter, node.weight, id(node.passed), id(node.failed)), node)

    def _test(self, tested: int, passed: Node, failed: Node) -> Node:
        weight = tuple(a + b for a, b in zip(passed.weight, failed.weight, strict=True))
        return self._shared(Node(tested, weight, passed, failed))

    def swap(self, level: int) -> None:
        """Exchange the filters tested at ``level`` and just below it."""

        def swapped(node: Node, above: int) -> Node:
            if above:
                return self._test(node.filter, swapped(node.passed, above - 1), swapped(node.failed, above - 1))
            a, b = node.passed, node.failed
            return self._test(
                a.filter, self._test(node.filter, a.passed, b.passed), self._test(node.filter, a.failed, b.failed)
            )

        self.root = swapped(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Per step of the current order: the filter, the counts kept and the counts removed."""
        node = self.root
        while node.passed:
            yield node.filter, node.passed.weight, node.failed.weight
            node = node.passed


def neighbour_swaps(items: int) -> Iterator[int]:
    """Places to swap with the next one, so that ``items`` things pass through all their orders."""
    if items < 2:
        return
    towards_front = True  # the last thing travels to and fro through each order of the others
    yield from reversed(range(items - 1))
    for place in neighbour_swaps(items - 1):
        yield place + towards_front
        yield from range(items - 1) if towards_front else reversed(range(items - 1))
        towards_front = not towards_front


def all_orders(masks: dict[int, Counts], filters: int) -> list[tuple]:
    """Steps of all orders: (order, step, filter, kept, removed, redundant, unique, good, toxic, shapley).

    ``order`` is a tuple of filters.  The counts of a mask are all documents, good
    and toxic ones.
    """
    diagram = Diagram(masks, filters)
    found = [(tuple(diagram.order), list(diagram.steps()))]
    for place in neighbour_swaps(filters):
        diagram.swap(place)
        found.append((tuple(diagram.order), list(diagram.steps())))
    total, alone, shapley = [0] * filters, [0] * filters, [0] * filters
    for _, steps in found:
        total[steps[0][0]] = steps[0][2][0]  # in first place a filter removes all that fail it
        alone[steps[-1][0]] = steps[-1][2][0]  # in last place those that fail nothing else
        for tested, _, removed in steps:
            shapley[tested] += removed[0]
    return [
        (order, step, tested, kept[0], removed[0], total[tested] - removed[0], alone[tested], *removed[1:], shapley[tested])
        for order, steps in sorted(found)
        for step, (tested, kept, removed) in enumerate(steps, 1)
    ]


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of four filters on whole texts, by letter.

    A: under 200 words.  B: fewer than half the words are distinct.  C: over 2% of
    the characters are capitals A-Z.  D: one of ``#$%&*|`` occurs.  Words are runs
    of anything but ASCII white space, and case counts.  Null is empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    size = F.char_length(text)
    capitals = size - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals.cast("bigint") * 100 > size.cast("bigint") * 2,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Documents by part and failure mask: part, mask, n, good, toxic.

    ``docs`` needs doc_id, source and text, ``labels`` doc_id, quality and toxic (a
    repeated id is good or toxic if any of its rows says so).  The part is the
    source, null taken as empty.  Bit i of the mask is the i-th of ``filters``;
    one more bit follows for texts identical to that of a smaller doc_id.  Rows
    without an id neither fail that filter nor make others fail it.

    Copies are counted before they meet, so a text of any number of copies
    costs a row per task, part and label.
    """
    bits = [F.coalesce(fails, F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(filters.values())]
    slim = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        sum(bits, F.lit(0)).alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
    )
    has = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    judged = labels.groupBy("doc_id").agg(has("quality"), has("toxic"))
    kind = ["digest", "part", "mask", F.coalesce("quality", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    by_id = slim.join(judged, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n"))

    known = F.col("doc_id").isNotNull()
    kinds = by_id.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("unknown"),
        F.min(F.when(known, F.struct("doc_id", "n"))).alias("first"),
    )
    least = kinds.groupBy("digest").agg(F.min("first.doc_id").alias("least"))
    first = F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    copies = kinds.join(least, "digest").withColumn("unique", F.col("unknown") + first)
    split = F.array(
        F.struct("mask", F.col("unique").alias("n")),
        F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("unique")).alias("n")),
    )
    rows = copies.select("part", "good", "toxic", F.inline(split).alias("mask", "n")).where("n > 0")
    of = lambda name: F.coalesce(F.sum(F.when(F.col(name), F.col("n"))), F.lit(0)).alias(name)
    return rows.groupBy("part", "mask").agg(F.sum("n").alias("n"), of("good"), of("toxic"))


def audit(counts: DataFrame, letters: Sequence[str]) -> DataFrame:
    """Steps of every order of the filters, per part, from its counts by failure mask.

    ``letters`` names the filters by bit.  ``filter_order`` joins the letters in the
    order applied; per step, ``kept`` documents remain and ``removed`` go.
    ``redundant`` ones fail the filter but were gone already, ``unique_fails`` fail
    nothing else, ``good_lost`` and ``toxic_lost`` are good and toxic ones
    removed here, and ``shapley`` adds up what the filter removes over all orders.
    """

    def steps(part: pa.Table) -> pa.Table:
        columns = [part[name].to_pylist() for name in ("mask", "n", "good", "toxic")]
        masks = {mask: tuple(weight) for mask, *weight in zip(*columns, strict=True)}
        name = part["part"][0].as_py()
        rows = [
            (name, "".join(letters[i] for i in order), step, letters[tested], *rest)
            for order, step, tested, *rest in all_orders(masks, len(letters))
        ]
        names = [field.split()[0] for field in STEPS.split(", ")]
        types = [pa.string(), pa.string(), pa.int32(), pa.string()] + [pa.int64()] * 7
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), types, strict=True)], names)

    # A part has at most one row per mask.
    return counts.groupBy("part").applyInArrow(steps, STEPS)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters of :func:`text_filters` and, as E, the removal of exact copies.

    See :func:`failure_counts` for the inputs and :func:`audit` for the result: five
    rows for each of the 120 orders and each part.  Without documents there are none.
    """
    filters = text_filters(F.col("text"))
    return audit(failure_counts(docs, labels, filters), [*filters, "E"])
