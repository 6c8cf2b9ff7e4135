"""Joins of large tables, and on keys that a large share of all rows may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key held by more than this share of all rows is broadcast: there are at most 10,000 of them.
FREQUENT = 1e-4


def unbroadcast(facts: DataFrame) -> DataFrame:
    """``facts`` as a side of a join that is always shuffled, never sent whole to every worker.

    Spark decides by compressed size, and ids and counts shrink so well that a few
    megabytes of them can hold more rows than fit in the memory of its driver.
    """
    return facts.hint("merge")


def join_counted(rows: DataFrame, facts: DataFrame, key: str, total: "int | F.Column", count: str = "n") -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``key`` and in ``count`` how many ``rows`` hold it.

    ``total`` is the number of ``rows``, or more.  See :func:`join_frequent`.
    """
    return join_frequent(rows, facts, key, F.col(count) > total * FREQUENT)


def join_frequent(rows: DataFrame, facts: DataFrame, key: str, frequent: "F.Column") -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``key``.

    Facts that are ``frequent`` are broadcast, so that their rows stay where they
    are; the others have few rows per key and are always shuffled.
    """
    often, seldom = facts.where(frequent), facts.where(~frequent)
    rest = rows.join(F.broadcast(often.select(key)), key, "left_anti").join(unbroadcast(seldom), key)
    return rows.join(F.broadcast(often), key).unionByName(rest)
