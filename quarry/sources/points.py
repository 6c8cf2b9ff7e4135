"""Point inputs: raw point lines and the typed ``points`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import PLAIN_DECIMAL, parse_plain_decimal
from quarry.functions.vectors import vector_problem

# Literal spellings of non-finite coordinates that the strict point parser
# accepts, exactly as Java's Double.parseDouble writes them.
NON_FINITE_LITERALS = {"NaN": float("nan"), "Infinity": float("inf"),
                       "+Infinity": float("inf"), "-Infinity": float("-inf")}


def _pieces(line: Column) -> Column:
    return F.split(F.rtrim(line), " ", -1)


def parse_point_line(line: Column | str) -> Column:
    """Parse one point line into ``array<double>``, or null if any piece fails.

    Trailing spaces are dropped and the rest is split at every single space;
    each piece must be a decimal or one of ``NaN``, ``Infinity``,
    ``+Infinity``, ``-Infinity``.  Empty lines, doubled or leading spaces,
    tabs and other text make the line fail.
    """
    ln = F.col(line) if isinstance(line, str) else line

    def piece_value(p: Column) -> Column:
        special = None
        for text, val in NON_FINITE_LITERALS.items():
            special = (F.when(p == text, F.lit(val)) if special is None
                       else special.when(p == text, F.lit(val)))
        return F.when(p.rlike(PLAIN_DECIMAL), p.try_cast("double")).otherwise(special)

    values = F.transform(_pieces(ln), piece_value)
    ok = (F.rtrim(ln) != "") & F.forall(values, lambda v: v.isNotNull())
    return F.when(ok, values)


def point_line_problem(line: Column | str, dim: Column | str) -> Column:
    """Why a raw point line is not a valid point of dimension ``dim``, or 'ok'.

    'empty' (nothing left after dropping trailing spaces), 'format' (an empty
    piece or one that is not a finite plain decimal), 'dim' (wrong count).
    """
    ln = F.col(line) if isinstance(line, str) else line
    d = F.col(dim) if isinstance(dim, str) else dim
    pieces = _pieces(ln)
    return (
        F.when(F.rtrim(ln) == "", F.lit("empty"))
        .when(F.exists(pieces, lambda p: parse_plain_decimal(p).isNull()), F.lit("format"))
        .when(F.size(pieces) != d, F.lit("dim"))
        .otherwise(F.lit("ok"))
    )


def strict_point_vector(line: Column | str) -> Column:
    """The finite plain-decimal values of a point line (call only on valid lines)."""
    ln = F.col(line) if isinstance(line, str) else line
    return F.transform(_pieces(ln), lambda p: p.try_cast("double"))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Load point text files: one dense point per line, ``id`` and ``vec``.

    Lines that do not parse give a null ``vec``; validate them against the
    expected dimension with :func:`quarry.functions.vector_problem`.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("id"), parse_point_line("value").alias("vec")
    )


def with_set_dim(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Attach each set's expected dimension."""
    return points.join(point_sets.select("set_id", "dim"), "set_id", "left")


def earliest(df: DataFrame, key: str = "point_id", order: str = "ingested_at") -> DataFrame:
    """Keep one row per ``key``: the earliest by ``order`` (ties are copies).

    ``row_number() = 1`` is planned with a per-task top-1 before the shuffle,
    so repeats in the same task are dropped before they move.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def valid_point_rows(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Rows of ``points`` with a valid vector for their set; repeats still present.

    ``weight`` is set to 1 where null.  Callers that reduce each point to a few
    scalars should keep the earliest delivery afterwards, on the slim rows.
    """
    rows = with_set_dim(points, point_sets)
    return rows.filter(vector_problem("vec", "dim") == "ok").withColumn(
        "weight", F.coalesce(F.col("weight"), F.lit(1)).cast("long")
    )


def valid_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """One row per valid point_id: its earliest valid delivery."""
    return earliest(valid_point_rows(points, point_sets))


def classify_points(points: DataFrame, point_sets: DataFrame) -> DataFrame:
    """One row per point_id with the validation status of its earliest delivery.

    Columns: point_id, set_id, status, weight (null taken as 1), copies, plus
    the vec, observed_at, ingested_at and source of the kept row.
    """
    rows = with_set_dim(points, point_sets).withColumn("status", vector_problem("vec", "dim"))
    kept = F.min_by(
        F.struct("set_id", "status", "weight", "vec", "observed_at", "ingested_at", "source"),
        F.col("ingested_at"),
    )
    return (
        rows.groupBy("point_id")
        .agg(kept.alias("r"), F.count(F.lit(1)).alias("copies"))
        .select(
            "point_id",
            "r.set_id",
            "r.status",
            F.coalesce("r.weight", F.lit(1)).cast("long").alias("weight"),
            "copies",
            "r.vec",
            "r.observed_at",
            "r.ingested_at",
            "r.source",
        )
    )
