"""Dense vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared coordinate differences of two equal-length arrays."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def euclidean(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance, computed from coordinate differences."""
    return F.sqrt(squared_distance(a, b))


def vector_problem(vec: Column | str, dim: Column | str | int) -> Column:
    """Why a vector is not a valid point of dimension ``dim``, or 'ok'.

    Reasons, first that applies: 'null' (no vector), 'dim' (wrong length),
    'null_value' (a null coordinate), 'non_finite' (NaN or an infinity).
    """
    v = _col(vec)
    d = F.lit(dim) if isinstance(dim, int) else _col(dim)
    inf = F.lit(float("inf"))
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(d.isNull() | (F.size(v) != d), F.lit("dim"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_value"))
        .when(F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == inf)), F.lit("non_finite"))
        .otherwise(F.lit("ok"))
    )
