"""Number text: white-space separated tokens, any number per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_plain_decimal, split_whitespace


def number_tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return lines.select(
        *keep, F.posexplode(split_whitespace(line_col)).alias("pos", "token")
    )


def read_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Load number text files as a bag of doubles in column ``value``.

    Tokens that are not plain finite decimals fail the job (fail fast, as a
    strict loader should); use :func:`number_tokens` to set them aside instead.
    """
    tokens = number_tokens(spark.read.text(path), line_col="value", keep=())
    value = parse_plain_decimal("token")
    return tokens.select(
        F.when(value.isNotNull(), value)
        .otherwise(F.raise_error(F.concat(F.lit("not a number: "), F.col("token"))))
        .cast("double")
        .alias("value")
    )
