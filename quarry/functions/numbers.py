"""Number token grammar and float helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters that separate number tokens: space, tab, carriage return, line feed.
WHITESPACE_RUN = r"[ \t\r\n]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(line: Column | str) -> Column:
    """Tokens of ``line`` split at runs of white space; a blank line gives none."""
    stripped = F.regexp_replace(_col(line), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, WHITESPACE_RUN, -1)
    )


def is_finite(x: Column | str) -> Column:
    """Non-null, not NaN and not infinite."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_plain_decimal(token: Column | str) -> Column:
    """Value of a plain decimal token, or null when it is not one or overflows."""
    t = _col(token)
    v = t.try_cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL) & is_finite(v), v)


def parse_number_token(token: Column | str) -> Column:
    """Value of a decimal, NaN or (signed) infinity token; null for anything else.

    Overflowing decimals give an infinity, as the nearest double does.
    """
    t = _col(token)
    low = F.lower(t)
    special = (
        F.when(low == "nan", F.lit(float("nan")))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double")).otherwise(special)


def normalized_key(x: Column | str) -> Column:
    """Canonical form of a double for hashing: one zero and one NaN."""
    c = _col(x)
    return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0.0, F.lit(0.0)).otherwise(c)
