"""Single-space tokenizer with Java `split(" ")` rules, and UTF-16 string length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column | str) -> Column:
    """Split ``text`` at every single space (U+0020) as Java's ``split(" ")`` does.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty
    text gives one empty token and an all-space text none.  Tabs, newlines,
    case, punctuation and Unicode form are left untouched.
    """
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(t)  # Spark's rtrim removes U+0020 only
    return (
        F.when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    c = F.col(s) if isinstance(s, str) else s
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")
