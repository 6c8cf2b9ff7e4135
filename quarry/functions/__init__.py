"""Column expressions shared by the operators; all evaluate inside the JVM."""

from quarry.functions.numbers import (
    is_finite,
    normalized_key,
    parse_number_token,
    parse_plain_decimal,
    split_whitespace,
)
from quarry.functions.random import keyed_uniform
from quarry.functions.text import space_tokens, utf16_length
from quarry.functions.vectors import euclidean, vector_problem

__all__ = [
    "euclidean",
    "is_finite",
    "keyed_uniform",
    "normalized_key",
    "parse_number_token",
    "parse_plain_decimal",
    "space_tokens",
    "split_whitespace",
    "utf16_length",
    "vector_problem",
]
