"""Readers for raw text inputs and cleaning rules for the typed tables."""

from quarry.sources.corpus import corpus_documents, corpus_documents_by_id, read_documents
from quarry.sources.numbers import number_tokens, read_numbers
from quarry.sources.points import (
    classify_points,
    parse_point_line,
    point_line_problem,
    read_points,
    valid_point_rows,
    valid_points,
)
from quarry.sources.tables import read_table

__all__ = [
    "classify_points",
    "corpus_documents",
    "corpus_documents_by_id",
    "number_tokens",
    "parse_point_line",
    "point_line_problem",
    "read_documents",
    "read_numbers",
    "read_points",
    "read_table",
    "valid_point_rows",
    "valid_points",
]
