"""Shared fragments for the DuckDB statements that state what the jobs compute."""


def tokens_sql(text: str) -> str:
    """DuckDB list of the single-space tokens of ``text`` (Java split rules)."""
    return (
        f"(CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, ' '), ' ') END)"
    )


def utf16_length_sql(s: str) -> str:
    """DuckDB UTF-16 length: code points plus one per character outside the BMP."""
    return f"(length({s}) + length(regexp_replace({s}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def valid_points_sql() -> str:
    """DuckDB query for the valid points: one per point_id, right dim, finite."""
    return """
SELECT DISTINCT ON (p.point_id) p.point_id, p.set_id, p.vec, coalesce(p.weight, 1) AS weight,
       p.observed_at, p.source
FROM points p JOIN point_sets s USING (set_id)
WHERE p.vec IS NOT NULL AND len(p.vec) = s.dim
  AND list_bool_and(list_transform(p.vec, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))
ORDER BY p.point_id, p.ingested_at
"""
