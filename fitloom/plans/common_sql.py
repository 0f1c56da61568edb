"""DuckDB expression builders shared by the SQL queries in this package."""

WHITESPACE_CHARS = r"\s\x0b\p{Z}\x1c-\x1f\x85"


def words(expr: str) -> str:
    """Return SQL that splits ``expr`` into whitespace-delimited words."""
    return f"regexp_extract_all(coalesce({expr}, ''), '[^{WHITESPACE_CHARS}]+')"


def tokens(expr: str) -> str:
    """Return SQL that extracts lowercase tokens of two or more letters, numbers or underscores."""
    return (
        rf"regexp_extract_all(lower(coalesce({expr}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"
    )


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null.

    Avoids ``isnan``, which DuckDB may constant-fold based on Parquet statistics that exclude NaN.
    """
    return f"if(CAST({expr} AS VARCHAR) LIKE '%nan', NULL, {expr})"


def parse_number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a double (decimal commas allowed), or null if invalid."""
    text = f"trim(replace({expr}, ',', '.'), ' ')"
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN CAST({text} AS DOUBLE) END"
