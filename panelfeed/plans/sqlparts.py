"""Fragments for the DuckDB statements that state what some jobs return.

The statements are kept beside their jobs and used by the test suite as an
independent second implementation over the same stored tables.
"""

# Decimal number text (optional sign, digits, optional fraction or exponent), as a regular expression.
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trimmed(x: str) -> str:
    """SQL for ``x`` without surrounding white space."""
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def is_decimal(x: str) -> str:
    """SQL predicate: ``x`` is decimal number text after trimming."""
    return f"regexp_full_match({trimmed(x)}, '{DECIMAL_RE}')"


def to_number(x: str, type_name: str = "FLOAT") -> str:
    """SQL for numeric text to a number, anything else to NULL."""
    return f"CASE WHEN {is_decimal(x)} THEN CAST({trimmed(x)} AS {type_name}) END"


# Every year column of the wide indicator exports, 1960 to 2020, as an SQL list.
ALL_YEAR_COLUMNS = ", ".join(f"y{y}" for y in range(1960, 2021))
