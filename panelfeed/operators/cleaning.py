"""Projection, renaming, filtering and typing of text tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfeed.functions.text import decimal_to, strip_quotes

__all__ = ["select_columns", "rename_columns", "any_not_null", "keep_any_not_null", "cast_columns", "strip_quotes"]


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the named columns in order; names may hold spaces or be all digits."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; an absent name is a no-op."""
    return df.withColumnsRenamed(mapping)


def any_not_null(cols: list[str]) -> Column:
    """True when at least one of the columns is not NULL (NaN counts as a value)."""
    return reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNotNull() for c in cols])


def keep_any_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where at least one listed column is not NULL; junk text counts."""
    return df.where(any_not_null(cols))


def cast_columns(df: DataFrame, cols, type_name: str = "float") -> DataFrame:
    """Cast numeric text to numbers; unparsable text becomes NULL.

    ``cols`` is a list (names kept) or a mapping of source to output names.
    Other columns keep their place.
    """
    mapping = cols if isinstance(cols, dict) else {c: c for c in cols}
    out = []
    for f in df.schema.fields:
        if f.name in mapping:
            out.append(decimal_to(F.col(f"`{f.name}`"), type_name).alias(mapping[f.name]))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)
