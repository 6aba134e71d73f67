"""Wide-to-long reshaping of period columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Year columns of the wide indicator exports: a ``y`` and the year.
ALL_YEARS = list(range(1960, 2021))
# The panel's year list: 1960 to 2020 without 1966, as the original job used.
PANEL_YEARS = [y for y in ALL_YEARS if y != 1966]


def year_columns(years=None, prefix: str = "y") -> list[str]:
    """Column names of the listed years (default: the panel's 60 years)."""
    return [f"{prefix}{y}" for y in (PANEL_YEARS if years is None else years)]


def unpivot_periods(df: DataFrame, ids: list[str], periods: list[str], period_col: str = "year",
                    value_col: str = "value", prefix: str = "y") -> DataFrame:
    """Wide to long: one row per input row and listed period column, NULL cells kept.

    The period is emitted as text without ``prefix`` (``y1990`` gives ``1990``);
    columns other than ``ids`` are dropped. Planned as a single ``Expand``.
    """
    long = df.unpivot(ids, periods, period_col, value_col)
    if prefix:
        long = long.withColumn(period_col, F.expr(f"substring(`{period_col}`, {len(prefix) + 1})"))
    return long
