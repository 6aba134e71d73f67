"""Meter readings: latest versions, per-meter deltas and technology keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfeed.functions.text import loose_key
from panelfeed.functions.timecols import utc_date
from panelfeed.session import SMALL_INPUT, by_key, input_bytes

# Column that splits a meter's series into ranges of time.
RANGE = "_poll_range"
# Readings of one meter that a task still sorts with ease.
LONG_SERIES = 5_000_000

READING_COLUMNS = ["meter_id", "zone", "series", "category", "poll_time", "reading", "last_update", "received_at"]


# What decides between versions of one (meter_id, poll_time), in this order.
VERSION_COLUMNS = ["received_at", "reading", "zone", "series", "category", "last_update"]


def columns_for(*values: str) -> list[str]:
    """Columns that :func:`latest_versions` needs to give the right ``values``.

    A column after the last of them only decides between versions that agree in all ``values``, so it need not be read.
    """
    last = max(VERSION_COLUMNS.index(v) for v in values)
    return ["meter_id", "poll_time", *VERSION_COLUMNS[:last + 1]]


def version_order(columns: list[str]) -> list[Column]:
    """Preference among versions of one (meter_id, poll_time): latest arrival, then larger reading.

    The remaining columns only make the choice deterministic between exact ties.
    """
    return [F.col(c).desc_nulls_last() for c in VERSION_COLUMNS if c in columns]


def latest_versions(readings: DataFrame, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """One row per (meter_id, poll_time): the latest ``received_at``, then the larger reading (NULL last).

    A ``row_number`` window over (meter_id, poll_time) kept at rank 1. Spark
    plans it with a partial ``WindowGroupLimit`` before the shuffle, so each
    map task already keeps one row per (meter, poll): copies and revisions are
    collapsed map-side and a row delivered very many times never reaches one
    task in bulk. ``columns`` is all of them or :func:`columns_for` some.
    """
    w = Window.partitionBy("meter_id", "poll_time").orderBy(*version_order(columns))
    src = readings.select(*columns)
    return src.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def by_meter(readings: DataFrame, split: DataFrame | None = None) -> list[DataFrame]:
    """A large table dealt by meter, so that no task sorts or groups a whole file.

    ``split`` (see :func:`long_series`) names the meters with too many rows for that; theirs come apart, as they are stored.
    """
    if split is None:
        return [by_key(readings, "meter_id")]
    long = F.broadcast(split.select("meter_id"))
    return [by_key(readings.join(long, "meter_id", "left_anti"), "meter_id"), readings.join(long, "meter_id", "left_semi")]


def current_readings(readings: DataFrame, split: DataFrame | None = None, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """:func:`latest_versions` of a table of any size, each task sorting a bounded share of it."""
    return reduce(DataFrame.unionByName, [latest_versions(part, columns) for part in by_meter(readings, split)])


def previous_in_series(df: DataFrame, key: str, order: str, values: list[str], bucket: str) -> DataFrame:
    """Add ``prev_<v>`` (the previous row's values of the same ``key`` in ``order``) and ``has_prev``.

    The series is cut into buckets (``bucket``, e.g. the UTC day) so that a
    very long series spreads over many tasks: ``lag`` runs inside each
    bucket, and the first row of a bucket takes the last row of the key's
    previous non-empty bucket from a small table holding one row per
    (key, bucket), joined back on those two columns.
    """
    w = Window.partitionBy(key, bucket).orderBy(order)
    cols = values + [order]
    d = df.withColumns({f"_in_{c}": F.lag(c).over(w) for c in cols})
    d = d.withColumn("_is_last", F.lead(order).over(w).isNull())
    last = d.where("_is_last").select(key, bucket, F.struct(*cols).alias("_last"))
    wb = Window.partitionBy(key).orderBy(bucket)
    boundary = last.select(key, bucket, F.lag("_last").over(wb).alias("_before"))
    first_rows = F.col(f"_in_{order}").isNull()
    # Null-safe equality: no IsNotNull filter is inferred on one side only, so both
    # sides keep the same plan and Spark reuses the shuffle instead of recomputing it.
    b = boundary.withColumnsRenamed({key: "_bk", bucket: "_bb"})
    cond = d[key].eqNullSafe(b["_bk"]) & d[bucket].eqNullSafe(b["_bb"])
    joined = d.join(b, cond, "left").drop("_bk", "_bb")
    out = joined.withColumns({
        f"prev_{c}": F.when(first_rows, F.col("_before")[c]).otherwise(F.col(f"_in_{c}")) for c in values})
    out = out.withColumn("has_prev", F.when(first_rows, F.col("_before").isNotNull()).otherwise(F.lit(True)))
    return out.drop(*[f"_in_{c}" for c in cols], "_is_last", "_before")


def floor_at(value: Column, floor: float = 0.0) -> Column:
    """Raise values below ``floor`` to it; NULL stays NULL."""
    return F.when(value < floor, F.lit(floor)).otherwise(value)


def subtract_baseline(current: Column, baseline: Column) -> Column:
    """Current minus baseline, or current when there is no baseline; NULL current gives NULL."""
    return current - F.coalesce(baseline, F.lit(0.0))


def period_delta(kept: DataFrame, keys=("meter_id",), time: str = "poll_time", value: str = "reading") -> DataFrame:
    """Each reading minus the previous row's reading of its series, floored at zero.

    With no previous row, or a NULL previous reading, the reading passes
    through; a NULL reading gives a NULL delta. Adds a ``delta`` column.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    with_prev = kept.withColumn("_prev", F.lag(value).over(w))
    return with_prev.withColumn("delta", floor_at(subtract_baseline(F.col(value), F.col("_prev")))).drop("_prev")


def long_series(readings: DataFrame, rows: int = LONG_SERIES, small: int = SMALL_INPUT) -> DataFrame | None:
    """Meters with more than ``rows`` readings, with the ``width`` in seconds of time ranges of about so many; None if there are none.

    A table of less than ``small`` bytes is not searched: any of its series fits in a task.
    """
    if input_bytes(readings) < small:
        return None
    second = F.unix_seconds("poll_time")
    per_meter = readings.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n"), (F.max(second) - F.min(second) + 1).alias("span"))
    found = per_meter.where(F.col("n") > rows).select("meter_id", F.ceil(F.col("span") * rows / F.col("n")).alias("width")).collect()
    return readings.sparkSession.createDataFrame(found, "meter_id bigint, width bigint") if found else None


def meter_deltas(readings: DataFrame, split_by_day: bool = False, split: DataFrame | None = None,
                 columns: list[str] = READING_COLUMNS) -> DataFrame:
    """Latest versions with their per-meter hourly delta.

    A large table is dealt by meter once, and both windows use that: the one
    that chooses a version per (meter, poll) and the ``lag`` that gives the
    previous reading. So a meter's series lies in one task.
    ``split`` (see :func:`long_series`) names the meters whose series are too
    long for that: they are cut into ranges of time, and the last reading of a
    range is carried over to the next one. Only their rows are read a second
    time. ``split_by_day`` cuts every series into UTC days. ``columns`` (see
    :func:`columns_for`) leaves out what the caller does not use.
    """
    if split_by_day:
        return _split_deltas(readings.select(*columns).withColumn(RANGE, utc_date("poll_time")))
    if split is None:
        return period_delta(current_readings(readings, columns=columns))
    within = F.floor(F.unix_seconds("poll_time") / F.col("width"))
    long = readings.select(*columns).join(split, "meter_id").withColumn(RANGE, within).drop("width")
    others = by_meter(readings, split)[0]
    return period_delta(latest_versions(others, columns)).unionByName(_split_deltas(long))


def _split_deltas(ranged: DataFrame) -> DataFrame:
    """Deltas of readings that carry the range of time they lie in."""
    prev = previous_in_series(latest_versions_in_ranges(ranged), "meter_id", "poll_time", ["reading"], RANGE)
    out = prev.withColumn("delta", floor_at(subtract_baseline(F.col("reading"), F.col("prev_reading"))))
    return out.drop(RANGE, "prev_reading", "has_prev")


def latest_versions_in_ranges(src: DataFrame) -> DataFrame:
    """Latest versions of readings that carry the range column, partitioned by (meter, range)."""
    w = Window.partitionBy("meter_id", RANGE, "poll_time").orderBy(*version_order(src.columns))
    return src.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def series_keys(df: DataFrame, col: str = "series") -> DataFrame:
    """Distinct written forms of a name with their loose key (NFC, trimmed, single spaces, lower case)."""
    return df.select(col).distinct().withColumn("series_key", loose_key(col))
