"""Jobs over large readings tables deal rows by meter before they sort or group them, so that no task sorts a whole file."""

import pytest
from pyspark.sql import functions as F

from panelfeed import session
from panelfeed.operators.readings import columns_for, latest_versions
from panelfeed.plans import grid

JOBS = ["period_delta_job", "approx_delta_quantiles", "reading_anomalies", "zone_peak_hour", "daily_generation", "reading_faults"]


def sorted_as_stored(df) -> list[str]:
    """Steps that sort or group readings between their file and the first shuffle."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    found = [i for i, line in enumerate(lines) if "WindowGroupLimit [meter_id" in line or "HashAggregate(keys=[meter_id" in line]
    scans = [next(k for k in range(i, len(lines)) if "FileScan" in lines[k]) for i in found]
    assert found
    return [lines[i] for i, scan in zip(found, scans) if not any("Exchange" in line for line in lines[i:scan])]


@pytest.fixture
def readings(spark, tmp_path, monkeypatch):
    """Folder of a readings table made up for the test, which counts as large."""
    monkeypatch.setattr(session, "SMALL_INPUT", 0)
    spark.range(200).select(
        (F.col("id") % 5).alias("meter_id"), F.lit("Z").alias("zone"), F.lit("Wind").alias("series"), F.lit("Renovable").alias("category"),
        F.timestamp_seconds(F.col("id") * 3600).alias("poll_time"), F.col("id").cast("double").alias("reading"),
        F.lit("x").alias("last_update"), F.timestamp_seconds(F.col("id") * 3600 + 60).alias("received_at"),
    ).write.parquet(f"{tmp_path}/grid_readings.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", JOBS)
def test_readings_are_dealt_by_meter_first(spark, readings, job):
    result = getattr(grid, job)(spark, readings)
    assert sorted_as_stored(result) == []
    result.collect()


def test_hourly_generation_reads_only_what_it_needs(spark, readings):
    result = grid.hourly_generation(spark, readings)
    assert {(r.zone, r.series_key, r.meters) for r in result.collect()} == {("Z", "wind", 1)}
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "received_at" in plan and "last_update" not in plan and "category" not in plan


def test_versions_are_the_same_when_fewer_columns_are_read(spark):
    """Versions that arrive together, some without a reading, and differ in any of the other columns."""
    n = F.col("id")
    text = [F.when(n % m != 0, (n * k % 3).cast("string")).alias(c) for c, m, k in
            (("zone", 7, 5), ("series", 5, 7), ("category", 4, 11), ("last_update", 3, 13))]
    rows = spark.range(600).select(
        (n % 4).alias("meter_id"), F.timestamp_seconds(n % 25 * 3600).alias("poll_time"), *text,
        F.when(n % 6 != 0, (n % 2).cast("double")).alias("reading"), F.timestamp_seconds(n % 2).alias("received_at"))
    for values in (["reading"], ["reading", "zone", "series"], ["category"]):
        columns = columns_for(*values)
        found = latest_versions(rows, columns)
        assert found.columns == columns
        assert sorted(map(str, found.collect())) == sorted(map(str, latest_versions(rows).select(columns).collect()))
