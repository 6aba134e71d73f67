"""Incremental merge of reading arrivals, on rows made up for the test."""

import datetime as dt

from panelfeed.operators.readings import READING_COLUMNS, latest_versions
from panelfeed.plans.grid import merge_arrivals

T0 = dt.datetime(2024, 1, 1, 22, 0, tzinfo=dt.timezone.utc)
H = dt.timedelta(hours=1)
SCHEMA = ("meter_id long, zone string, series string, category string, poll_time timestamp, reading double, "
          "last_update string, received_at timestamp")


def _row(meter, poll_h, reading, recv_h):
    return (meter, "Z", "Eólica", "Renovable", T0 + poll_h * H, reading, "x", T0 + recv_h * H)


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*READING_COLUMNS).collect())


def test_merge_equals_latest_versions_and_reruns_change_nothing(spark, tmp_path):
    day1 = [_row(1, 0, 5.0, 0.1), _row(1, 1, 7.0, 1.1), _row(2, 1, None, 1.2), _row(1, 1, 7.0, 1.1)]
    day2 = [_row(1, 1, 8.0, 26), _row(2, 1, 3.0, 26), _row(1, 2, 1.0, 26), _row(2, 30, 4.0, 30)]
    table = str(tmp_path / "current")
    b1, b2 = spark.createDataFrame(day1, SCHEMA), spark.createDataFrame(day2, SCHEMA)
    merge_arrivals(spark, b1, table)
    merge_arrivals(spark, b2, table)
    got = _sorted(spark.read.parquet(table))
    assert got == _sorted(latest_versions(b1.unionByName(b2)))
    merge_arrivals(spark, b1, table)
    assert _sorted(spark.read.parquet(table)) == got
    merge_arrivals(spark, b2, table)
    assert _sorted(spark.read.parquet(table)) == got
