"""Cells, messages and stream orders that are rare but must not break or lose anything."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from panelfeed.functions.messages import json_kind, record_fields, record_texts
from panelfeed.functions.text import decimal_to, fold_ascii_col
from panelfeed.session import work_dir
from panelfeed.streaming.readings import running_totals


def test_number_before_a_line_terminator(spark):
    cells = spark.createDataFrame([("12\u0085",), ("12 ",), ("12",), ("1e999",)], "cell string")
    got = [r[0] for r in cells.select(decimal_to("cell", "double")).collect()]
    assert got[:3] == [None, None, 12.0]


def test_json_kind_of_the_whole_text(spark):
    texts = ['[{"Energy":"x"}] junk', "[1], [2]", "[1]] [", "[]", ' {"a": 1} ', '{"a": 1}} {', '{"a": 1}, "b": 2', "3"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(json_kind("text")).collect()] == [None, None, None, "array", "object", None, None, None]


def test_text_element_that_holds_json_is_no_record(spark):
    df = spark.createDataFrame([('["{\\"Energy\\": \\"x\\"}", {"Energy": "y"}, 3]',)], "text string")
    rows = df.select(F.explode(record_texts("text")).alias("e")).select(record_fields("e").Energy.alias("energy"))
    assert [r.energy for r in rows.collect()] == [None, "y", None]


def test_joined_letters_with_marks_fold(spark):
    df = spark.createDataFrame([("ǽǼǣǢ",)], "name string")
    assert df.select(fold_ascii_col("name")).first()[0] == "aeAEaeAE"


def message(i, day):
    # A made-up feed message.
    payload = bytearray(b'[{"Energy":"Wind,\\nnew","Value":1.5,"Renovable":"yes","Time":"2024-01-01T00:00"}]')
    return (f"m{i}", dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc), "Z", payload)


def test_running_totals_keep_one_row_for_a_null_zone(spark):
    path = work_dir(spark, "totals")
    write = running_totals(path, ["zone", "hour"], "hour", ["total"])
    for batch, total in enumerate((1.0, 2.0)):
        write(spark.createDataFrame([(None, dt.datetime(2024, 1, 1), total)], "zone string, hour timestamp, total double"), batch)
    assert [r.total for r in spark.read.parquet(path).collect()] == [3.0]
