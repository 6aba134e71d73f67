"""Readers and JSON helpers on small files and rows written here (all content made up)."""

import json
import os

from pyspark.sql import functions as F

from panelfeed.functions.messages import encode_json_column, parse_json_column
from panelfeed.sources.csv import numbered_lines, read_csv, read_large_csv


def test_read_csv_keeps_text_and_tolerates_ragged_rows(spark, tmp_path):
    path = tmp_path / "wide.csv"
    path.write_text('Country Name,Country Code,1990\n"Ölan, Rep.",OLN,"1.5"\nShort,SHR\nLong,LNG,2,extra\n'
                    'Quote,"Q""T",\n', encoding="utf-8")
    df = read_csv(spark, str(path))
    assert df.columns == ["Country Name", "Country Code", "1990"]
    assert [tuple(r) for r in df.collect()] == [("Ölan, Rep.", "OLN", "1.5"), ("Short", "SHR", None),
                                                ("Long", "LNG", "2"), ("Quote", 'Q"T', None)]


def test_json_column_round_trip_writes_nulls(spark):
    df = spark.createDataFrame([('[{"Energy": "A", "Value": null}]',)], "t string")
    parsed = parse_json_column(df, "t", "array<struct<Energy: string, Value: double>>", "records")
    encoded = encode_json_column(parsed, "records")
    text = encoded.select(F.decode("value", "UTF-8")).first()[0]
    assert json.loads(text) == [{"Energy": "A", "Value": None}]
    assert os.linesep not in text


def test_large_csv_is_read_in_ranges(spark, tmp_path):
    import csv
    import random

    # Made-up fields with quotes, commas and line breaks.
    draw = random.Random(2)
    texts = ["a", "", "x,y", 'say "no"', "two\nlines", "\n\n", "crlf\r\nend", '"', "é", "end\n"]
    for name, end in (("one.csv", "\n"), ("two.csv", "\r\n")):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            rows = csv.writer(file, lineterminator=end)
            rows.writerow(["id", "some text", "b`c"])
            rows.writerows([i, draw.choice(texts), draw.choice(texts) * 3] for i in range(3000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        for name in ("one.csv", "two.csv"):
            path = str(tmp_path / name)
            with open(path, newline="", encoding="utf-8") as file:
                want = sorted((a, b or None, c or None) for a, b, c in list(csv.reader(file))[1:])
            got = read_large_csv(spark, path)
            assert got.columns == ["id", "some text", "b`c"]
            assert sorted(((a, b or None, c or None) for a, b, c in got.collect())) == want
            assert numbered_lines(spark, path).select("block").distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
