"""Projection, renaming and typing helpers on rows built here."""

from panelfeed.operators.cleaning import cast_columns, keep_any_not_null, rename_columns, select_columns


def test_select_and_rename_odd_names(spark):
    df = spark.createDataFrame([("A", "1", "x", "2.5")], "`Country Name` string, `1990` string, note string, v string")
    picked = select_columns(df, ["1990", "Country Name"])
    assert picked.columns == ["1990", "Country Name"]
    renamed = rename_columns(picked, {"country name": "Country", "absent": "nothing"})
    assert renamed.columns == ["1990", "Country"]


def test_keep_any_not_null_counts_junk_and_nan(spark):
    df = spark.createDataFrame([(None, None), ("n/a", None), (None, " "), (None, None)], "a string, b string")
    assert keep_any_not_null(df, ["a", "b"]).count() == 2
    nan = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    assert keep_any_not_null(nan, ["x"]).count() == 1


def test_cast_columns_keeps_place_and_renames(spark):
    df = spark.createDataFrame([("c", "12.5", "1,234"), ("d", " 7 ", None)], "k string, a string, b string")
    out = cast_columns(df, {"a": "A", "b": "B"})
    assert out.columns == ["k", "A", "B"]
    assert [tuple(r) for r in out.collect()] == [("c", 12.5, None), ("d", 7.0, None)]
