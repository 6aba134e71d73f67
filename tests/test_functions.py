"""Column expressions on small rows built here, including odd ones."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from panelfeed.functions.messages import json_kind
from panelfeed.functions.text import decimal_to, fold_ascii_col, loose_key, strip_quotes_col
from panelfeed.functions.timecols import parse_feed_time, utc_text


def _one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_decimal_text_to_float(spark):
    cases = {"1.5": 1.5, " 2.5 ": 2.5, "\t3\n": 3.0, "-4": -4.0, "+.5": 0.5, "5.": 5.0, "1e2": 100.0,
             "1.5f": None, "NaN": None, "Infinity": None, "1,234.5": None, "-": None, "..": None,
             " ": None, "n/a": None, "<0.1": None, None: None}
    got = dict(_one_col(spark, list(cases)).select("v", decimal_to("v", "double").alias("d")).collect())
    assert got == cases


def test_float_cast_rounds_to_32_bits(spark):
    got = _one_col(spark, ["16777217"]).select(decimal_to("v", "float").alias("f")).first()[0]
    assert got == 16777216.0


def test_strip_quotes_removes_only_quotes(spark):
    rows = ['"A"', 'a "b" c', '  "x"\t\t', None, '""']
    got = [r[0] for r in _one_col(spark, rows).select(strip_quotes_col("v")).collect()]
    assert got == ["A", "a b c", "  x\t\t", None, ""]


def test_fold_ascii_examples(spark):
    cases = {"Eólica": "Eolica", "Eólica": "Eolica", "straße": "strasse", "Œuvre Æon": "OEuvre AEon",
             "MOTORES DIÉSEL": "MOTORES DIESEL", "Ciclo combinado": "Ciclo combinado",
             "Ørsted đ": "Orsted d", "кий": "кий", "Ωμέγα": "Ωμέγα", None: None}
    got = dict(_one_col(spark, list(cases)).select("v", fold_ascii_col("v")).collect())
    assert got == cases


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aeoAEO ßæœÄÇÈÉÊÍÑÓÖÜäçèéêíñóöǘ̈-йΩ1")),
                        max_size=12), min_size=1, max_size=20))
def test_fold_ascii_is_idempotent_and_keeps_ascii(spark, words):
    df = _one_col(spark, words).select("v", fold_ascii_col("v").alias("once"))
    df = df.select("v", "once", fold_ascii_col("once").alias("twice"))
    for v, once, twice in df.collect():
        assert once == twice
        if v.isascii():
            assert once == v


def test_loose_key_merges_spelling_variants(spark):
    variants = ["Eólica", "EÓLICA", " eólica ", "Eólica", "eólica  "]
    keys = {r[0] for r in _one_col(spark, variants).select(loose_key("v")).collect()}
    assert keys == {unicodedata.normalize("NFC", "eólica")}


def test_feed_time_formats(spark):
    rows = ["2024-01-01T10:05", "2024-01-01 10:05:00", "2024-01-01T10:05:00", "2024-1-1T10:05", "2024-02-30T10:00",
            "x", None]
    got = [r[0] for r in _one_col(spark, rows).select(utc_text(parse_feed_time("v"))).collect()]
    assert got == ["2024-01-01T10:05", "2024-01-01T10:05", None, None, None, None, None]


def test_json_kind(spark):
    rows = ['[{"a":1}]', "[]", '{"a":1}', "5", '"x"', "[1, 2", "not json", None]
    got = [r[0] for r in _one_col(spark, rows).select(json_kind("v")).collect()]
    assert got == ["array", "array", "object", None, None, None, None, None]
