"""Delta pairing and message rules on small hand-made documents and messages.

All documents and messages here are made up for the tests.
"""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F
from panelfeed.operators.messages import conform_records, decode_payload, explode_records
from panelfeed.sinks import publish_messages

API_SCHEMA = ("response_id long, zone string, poll_end timestamp, window string, fetched_at timestamp, "
              "status int, body string")
T0 = dt.datetime(2024, 1, 1, 10, 0)


def _doc(items):
    return json.dumps({"included": [
        {"type": name, "attributes": {"type": "Renovable", "values": [] if v is None else [{"value": x} for x in v]}}
        for name, v in items]})


CASES = {
    "z1": ([("A", [100]), ("B", [50])], [("A", [130.5]), ("B", [40])]),
    "z2": ([], [("A", [7]), ("B", [-2])]),
    "z3": ([("A", [100]), ("B", [50])], [("A", [130])]),
    "z4": ([("A", [100, 1])], [("A", [130, 999])]),
    "z5": ([("B", [50]), ("A", [100])], [("A", [130]), ("B", [60])]),
    "z6": ([("A", [100])], [("A", [130]), ("B", [60])]),
    "z7": (None, [("A", None), ("Eólica", [5])]),
}


def _values(df):
    return {(r["zone"], r["pos"]): r["Value"] for r in df.collect()}


MSG_SCHEMA = "message_id string, publish_time timestamp, zone string, payload binary"


def test_message_rules(spark):
    rec = {"Energy": "Eolica", "Value": 1.5, "Renovable": "Renovable", "Time": "2024-01-01T10:00"}
    msgs = [
        ("ok", json.dumps([rec, dict(rec, Value="2.5"), dict(rec, Value=None)])),
        ("empty", "[]"),
        ("lone", json.dumps(dict(rec, Time="2024-01-01 10:00:00"))),
        ("broken", '[{"Energy": "x"'),
        ("scalar", "5"),
        ("no_time", json.dumps([dict(rec, Time=None), {"Energy": "x", "Value": 1}])),
        ("bad_time", json.dumps([dict(rec, Time="01/01/2024")])),
        ("no_energy", json.dumps([dict(rec, Energy=None), 7])),
    ]
    rows = [(m, T0, "z", p.encode("utf-8")) for m, p in msgs]
    rows.append(("bad_utf8", T0, "z", b"[\xff\xfe]"))
    rows.append(("ok", T0, "z", msgs[0][1].encode("utf-8")))
    df = decode_payload(spark.createDataFrame(rows, MSG_SCHEMA).dropDuplicates(["message_id"]))
    good, bad = conform_records(df)
    accepted = {(r["message_id"], r["pos"]): r["Value"] for r in good.collect()}
    assert accepted == {("ok", 0): 1.5, ("ok", 1): 2.5, ("ok", 2): None, ("lone", 0): 1.5}
    rejected = {(r["message_id"], r["pos"]): r["reason"] for r in bad.collect()}
    assert rejected == {("broken", -1): "bad_json", ("scalar", -1): "bad_json", ("bad_utf8", -1): "bad_utf8",
                        ("no_time", 0): "no_time", ("no_time", 1): "no_time", ("bad_time", 0): "bad_time",
                        ("no_energy", 0): "no_energy", ("no_energy", 1): "no_energy"}
    fields = explode_records(df.where(F.col("message_id") == "no_energy")).orderBy("pos").collect()
    assert [r["Energy"] for r in fields] == [None, None]


def test_day_split_deltas_equal_whole_series(spark):
    from panelfeed.operators.readings import long_series, meter_deltas
    from panelfeed.sources.tables import read_table
    from tests.conftest import data_dir

    for scale in ("sf0.01", "odd"):
        r = read_table(spark, data_dir(scale), "grid_readings")
        a = meter_deltas(r).select("meter_id", "poll_time", "reading", "delta")
        long = long_series(r, rows=1000, small=0)
        assert 0 < long.count() < r.select("meter_id").distinct().count() and long_series(r) is None
        for b in (meter_deltas(r, split_by_day=True), meter_deltas(r, split=long)):
            b = b.select("meter_id", "poll_time", "reading", "delta")
            assert a.count() == b.count()
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_long_series_is_dealt_over_many_tasks(spark):
    from panelfeed.operators.readings import long_series, meter_deltas

    minute = F.timestamp_seconds(F.col("id") * 60)
    long = spark.range(30_000).select(F.lit(1).cast("bigint").alias("meter_id"), minute.alias("poll_time"), (F.col("id") % 900).alias("reading"))
    short = spark.range(60_000).select((F.col("id") % 500 + 2).alias("meter_id"), minute.alias("poll_time"), F.lit(5).alias("reading"))
    text = {c: F.lit("x") for c in ("zone", "series", "category", "last_update")}
    r = long.unionByName(short).withColumns({"reading": F.col("reading").cast("double"), "received_at": F.col("poll_time"), **text})
    split = long_series(r, rows=2000, small=0)
    assert [tuple(x) for x in split.collect()] == [(1, 119_997)]
    # Small partitions are not put together here, so that tasks show how the rows are dealt.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        own = meter_deltas(r, split=split).where("meter_id = 1").select("reading", "delta", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    tasks = Counter(x.task for x in own)
    assert len(own) == 30_000 and max(tasks.values()) <= 15_000
    assert all(x.delta == (x.reading > 0) for x in own)


def test_record_fields_keep_their_spelling(spark):
    payload = ('[{"Energy": "1.50 \\" -2", "Value": 12.50, "Renovable": true, "Time": 1e-05}, {"Value": {"x": [1.0, "2.0", -3E+2]},'
               ' "Energy": 0, "Time": null}, 7.0, "8"]')
    lone = '{"Energy":"a\\\\","Value":-0.10}'
    df = spark.createDataFrame([("m", payload.encode()), ("n", lone.encode()), ("bad", b"[01]"), ("long", b'["' + b"\\n" * 200_000 + b'", 1]')],
                               "message_id string, payload binary")
    got = {(r.message_id, r.pos): (r.Energy, r.Value, r.Renovable, r.Time) for r in explode_records(decode_payload(df)).collect()}
    none = (None,) * 4
    assert got == {("m", 0): ('1.50 " -2', "12.50", "true", "1e-05"), ("m", 1): ("0", '{"x":[1.0,"2.0",-3E+2]}', None, None),
                   ("m", 2): none, ("m", 3): none, ("n", 0): ("a\\", "-0.10", None, None), ("long", 0): none, ("long", 1): none}


def test_messages_of_a_date_are_written_together(spark, tmp_path):
    hours = F.when(F.col("id") > 0, F.timestamp_seconds(F.col("id") * 3600))
    messages = spark.range(0, 96, 1, 6).select(F.lit("Z").alias("zone"), hours.alias("poll_end"), F.encode(F.lit("[]"), "UTF-8").alias("value"))
    for _ in range(2):
        publish_messages(messages, f"{tmp_path}/messages")
    assert sorted(len(list(d.glob("*.parquet"))) for d in tmp_path.glob("messages/poll_date=*")) == [1] * 5
    assert spark.read.parquet(f"{tmp_path}/messages").count() == 96
