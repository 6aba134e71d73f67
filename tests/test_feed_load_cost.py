"""A feed load parses each record once, and several tasks share a large micro-batch."""

from pyspark.sql import functions as F

from panelfeed.operators.messages import checked_records, decode_payload


def messages(spark, n: int):
    """Messages made up for the test, one record each."""
    payload = F.encode(F.lit('[{"Energy": "Eolica", "Value": 1.50, "Renovable": "Renovable", "Time": "2024-01-01T10:00"}]'), "UTF-8")
    return spark.range(n).select(F.col("id").cast("string").alias("message_id"), F.timestamp_seconds(F.col("id")).alias("publish_time"),
                                 F.lit("Z").alias("zone"), payload.alias("payload"))


def test_a_record_is_parsed_once(spark):
    accepted = checked_records(decode_payload(messages(spark, 3))).where(F.col("reason").isNull())
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("from_json(StructField(Energy") == 1
    assert [r.Value for r in accepted.collect()] == [1.5] * 3
