"""End-to-end check of the producer: messages sent against the feed recomputed from the recorded answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfeed.functions.text import decimal_to
from panelfeed.operators.documents import delta_records, poll_documents
from panelfeed.operators.messages import decode_payload, explode_records, message_reason
from panelfeed.sources.tables import read_table

TOLERANCE = 1e-6


def window_roles(recorded: DataFrame) -> DataFrame:
    """Recorded answers in the layout of API documents: each window is current for its own poll and baseline for the next."""
    role = F.inline(F.array(
        F.struct(F.lit("current").alias("window"), F.col("window_end").alias("poll_end")),
        F.struct(F.lit("baseline").alias("window"), (F.col("window_end") + F.expr("INTERVAL 1 HOUR")).alias("poll_end"))))
    return recorded.select("response_id", "zone", "fetched_at", "status", "body", role)


def reconcile(recorded: DataFrame, sent: DataFrame) -> DataFrame:
    """Per zone and poll: messages, expected and published records, and how many are missing, extra or differ.

    The n-th expected record of an Energy name is held against the n-th
    published one. Both sides meet in one aggregation, so NULL zones and names
    match like any other.
    """
    keys = ["zone", "poll_end"]
    messages = decode_payload(sent.dropDuplicates(["message_id"]))
    published = explode_records(messages.where(message_reason().isNull())).withColumn("Value", decimal_to("Value", "double"))
    record = F.struct("Value", "Renovable", "Time")

    def numbered(rows: DataFrame, side: str, other: str, *order: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy(*keys, "Energy").orderBy(*order))
        return rows.select(*keys, "Energy", nth.alias("nth"), record.alias(side), F.lit(None).cast(
            "struct<Value: double, Renovable: string, Time: string>").alias(other))

    expected = numbered(delta_records(poll_documents(window_roles(recorded))), "want", "got", "pos")
    pairs = (expected.unionByName(numbered(published, "got", "want", "publish_time", "message_id", "pos"))
             .groupBy(*keys, "Energy", "nth")
             .agg(F.first("want", ignorenulls=True).alias("want"), F.first("got", ignorenulls=True).alias("got")))
    want, got = F.col("want"), F.col("got")
    same = F.coalesce(F.abs(want["Value"] - got["Value"]) <= TOLERANCE, want["Value"].isNull() & got["Value"].isNull())
    same = same & want["Renovable"].eqNullSafe(got["Renovable"]) & want["Time"].eqNullSafe(got["Time"])
    zero = F.lit(0).cast("bigint")
    counts = pairs.groupBy(*keys).agg(
        zero.alias("messages"), F.count("want").alias("expected"), F.count("got").alias("published"),
        F.count_if(got.isNull()).alias("missing"), F.count_if(want.isNull()).alias("extra"),
        F.count_if(want.isNotNull() & got.isNotNull() & ~same).alias("differing"))
    names = ["expected", "published", "missing", "extra", "differing"]
    sent_counts = messages.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages")).withColumns({n: zero for n in names})
    return counts.unionByName(sent_counts).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in ["messages", *names]])


def feed_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold the stored sent messages against the feed recomputed from the recorded answers."""
    return reconcile(read_table(spark, base_dir, "recorded_responses"), read_table(spark, base_dir, "sent_messages"))
