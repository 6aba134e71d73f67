"""Repair of the published history: polls whose messages do not match the recorded answers get a correct message.

A run stores its corrected messages, sends them, brings the history in line and
is then marked as done. A run that was stopped continues with the messages it
stored. Later runs count only the corrected message of a repaired poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfeed.functions.text import decimal_to
from panelfeed.functions.timecols import utc_date, utc_text
from panelfeed.operators.documents import delta_records, encode_messages, poll_documents, poll_records
from panelfeed.operators.messages import decode_payload, explode_records, message_reason
from panelfeed.plans.reconcile import reconcile, window_roles
from panelfeed.session import path_exists, work_dir
from panelfeed.sinks import publish_once
from panelfeed.sources.tables import read_table

POLL = ["zone", "poll_end"]
COLUMNS = [*POLL, "pos", "Energy", "Value", "Renovable", "Time", "state"]
MESSAGE_SCHEMA = "key string, value binary, zone string, poll_end timestamp, run bigint"
HISTORY_SCHEMA = ("zone string, poll_end timestamp, pos int, Energy string, Value double, Renovable string, Time string, "
                  "state string, poll_date date")


def with_repairs(sent: DataFrame, repairs: DataFrame) -> DataFrame:
    """The sent messages, those of repaired polls replaced by their corrected message."""
    # Ids of corrected messages are negative, sent ones are not.
    corrected = repairs.select((-F.shiftrightunsigned(F.xxhash64(*POLL), 1) - 1).alias("message_id"), *POLL,
                               F.col("poll_end").alias("publish_time"), F.col("value").alias("payload"))
    return sent.join(repairs.select(*POLL), POLL, "left_anti").select(*corrected.columns).unionByName(corrected)


def corrected_messages(recorded: DataFrame, sent: DataFrame) -> DataFrame:
    """One message with all expected records for every poll that has a current document and does not match it."""
    counts = reconcile(recorded, sent).where(F.col("missing") + F.col("extra") + F.col("differing") > 0)
    packed = encode_messages(poll_records(poll_documents(window_roles(recorded))))
    return packed.join(counts.select(*POLL), POLL, "left_semi").select(
        F.concat_ws("/", "zone", utc_text("poll_end")).alias("key"), "value", *POLL)


def repaired_history(recorded: DataFrame, sent: DataFrame, repairs: DataFrame) -> DataFrame:
    """One row per record: expected ones where a poll's document is known, else those that were published."""
    docs = poll_documents(window_roles(recorded))
    repaired = repairs.select(*POLL, F.lit("repaired").alias("state"))
    known = delta_records(docs).join(repaired, POLL, "left").withColumn("state", F.coalesce("state", F.lit("kept")))
    messages = decode_payload(sent.join(docs.select(*POLL), POLL, "left_anti").dropDuplicates(["message_id"]))
    order = Window.partitionBy(*POLL).orderBy("publish_time", "message_id", "pos")
    published = explode_records(messages.where(message_reason().isNull())).withColumns({
        "pos": F.row_number().over(order) - 1, "Value": decimal_to("Value", "double"), "state": F.lit("unverified")})
    return known.select(*COLUMNS).unionByName(published.select(*COLUMNS))


def run_repair(recorded: DataFrame, sent: DataFrame, root: str, fmt: str | None = None, **options) -> DataFrame:
    """Repair what does not match yet; returns the history stored under ``root``.

    Corrected messages lie in ``messages`` there. ``fmt`` and ``options`` name an output format that gets them too.
    """
    spark, run = recorded.sparkSession, 0
    while path_exists(spark, f"{root}/done/run={run}/_SUCCESS"):
        run += 1

    def repairs() -> DataFrame:
        if not path_exists(spark, f"{root}/messages"):
            return spark.createDataFrame([], MESSAGE_SCHEMA)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/messages")

    own = f"{root}/messages/run={run}"
    if not path_exists(spark, f"{own}/_SUCCESS"):
        corrected_messages(recorded, with_repairs(sent, repairs().where(F.col("run") < run))).write.mode("overwrite").parquet(own)
    new = repairs().where(F.col("run") == run)
    if fmt:
        publish_once(new.select("key", "value"), f"{root}/sending/run={run}", fmt, **options)
    history = repaired_history(recorded, sent, repairs().select(*POLL).distinct()).withColumn("poll_date", utc_date("poll_end"))
    if run:
        # Only dates with a newly repaired poll, or one that the history lacks, are written again.
        stored = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/history")
        changed = new.select(*POLL).unionByName(history.select(*POLL).distinct().join(stored, POLL, "left_anti"))
        dates = [r[0] for r in changed.select(utc_date("poll_end")).distinct().collect()]
        history = history.where(F.col("poll_date").isin(dates)) if dates else history.limit(0)
    (history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("poll_date")
     .parquet(f"{root}/history"))
    spark.range(0).write.mode("overwrite").parquet(f"{root}/done/run={run}")
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/history").select(*COLUMNS)


def repair_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None, fmt: str | None = None, **options) -> DataFrame:
    """Repair the history of the stored sent messages by the recorded answers."""
    return run_repair(read_table(spark, base_dir, "recorded_responses"), read_table(spark, base_dir, "sent_messages"),
                      out_dir or work_dir(spark, "repair_feed"), fmt, **options)
