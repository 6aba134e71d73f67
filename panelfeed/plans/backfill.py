"""Run the producer over a past period: every poll published once, failed ones asked for again by the next run.

A run first writes what it found to its own folder, then publishes from there,
then marks itself as sent. After a stop the next call continues at the step
that is missing. Files are replaced, and a message broker gets only the messages of
the stopped run that it lacks, so each poll is there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfeed.functions.documents import parse_included
from panelfeed.functions.timecols import utc_text
from panelfeed.operators.documents import encode_messages, poll_documents, poll_records
from panelfeed.plans.reconcile import window_roles
from panelfeed.session import path_exists, work_dir
from panelfeed.sinks import publish_once
from panelfeed.sources.tables import read_table

POLL_SCHEMA = ("zone string, poll_end timestamp, attempts bigint, published boolean, records bigint, energy double, "
               "value binary, run bigint")
COLUMNS = ["zone", "poll_end", "attempts", "published", "records", "energy"]
FILES = ("parquet", "json", "orc")


def answered_polls(answers: DataFrame) -> DataFrame:
    """Ask for every window until an answer is usable; gives each poll's attempts, outcome and message."""
    usable = (F.col("status") == 200) & parse_included("body").isNotNull()
    tries = answers.withColumns({
        "nth": F.row_number().over(Window.partitionBy("zone", "window_end").orderBy("fetched_at", "response_id")),
        "usable": F.coalesce(usable, F.lit(False))})
    good = F.when(F.col("usable"), F.col("nth"))
    windows = tries.groupBy("zone", "window_end").agg(
        F.coalesce(F.min(good), F.count(F.lit(1))).cast("bigint").alias("attempts"),
        F.min_by(F.struct("response_id", "fetched_at", "status", "body"), good).alias("doc"))
    found = encode_messages(poll_records(poll_documents(window_roles(
        windows.where("doc IS NOT NULL").select("zone", "window_end", "doc.*")))))
    values = F.filter(F.transform("records", lambda r: r["Value"]), lambda v: v.isNotNull())
    energy = F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, b: a + b))
    sides = windows.select("zone", F.col("window_end").alias("poll_end"), "attempts").unionByName(
        found.select("zone", "poll_end", F.size("records").cast("bigint").alias("records"), energy.alias("energy"), "value"),
        allowMissingColumns=True)
    return sides.groupBy("zone", "poll_end").agg(
        F.max("attempts").alias("attempts"), (F.count("value") > 0).alias("published"),
        F.coalesce(F.max("records"), F.lit(0)).cast("bigint").alias("records"), F.max("energy").alias("energy"),
        F.max("value").alias("value"))


def run_backfill(answers: DataFrame, root: str, fmt: str = "parquet", **options) -> DataFrame:
    """Publish all polls that ``root`` does not hold as published yet; returns the state of every poll.

    ``fmt`` is a file format (messages then lie under ``root``) or any output
    format such as a message broker's, which gets ``key``, ``value`` and the ``options``.
    """
    spark, run = answers.sparkSession, 0
    while path_exists(spark, f"{root}/sent/run={run}/_SUCCESS"):
        run += 1
    own = f"{root}/polls/run={run}"
    if not path_exists(spark, f"{own}/_SUCCESS"):
        polls = answered_polls(answers)
        if run:
            done = spark.read.schema(POLL_SCHEMA).parquet(f"{root}/polls").where(F.col("published") & (F.col("run") < run))
            done = done.select(F.col("zone").alias("done_zone"), F.col("poll_end").alias("done_end"))
            polls = polls.join(done, F.col("zone").eqNullSafe(F.col("done_zone"))
                               & F.col("poll_end").eqNullSafe(F.col("done_end")), "left_anti")
        polls.write.mode("overwrite").parquet(own)
    messages = spark.read.parquet(own).where("published").select(
        F.concat_ws("/", "zone", utc_text("poll_end")).alias("key"), "value")
    if fmt in FILES:
        messages.write.format(fmt).mode("overwrite").options(**options).save(f"{root}/messages/run={run}")
    else:
        publish_once(messages, f"{root}/sending/run={run}", fmt, **options)
    spark.range(0).write.mode("overwrite").parquet(f"{root}/sent/run={run}")
    polls = spark.read.schema(POLL_SCHEMA).parquet(f"{root}/polls")
    return polls.groupBy("zone", "poll_end").agg(F.max_by(F.struct(*COLUMNS[2:]), "run").alias("last")).select(
        "zone", "poll_end", "last.*")


def backfill_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None, fmt: str = "parquet",
                  **options) -> DataFrame:
    """Publish the feed of all recorded windows, the stored answers standing for the API."""
    return run_backfill(read_table(spark, base_dir, "recorded_responses"), out_dir or work_dir(spark, "backfill_feed"),
                        fmt, **options)
