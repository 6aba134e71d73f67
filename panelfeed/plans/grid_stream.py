"""Meter-reading jobs run as streams over the stored readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfeed.session import default_state_partitions, input_bytes, path_exists, shuffle_partitions, work_dir
from panelfeed.streaming.readings import running_totals, stream_deltas, validate_batch
from panelfeed.sources.tables import read_table
from panelfeed.streaming.sources import read_table_stream, replay_in_order

#: How long a continuous stream waits for readings that arrived earlier.
LIVE_WAIT = "1 hour"


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table_stream(spark, base_dir, "grid_readings")


def _replay(spark: SparkSession, base_dir: str, root: str, start) -> None:
    """Run ``start(readings, root, partitions)`` over the stored readings in order of arrival; ``partitions`` follow the table's size."""
    stored = read_table(spark, base_dir, "grid_readings")
    partitions = default_state_partitions(spark, input_bytes(stored))
    replay_in_order(stored, "received_at", f"{root}/replay", lambda r: start(r, root, partitions=partitions))


def run_stream_delta(readings: DataFrame, root: str, available_now: bool = True, wait: str | None = None,
                     partitions: int | None = None):
    """Append per-meter stream deltas to a Parquet table under a checkpoint; returns the query.

    ``wait``, an hour by default for a continuous stream, is how long rows are held to restore their order of arrival.
    """
    w = stream_deltas(readings, wait or (None if available_now else LIVE_WAIT)).writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w
    with shuffle_partitions(readings.sparkSession, partitions or default_state_partitions(readings.sparkSession)):
        return w.start(f"{root}/deltas")


def stream_delta(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-meter hourly deltas computed on the readings stream with remembered state."""
    root = out_dir or work_dir(spark, "stream_delta")
    _replay(spark, base_dir, root, run_stream_delta)
    return spark.read.parquet(f"{root}/deltas").select("meter_id", "poll_time", "reading", "delta")


def run_zone_generation(readings: DataFrame, root: str, available_now: bool = True, wait: str | None = None,
                        partitions: int | None = None):
    """Running generation per zone and poll hour, brought up to date in a result table after every batch."""
    kept = stream_deltas(readings, wait or (None if available_now else LIVE_WAIT)).select("zone", "poll_time", F.col("delta").alias("energy"),
                                          F.lit(1).cast("bigint").alias("meters"))
    w = (kept.writeStream
         .foreachBatch(running_totals(f"{root}/result", ["zone", "poll_time"], "poll_time", ["energy", "meters"]))
         .option("checkpointLocation", f"{root}/checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w
    with shuffle_partitions(readings.sparkSession, partitions or default_state_partitions(readings.sparkSession)):
        return w.start()


def stream_zone_generation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly generation per zone from the streaming deltas; returns the final result table."""
    root = out_dir or work_dir(spark, "stream_zone_generation")
    _replay(spark, base_dir, root, run_zone_generation)
    return spark.read.parquet(f"{root}/result").select("zone", "poll_time", "energy", "meters")


def stream_reading_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route the readings stream to a clean table and a quarantine; return both, with the reason."""
    root = out_dir or work_dir(spark, "stream_reading_validation")
    clean, quarantine = f"{root}/clean", f"{root}/quarantine"
    (_readings(spark, base_dir).writeStream
     .foreachBatch(lambda df, bid: validate_batch(df, bid, clean, quarantine))
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    cols = ["meter_id", "zone", "series", "category", "poll_time", "reading", "last_update", "received_at", "reason"]
    parts = [spark.read.parquet(p).select(*cols) for p in (clean, quarantine) if path_exists(spark, p)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def run_hourly_watermark(readings: DataFrame, root: str, delay: str = "6 hours", available_now: bool = True,
                         partitions: int | None = None):
    """Append each zone's generation per poll hour once the watermark on poll_time is ``delay`` past it."""
    d = stream_deltas(readings).withWatermark("poll_time", delay)
    hourly = d.groupBy("zone", F.window("poll_time", "1 hour").alias("hour")).agg(
        F.sum("delta").alias("energy"), F.count(F.lit(1)).alias("meters"))
    out = hourly.select("zone", F.col("hour.start").alias("poll_time"), "energy", "meters")
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    with shuffle_partitions(readings.sparkSession, partitions or default_state_partitions(readings.sparkSession)):
        return writer.start(f"{root}/hourly")


def stream_hourly_watermark(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            delay: str = "6 hours") -> DataFrame:
    """Hourly generation per zone, each hour final once the watermark is ``delay`` past it.

    Rows for an hour that arrive after the watermark has passed it are
    dropped; only finalised hours are appended, each once.
    """
    root = out_dir or work_dir(spark, "stream_hourly_watermark")
    _replay(spark, base_dir, root, lambda readings, out, partitions: run_hourly_watermark(readings, out, delay, partitions=partitions))
    return spark.read.parquet(f"{root}/hourly")
