"""Jobs over stored meter readings: current versions, hourly deltas and their aggregates.

Readings are day-to-date totals, so each meter's hourly generation is its
reading minus the previous poll's, floored at zero (the first poll of a day
falls back and gives 0). Everything is keyed by meter first: the per-meter
window and the version selection share one hash partitioning by meter, and
zone-level results aggregate map-side before their shuffle, so the large
national zone never lands in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfeed.functions.text import loose_key
from panelfeed.functions.timecols import utc_date, utc_wall, whole_seconds_between
from panelfeed.operators.readings import READING_COLUMNS, by_meter, columns_for, current_readings, latest_versions, long_series, meter_deltas, series_keys
from panelfeed.session import path_exists, work_dir
from panelfeed.sinks import overwrite_table
from panelfeed.sources.tables import read_table



def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "grid_readings")


def _deltas(spark: SparkSession, base_dir: str, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """Hourly deltas of all stored readings; series too long for one task are split."""
    readings = _readings(spark, base_dir)
    return meter_deltas(readings, split=long_series(readings), columns=columns)


def latest_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    table: str | None = None) -> DataFrame:
    """Publish the current readings table (latest version per meter and poll) and return it."""
    out = out_dir or work_dir(spark, "latest_readings")
    readings = _readings(spark, base_dir)
    overwrite_table(current_readings(readings, long_series(readings)), f"{out}/table", table)
    return spark.read.parquet(f"{out}/table")


def period_delta_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly generation per meter and poll from the latest day-to-date readings."""
    return _deltas(spark, base_dir).select("meter_id", "poll_time", "reading", "delta")


def hourly_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generation per zone, technology key and poll hour, summed over meters.

    Deltas are summed by the name as written first. The technology key (a Python
    Unicode helper) is computed once per distinct name and joined.
    """
    written = _deltas(spark, base_dir, columns_for("reading", "zone", "series")).groupBy("zone", "series", "poll_time").agg(
        F.sum("delta").alias("energy"), F.count(F.lit(1)).alias("meters"))
    return written.join(series_keys(_readings(spark, base_dir)), "series", "left").groupBy("zone", "series_key", "poll_time").agg(
        F.sum("energy").alias("energy"), F.sum("meters").alias("meters"))


def daily_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generation per zone, category and UTC day."""
    d = _deltas(spark, base_dir)
    return d.groupBy("zone", "category", utc_date("poll_time").alias("day")).agg(
        F.sum("delta").alias("energy"), F.count(F.lit(1)).alias("rows"))


def renewable_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renewable part of each zone's hourly generation and its share of the total."""
    d = _deltas(spark, base_dir)
    agg = d.groupBy("zone", "poll_time").agg(
        F.coalesce(F.sum(F.when(F.col("category") == "Renovable", F.col("delta"))), F.lit(0.0)).alias("renewable"),
        F.sum("delta").alias("total"))
    return agg.withColumn("share", F.when(F.col("total") != 0, F.col("renewable") / F.col("total")))


def zone_peak_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour of highest total generation per zone and UTC day (earliest on ties)."""
    d = _deltas(spark, base_dir)
    hourly = d.groupBy("zone", "poll_time").agg(F.sum("delta").alias("energy")).where(F.col("energy").isNotNull())
    best = hourly.groupBy("zone", utc_date("poll_time").alias("day")).agg(
        F.min(F.struct((-F.col("energy")).alias("neg"), F.col("poll_time"))).alias("b"))
    return best.select("zone", "day", F.col("b.poll_time").alias("poll_time"), (-F.col("b.neg")).alias("energy"))


def reading_anomalies(spark: SparkSession, base_dir: str, sigmas: float = 4.0) -> DataFrame:
    """Deltas more than ``sigmas`` population standard deviations above the meter's mean.

    The per-meter statistics are window aggregates over the same meter
    partitioning the deltas already have, so no further shuffle or join.
    """
    d = _deltas(spark, base_dir)
    w = Window.partitionBy("meter_id")
    stats = d.select("meter_id", "poll_time", "delta",
                     F.avg("delta").over(w).alias("mean"), F.stddev_pop("delta").over(w).alias("sd"))
    return stats.where((F.col("sd") > 0) & (F.col("delta") > F.col("mean") + sigmas * F.col("sd")))


def reading_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meter: raw rows, distinct polls, NULL readings, negative readings and late rows."""
    r = _readings(spark, base_dir)
    late = F.col("received_at") > F.col("poll_time") + _hour()
    per_poll = [part.groupBy("meter_id", "poll_time").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reading").isNull()).alias("nulls"),
        F.count_if(F.col("reading") < 0).alias("neg"), F.count_if(late).alias("late")) for part in by_meter(r, long_series(r))]
    return reduce(DataFrame.unionByName, per_poll).groupBy("meter_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("polls"), F.sum("nulls").alias("null_readings"),
        F.sum("neg").alias("negative_readings"), F.sum("late").alias("late_rows"))


def meter_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing hourly polls between each meter's first and last poll.

    Repeated polls collapse map-side (``distinct``) before the per-meter window.
    """
    polls = _readings(spark, base_dir).select("meter_id", "poll_time").distinct()
    w = Window.partitionBy("meter_id").orderBy("poll_time")
    prev = F.lag("poll_time").over(w)
    steps = polls.select("meter_id", "poll_time", prev.alias("prev"))
    hours = ((F.unix_micros("poll_time") - F.unix_micros("prev")) / 3_600_000_000).cast("bigint")
    gaps = steps.where(F.col("prev").isNotNull()).withColumn("h", hours).where(F.col("h") > 1)
    return gaps.select("meter_id", (F.col("prev") + _hour()).alias("gap_start"),
                       (F.col("poll_time") - _hour()).alias("gap_end"), (F.col("h") - 1).alias("missing"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone and UTC day of poll: rows, rows received over an hour late, and the largest delay."""
    r = _readings(spark, base_dir)
    return r.groupBy("zone", utc_date("poll_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("received_at") > F.col("poll_time") + _hour()).alias("late_rows"),
        F.max(whole_seconds_between("poll_time", "received_at")).alias("max_delay_seconds"))


def series_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every written technology name with its normalised key and raw row count."""
    counts = _readings(spark, base_dir).groupBy("series").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("series", loose_key("series").alias("series_key"), "rows")


def approx_distinct_meters(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct meters per zone and UTC day (relative error ``rsd``)."""
    r = _readings(spark, base_dir)
    return r.groupBy("zone", utc_date("poll_time").alias("day")).agg(
        F.approx_count_distinct("meter_id", rsd).cast("double").alias("meters"))


def approx_delta_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly deltas per technology key.

    Sketches merge map-side per technology key; the key of each raw text
    comes from a join with the table of distinct texts, read from a
    one-column scan of the readings rather than from the delta pipeline.
    """
    d = _deltas(spark, base_dir).where(F.col("delta").isNotNull())
    keyed = d.select("series", "delta").join(series_keys(_readings(spark, base_dir)), "series")
    q = keyed.groupBy("series_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delta", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return q.select("series_key", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99"))


def generation_forecast(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Next-hour forecast per zone and technology key from the hourly generation history.

    Seasonal average: the forecast for the hour after the last observed hour
    is the mean generation at the same hour of day over the previous ``days``
    days (falling back to the last observed value when that hour was never
    seen). One pass: the last hour of each series comes from a window over
    the series (one row per hour, so bounded by the time span), and the
    seasonal mean is a conditional aggregate.
    """
    hourly = hourly_generation(spark, base_dir).where(F.col("energy").isNotNull())
    keys = ["zone", "series_key"]
    w = Window.partitionBy(*keys)
    h = hourly.select(*keys, "poll_time", "energy",
                      (F.max("poll_time").over(w) + _hour()).alias("forecast_time"),
                      F.max_by("energy", "poll_time").over(w).alias("last_energy"))
    same_hour = ((F.col("poll_time") >= F.col("forecast_time") - F.expr(f"INTERVAL {days} DAYS"))
                 & (F.hour(utc_wall("poll_time")) == F.hour(utc_wall("forecast_time"))))
    out = h.groupBy(*keys, "forecast_time", "last_energy").agg(
        F.avg(F.when(same_hour, F.col("energy"))).alias("seasonal"), F.count_if(same_hour).alias("n_obs"))
    return out.select(*keys, "forecast_time", F.coalesce("seasonal", "last_energy").alias("forecast"),
                      F.col("n_obs").cast("bigint").alias("n_obs"))


def merge_arrivals(spark: SparkSession, arrivals: DataFrame, table_path: str, dates=None) -> None:
    """Upsert one batch of arrivals into the current-readings table at ``table_path``.

    The table is partitioned by UTC poll date. Only the dates the batch
    touches are read, merged with it (latest version per meter and poll
    wins) and replaced. A dynamic overwrite deletes the old partitions only when
    the new ones are complete, so they can be read meanwhile. Rerunning a batch
    changes nothing.
    ``dates`` (the batch's poll dates) is looked up when not given.
    """
    batch = arrivals.select(*READING_COLUMNS).withColumn("poll_date", utc_date("poll_time"))
    if dates is None:
        dates = [r[0] for r in batch.select("poll_date").distinct().collect()]
    if not dates:
        return
    parts = [batch]
    if path_exists(spark, table_path):
        parts.append(spark.read.parquet(table_path).where(F.col("poll_date").isin(dates))
                     .select(*READING_COLUMNS, "poll_date"))
    union = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    merged = latest_versions(union.select(*READING_COLUMNS)).withColumn("poll_date", utc_date("poll_time"))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("poll_date")
     .parquet(table_path))



def merge_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each UTC day of arrivals, oldest first, into the current readings table; return it.

    The arrivals are written once by day, so that a step reads its own day only.
    """
    root = out_dir or work_dir(spark, "merge_readings")
    table = f"{root}/current"
    (_readings(spark, base_dir).withColumn("arrival_day", utc_date("received_at")).repartition("arrival_day", F.pmod("meter_id", F.lit(8)))
     .write.partitionBy("arrival_day").parquet(f"{root}/arrivals"))
    arrivals = spark.read.parquet(f"{root}/arrivals")
    schedule = arrivals.groupBy("arrival_day").agg(
        F.array_sort(F.collect_set(utc_date("poll_time"))).alias("dates")).orderBy("arrival_day").collect()
    for day, dates in schedule:
        merge_arrivals(spark, arrivals.where(F.col("arrival_day") == F.lit(day)), table, list(dates))
    return spark.read.parquet(table).select(*READING_COLUMNS)


def reading_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter polls received in more than one version: how many, over how long, first and final value.

    ``versions`` counts distinct readings (NULL is one value); the first
    version is the earliest received (ties: larger reading, NULL last), the
    final one the version the current-readings table keeps. One map-side
    combinable aggregation per (meter, poll).
    """
    r = _readings(spark, base_dir)
    first_key = F.struct("received_at", F.coalesce(-F.col("reading"), F.lit(float("inf"))))
    final_key = F.struct("received_at", F.coalesce(F.col("reading"), F.lit(float("-inf"))))
    per_poll = r.groupBy("meter_id", "poll_time").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("reading") + F.max(F.col("reading").isNull().cast("int"))).alias("versions"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("final_received"),
        F.min_by("reading", first_key).alias("first_reading"), F.max_by("reading", final_key).alias("final_reading"))
    out = per_poll.where(F.col("versions") > 1)
    return out.select("meter_id", "poll_time", "rows", out["versions"].cast("bigint").alias("versions"),
                      "first_received", "final_received", "first_reading", "final_reading",
                      whole_seconds_between("first_received", "final_received").alias("revision_delay_seconds"))


def generation_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical generation per zone, technology key and UTC hour of day, over the hours with a value."""
    hourly = hourly_generation(spark, base_dir).where(F.col("energy").isNotNull())
    return hourly.groupBy("zone", "series_key", F.hour(utc_wall("poll_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("energy").alias("mean_energy"), F.max("energy").alias("peak_energy"))
