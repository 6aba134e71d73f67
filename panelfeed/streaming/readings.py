"""Streaming jobs over meter readings: per-meter deltas with state, validation and running totals.

Readings count in ``received_at`` order. Each meter's state is its last kept
poll and reading; a row is kept only if its poll is later than that, so
repeats, revisions and late rows are dropped, and the delta is computed
against the remembered reading instead of re-reading history. State is one
small row per meter, with the few readings that still wait for earlier ones,
and survives restarts through the checkpoint.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from panelfeed.functions.timecols import utc_date

STATE_SCHEMA = StructType([StructField("last_poll_us", LongType()), StructField("last_reading", DoubleType())])
HELD_COLUMNS = ["zone", "poll_us", "received_us", "reading"]
WAITING_STATE_SCHEMA = StructType([*STATE_SCHEMA, StructField("held", ArrayType(StructType([
    StructField(c, t) for c, t in zip(HELD_COLUMNS, (StringType(), LongType(), LongType(), DoubleType()))])))])
DELTA_SCHEMA = StructType([
    StructField("meter_id", LongType()), StructField("zone", StringType()), StructField("poll_us", LongType()),
    StructField("reading", DoubleType()), StructField("delta", DoubleType())])


def _advance(pdf: pd.DataFrame, last_poll: int | None, last_reading: float | None):
    """Kept rows with their deltas, and the last kept poll and reading after them.

    Rows count in order of arrival: received_at, then poll_time, then the larger reading first (NULL last).
    """
    polls, readings = pdf["poll_us"].to_numpy(dtype=np.int64), pdf["reading"].to_numpy(dtype=float)
    order = np.lexsort((-readings, polls, pdf["received_us"].to_numpy(dtype=np.int64)))
    polls = polls[order]
    start = np.iinfo(np.int64).min if last_poll is None else last_poll
    running = np.maximum.accumulate(np.concatenate([[start], polls]))[:-1]
    kept = order[polls > running]
    if not len(kept):
        return None, last_poll, last_reading
    readings = readings[kept]
    previous = np.concatenate([[np.nan if last_reading is None else last_reading], readings[:-1]])
    delta = readings - np.where(np.isnan(previous), 0.0, previous)
    delta = np.where(delta < 0, 0.0, delta)
    out = pd.DataFrame({"meter_id": pdf["meter_id"].to_numpy()[kept], "zone": pdf["zone"].to_numpy()[kept],
                        "poll_us": pdf["poll_us"].to_numpy()[kept], "reading": readings, "delta": delta})
    return out, int(out["poll_us"].iloc[-1]), None if np.isnan(readings[-1]) else float(readings[-1])


def _meter_step(key, batches, state):
    parts = list(batches)
    pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    if pdf.empty:
        return
    out, *last = _advance(pdf, *(state.get if state.exists else (None, None)))
    if out is not None:
        state.update(tuple(last))
        yield out


def _waiting_step(key, batches, state):
    """As :func:`_meter_step`, but rows wait in the state until the watermark has reached their arrival time."""
    last_poll, last_reading, held = state.get if state.exists else (None, None, [])
    rows = pd.DataFrame([tuple(r) for r in held], columns=HELD_COLUMNS).assign(meter_id=key[0])
    rows = pd.concat([f for f in (rows, *batches) if len(f)], ignore_index=True)
    reached = state.getCurrentWatermarkMs()
    due = rows["received_us"] // 1000 <= reached
    out, last_poll, last_reading = _advance(rows[due], last_poll, last_reading) if due.any() else (
        None, last_poll, last_reading)
    left = rows[~due]
    held = [(z, int(p), int(a), None if np.isnan(r) else float(r))
            for z, p, a, r in zip(left["zone"], left["poll_us"], left["received_us"], left["reading"].astype(float))]
    state.update((last_poll, last_reading, held))
    if held:
        state.setTimeoutTimestamp(max(int(left["received_us"].min()) // 1000 - 1, reached))
    if out is not None:
        yield out


def stream_deltas(readings: DataFrame, wait: str | None = None) -> DataFrame:
    """Kept rows of a readings stream with their delta: meter_id, zone, poll_time, reading, delta.

    Rows count in order of arrival (``received_at``). Without ``wait`` micro-batches must come in that order, as a replay
    in order gives them. With ``wait``, such as "1 hour", they may come in any: each row is held in its meter's state
    until a row that arrived so much later has been seen, and takes its place in the order then. A row that comes later
    than that is dropped.
    """
    slim = readings
    if wait is not None:
        slim = slim.withWatermark("received_at", wait)
    slim = slim.select("meter_id", "zone", F.unix_micros("poll_time").alias("poll_us"),
                       F.unix_micros("received_at").alias("received_us"), "reading",
                       *(["received_at"] if wait is not None else []))
    step, kept, timeout = ((_meter_step, STATE_SCHEMA, GroupStateTimeout.NoTimeout) if wait is None else
                           (_waiting_step, WAITING_STATE_SCHEMA, GroupStateTimeout.EventTimeTimeout))
    out = slim.groupBy("meter_id").applyInPandasWithState(step, DELTA_SCHEMA, kept, "append", timeout)
    return out.select("meter_id", "zone", F.timestamp_micros("poll_us").alias("poll_time"), "reading", "delta")


def reading_reason():
    """Why a reading cannot be used: 'null_reading', 'negative_reading', or NULL when it is fine."""
    return (F.when(F.col("reading").isNull(), F.lit("null_reading"))
            .when(F.col("reading") < 0, F.lit("negative_reading")))


def validate_batch(batch: DataFrame, batch_id: int, clean: str, quarantine: str) -> None:
    """Route one micro-batch: usable rows to ``clean``, others with a reason to ``quarantine``.

    Both writes replace partition ``batch_id`` only, so a replayed batch lands once.
    """
    tagged = batch.withColumn("reason", reading_reason()).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    for path, cond in ((clean, F.col("reason").isNull()), (quarantine, F.col("reason").isNotNull())):
        (tagged.where(cond).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))



def running_totals(path: str, keys: list[str], time_col: str, values: list[str]):
    """``foreachBatch`` function: keep the sums of ``values`` per ``keys`` in a result table partitioned by UTC date.

    Each batch stores its own sums, then the dates it touches are summed anew
    over all batches. Nothing is too late to count, a NULL key is a key like
    any other, and a replayed batch replaces its own sums.
    """
    parts = f"{path}-parts"

    def write(batch: DataFrame, batch_id: int) -> None:
        own = batch.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]).withColumns(
            {"result_date": utc_date(time_col), "batch_id": F.lit(batch_id).cast("bigint")})
        (own.repartition("result_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("result_date", "batch_id").parquet(parts))
        stored = own.sparkSession.read.schema(own.schema).parquet(parts)
        dates = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("result_date").distinct().collect()]
        totals = stored.where(F.col("result_date").isin(dates)).groupBy("result_date", *keys).agg(
            *[F.sum(v).alias(v) for v in values])
        (totals.repartition("result_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("result_date")
         .parquet(path))
    return write


cloudpickle.register_pickle_by_value(sys.modules[__name__])
