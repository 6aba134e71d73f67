"""The hourly delta feed run continuously on arriving API documents.

Each micro-batch stores its usable documents, works out the records of the
polls they belong to from all documents stored so far, and publishes a message
for every poll that has none yet or whose records changed. So a document counts
however late it arrives, and the last message of a poll holds its final
records. Documents and messages are partitioned by UTC poll date and batch: a
batch reads only the dates it touches, and one replayed after a failure
replaces its own rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfeed.functions.timecols import utc_date
from panelfeed.operators.documents import (
    RECORD_FIELDS,
    encode_messages,
    poll_documents,
    poll_records,
    usable_documents,
)

DOC_SCHEMA = ("response_id bigint, zone string, poll_end timestamp, window string, fetched_at timestamp, status int, "
              "body string, poll_date string, batch_id bigint")
MESSAGE_SCHEMA = ("zone string, poll_end timestamp, value binary, rows array<struct<pos: int, Energy: string, "
                  "Value: double, Renovable: string, Time: string>>, poll_date string, batch_id bigint")
DOC_COLUMNS = ["response_id", "zone", "poll_end", "window", "fetched_at", "status", "body"]


def _join_same(df: DataFrame, other: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``columns``, NULL being equal to NULL."""
    other = other.select(*[F.col(c).alias(f"other_{c}") for c in columns])
    return df.join(other, reduce(and_, [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in columns]), how)


class FeedPublisher:
    """Folders of one continuous delta feed: documents, messages and checkpoint."""

    def __init__(self, root: str):
        self.docs = f"{root}/documents"
        self.messages = f"{root}/messages"
        self.checkpoint = f"{root}/checkpoint"

    def _write(self, df: DataFrame, path: str, batch_id: int) -> None:
        day = F.coalesce(utc_date("poll_end").cast("string"), F.lit("none"))
        (df.withColumns({"poll_date": day, "batch_id": F.lit(batch_id).cast("bigint")}).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("poll_date", "batch_id").parquet(path))

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` step: store the batch's documents, then publish the polls that they change."""
        spark = batch.sparkSession
        self._write(usable_documents(batch).select(*DOC_COLUMNS).withColumn("status", F.col("status").cast("int")),
                    self.docs, batch_id)
        self._write(spark.createDataFrame([], MESSAGE_SCHEMA), self.messages, batch_id)
        docs = spark.read.schema(DOC_SCHEMA).parquet(self.docs)
        touched = docs.where(F.col("batch_id") == batch_id).select("zone", "poll_end", "poll_date").distinct()
        dates = [r[0] for r in touched.select("poll_date").distinct().collect()]
        docs = docs.where(F.col("poll_date").isin(dates))
        docs = _join_same(docs, touched, ["zone", "poll_end"], "left_semi")
        packed = poll_records(poll_documents(docs), "series", with_pos=True).withColumnRenamed("records", "rows")
        found = encode_messages(packed.withColumn("records", F.transform(
            "rows", lambda r: F.struct(*[r[f].alias(f) for f in RECORD_FIELDS])))).drop("records")
        earlier = spark.read.schema(MESSAGE_SCHEMA).parquet(self.messages).where(
            F.col("poll_date").isin(dates) & (F.col("batch_id") < batch_id))
        last = earlier.groupBy("zone", "poll_end").agg(F.max_by("value", "batch_id").alias("value"))
        changed = _join_same(found, last, ["zone", "poll_end", "value"], "left_anti")
        self._write(changed.select("zone", "poll_end", "value", "rows"), self.messages, batch_id)

    def start(self, documents: DataFrame, available_now: bool = True):
        """Start the stream of API rows into this feed."""
        w = documents.writeStream.foreachBatch(self.on_batch).option("checkpointLocation", self.checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def published_rows(self, spark: SparkSession) -> DataFrame:
        """Flat records of the last message of every poll."""
        last = (spark.read.schema(MESSAGE_SCHEMA).parquet(self.messages).groupBy("zone", "poll_end")
                .agg(F.max_by("rows", "batch_id").alias("rows")))
        return last.select("zone", "poll_end", F.inline("rows"))
