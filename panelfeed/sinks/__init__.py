"""Writers: CSV folders, warehouse tables and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelfeed.functions.timecols import utc_date, utc_text
from panelfeed.session import path_exists

# CSV options shared by every writer: RFC 4180 quoting (a quote inside a value
# is doubled), values kept exactly (no trimming), NULL written as nothing.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def _reject_unquotable(df: DataFrame) -> None:
    raise ValueError("quoted=False cannot write values that hold a delimiter, quote or line break")


def write_csv(df: DataFrame, path: str, quoted: bool = True, mode: str = "overwrite") -> None:
    """Replace (or append to) a CSV folder with a header line in every part file.

    With ``quoted=False`` values are written bare, and a value holding a comma,
    quote or line break is refused instead of being written unreadably.
    """
    writer = df.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if not quoted:
        bad = None
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`").cast("string").rlike('[,"\\r\\n]')
            bad = c if bad is None else (bad | c)
        if bad is not None and df.filter(bad).limit(1).count() > 0:
            _reject_unquotable(df)
        writer = writer.option("quote", "\u0000").option("escapeQuotes", "false")
    writer.csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """As :func:`write_csv`, with exactly one part file.

    Only this branch is gathered into one task (``repartition(1)``); the plan
    that computes ``df`` keeps its parallelism, unlike ``coalesce(1)``.
    """
    write_csv(df.repartition(1), path)


def overwrite_table(df: DataFrame, path: str, table: str | None = None, fmt: str = "parquet",
                    partition_by: list[str] | None = None, **options) -> None:
    """Replace a table stored at ``path``; register it as ``table`` when a name is given."""
    writer = df.write.format(fmt).mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.save(path)


def replace_target(df: DataFrame, target: str, fmt: str, **options) -> None:
    """Replace a warehouse table through a connector, which gets ``target`` as its ``table`` and all options as given."""
    df.write.format(fmt).mode("overwrite").options(**options).option("table", target).save()


def ensure_table(spark: SparkSession, table: str, schema: StructType, path: str,
                 partition_by: list[str] | None = None) -> None:
    """Create the typed table if it is missing; an existing table is left alone."""
    if spark.catalog.tableExists(table):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{part} LOCATION '{path}'")


def publish_messages(messages: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Publish one message per poll, replacing earlier copies of the same polls.

    File formats are written with dynamic partition overwrite by poll date, so
    a rerun over some days replaces those days' messages and nothing else.
    The messages of a date are gathered first, or every task would write a file
    for every date; adaptive execution shares out a date too large for one task.
    A broker format (``kafka`` where installed) gets ``key`` (zone and poll) and ``value``.
    """
    if fmt in ("parquet", "json", "orc"):
        (messages.withColumn("poll_date", utc_date("poll_end")).hint("rebalance", "poll_date").write.format(fmt).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("poll_date").options(**options).save(path))
    else:
        keyed = messages.select(F.concat_ws("/", "zone", utc_text("poll_end")).alias("key"), "value")
        keyed.write.format(fmt).mode("append").options(**options).save()


def sent_keys(spark: SparkSession, fmt: str, since_ms: int, options: dict) -> DataFrame:
    """Keys of the messages that a broker already holds, read with the options they are sent with."""
    reader = spark.read.format(fmt).options(**options)
    if fmt == "kafka":
        reader = reader.options(subscribe=options["topic"], startingTimestamp=since_ms,
                                startingOffsetsByTimestampStrategy="latest")
    return reader.load().select(F.col("key").cast("string").alias("key"))


def publish_once(messages: DataFrame, marks: str, fmt: str, **options) -> None:
    """Send messages (``key``, ``value``) to a broker; a call repeated after a stop sends only those that it lacks.

    ``marks`` is a folder for this set of messages alone. It notes when sending began and that it ended. If it began
    without an end, the keys sent since are read back and left out.
    """
    spark = messages.sparkSession
    if path_exists(spark, f"{marks}/ended/_SUCCESS"):
        return
    if path_exists(spark, f"{marks}/begun/_SUCCESS"):
        since = spark.read.parquet(f"{marks}/begun").first()[0]
        messages = messages.join(sent_keys(spark, fmt, since, options).distinct(), "key", "left_anti")
    else:
        spark.range(1).select(F.unix_millis(F.current_timestamp()).alias("since")).write.mode("overwrite").parquet(f"{marks}/begun")
    messages.write.format(fmt).mode("append").options(**options).save()
    spark.range(0).write.mode("overwrite").parquet(f"{marks}/ended")
