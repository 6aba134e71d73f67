"""Headed CSV files read as text, the way the indicator exports arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfeed.functions.csvtext import field_values


def read_csv(spark: SparkSession, path: str, quote: str = '"', escape: str = '"') -> DataFrame:
    """Read headed CSV from any Hadoop path with every column as a string.

    Types are never inferred, empty fields are NULL, ragged rows are padded
    or cut to the header, and doubled quotes inside quoted fields are unescaped.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", quote)
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file, byte range (``block``) and order, and whether they hold an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value", (quotes % 2).alias("odd"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text (``file``, ``record``, ``first`` for a file's header), read in parallel byte ranges.

    A quoted field may hold line breaks, so whether a line starts a record depends on all quotes before it. Each range
    counts its quotes first; the counts of the earlier ranges then tell how a range begins. So one large file is cut over
    many tasks, unlike with Spark's ``multiLine`` option. Only records of several lines are shuffled. A quote that is never
    closed makes the rest of its file one record.
    """
    lines = numbered_lines(spark, path)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("n")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file", "block").orderBy("at")
    # Quotes before the line; an odd number means that the line goes on with an open record.
    quotes = F.col("before") + F.sum("odd").over(within) - F.col("odd")
    lines = lines.join(blocks, ["file", "block"]).select(
        "file", "block", "at", "value", "odd", (quotes % 2 == 1).alias("goes_on"),
        ((F.col("block") == 0) & (F.row_number().over(within) == 1)).alias("first"))
    whole = lines.where(~F.col("goes_on") & (F.col("odd") == 0)).select("file", F.col("value").alias("record"), "first")
    # The n-th opened record of a file gathers its lines: they lie between its opening and its closing quote.
    parts = lines.where(F.col("goes_on") | (F.col("odd") == 1))
    opened = parts.groupBy("file", "block").agg(F.count_if(~F.col("goes_on")).alias("n")).select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("records"))
    nth = F.col("records") + F.count_if(~F.col("goes_on")).over(within)
    several = parts.join(opened, ["file", "block"]).withColumn("nth", nth).groupBy("file", "nth").agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("lines"), F.max("first").alias("first"))
    return whole.unionByName(several.select(
        "file", F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("record"), "first"))


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_csv`, for large files whose quoted fields hold line breaks: see :func:`csv_records`.

    The columns are those of the first file's header. Empty lines are left out.
    """
    def bare(record: Column) -> Column:
        return F.regexp_replace(record, r"\r\z", "")

    records = csv_records(spark, path).select("file", bare(F.col("record")).alias("record"), "first")
    header = records.where("first").orderBy("file").select(field_values("record")).first()
    names = [n or f"_c{i}" for i, n in enumerate(header[0] if header else [])]
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    rows = records.where(~F.col("first") & (F.col("record") != ""))
    return rows.select(F.from_csv("record", schema, {"quote": '"', "escape": '"'}).alias("r")).select("r.*")
