"""Publish the batch results to a warehouse and report what it then holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfeed.plans.panel import PANEL_COLUMNS, indicator_panel_frame, period_snapshot_frame
from panelfeed.session import work_dir
from panelfeed.sinks import overwrite_table, replace_target


def column_fill(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: rows of the table, and rows in which the column is not NULL."""
    counts = table.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.array(*[F.count(F.col(f"`{c}`")) for c in table.columns]).alias("filled"))
    rows = F.arrays_zip(F.array(*[F.lit(c) for c in table.columns]).alias("column_name"), F.col("filled"))
    return counts.select("n_rows", F.inline(rows).alias("column_name", "n_filled")).select(
        F.lit(name).alias("table_name"), "column_name", "n_rows", "n_filled")


def publish_warehouse(spark: SparkSession, base_dir: str, fmt: str | None = None,
                      panel_target: str = "indicator_panel", snapshot_target: str = "period_snapshot",
                      options: dict | None = None) -> DataFrame:
    """Replace the panel and snapshot tables of a warehouse, read both back and count their filled cells.

    ``fmt`` names the connector; it gets each target as its ``table`` option and
    ``options`` unchanged. Without it the targets are tables of the session's catalog.
    """
    given = options or {}
    results = {"indicator_panel": (panel_target, indicator_panel_frame(spark, base_dir).select(*PANEL_COLUMNS)),
               "period_snapshot": (snapshot_target, period_snapshot_frame(spark, base_dir))}
    reports = []
    for name, (target, rows) in results.items():
        if fmt:
            replace_target(rows, target, fmt, **given)
            stored = spark.read.format(fmt).options(**given).option("table", target).load()
        else:
            overwrite_table(rows, work_dir(spark, name), target, **given)
            stored = spark.table(target)
        reports.append(column_fill(name, stored))
    return reports[0].unionByName(reports[1])
