"""Stored Parquet tables of a data folder.

The input tables have a fixed layout, so their schemas are declared here:
reading them needs no footer scan for schema inference, and a file whose
columns do not fit fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields) -> StructType:
    return StructType([StructField(name, t) for name, t in fields])


S, TS = StringType(), TimestampType()

TABLE_SCHEMAS = {
    "area_meta": _struct(("area_code", S), ("region", S), ("income_group", S), ("special_notes", S),
                         ("table_name", S)),
    "indicator_wide": _struct(("country_name", S), ("country_code", S), ("indicator_name", S),
                              ("indicator_code", S), *[(f"y{y}", S) for y in range(1960, 2021)]),
    "doctor_counts": _struct(("country", S), ("year", S), ("doctors_per_10000", S), ("medical_doctors", S),
                             ("generalist_practitioners", S), ("specialist_practitioners", S),
                             ("doctors_not_defined", S)),
    "grid_readings": _struct(("meter_id", LongType()), ("zone", S), ("series", S), ("category", S),
                             ("poll_time", TS), ("reading", DoubleType()), ("last_update", S),
                             ("received_at", TS)),
    "api_responses": _struct(("response_id", LongType()), ("zone", S), ("poll_end", TS), ("window", S),
                             ("start_date", S), ("end_date", S), ("time_trunc", S), ("fetched_at", TS),
                             ("status", IntegerType()), ("body", S)),
    "recorded_responses": _struct(("response_id", LongType()), ("url", S), ("zone", S), ("window_end", TS),
                                  ("fetched_at", TS), ("status", IntegerType()), ("body", S)),
    "sent_messages": _struct(("message_id", LongType()), ("zone", S), ("poll_end", TS), ("publish_time", TS),
                             ("payload", BinaryType())),
    "feed_messages": _struct(("message_id", S), ("publish_time", TS), ("zone", S), ("payload", BinaryType())),
    "landed_files": _struct(("path", S), ("name", S), ("modified", TS), ("length", LongType()),
                            ("content", BinaryType())),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_schema(spark: SparkSession, base_dir: str, name: str) -> StructType:
    """Declared schema of a known table, else the stored one."""
    return TABLE_SCHEMAS.get(name) or spark.read.parquet(table_path(base_dir, name)).schema


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
