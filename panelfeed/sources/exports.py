"""Headed CSV exports mapped onto the stored table layouts.

The indicator, dimension and doctor exports arrive as headed CSV files with
display headers (``Country Name``, ``1960`` ...). These readers read them as
text (see :func:`panelfeed.sources.csv.read_csv`) and rename and order the
columns as the stored tables have them, so every job runs on either source.
Header names are matched after trimming white space, since some exports pad
their last header with tabs; a year column absent from a file is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfeed.sources.csv import read_csv
from panelfeed.sources.tables import TABLE_SCHEMAS

# Export headers of the indicator files and the table column each one fills.
INDICATOR_HEADERS = {"Country Name": "country_name", "Country Code": "country_code",
                     "Indicator Name": "indicator_name", "Indicator Code": "indicator_code"}
# Export headers of the area dimension.
DIMENSION_HEADERS = {"Country Code": "area_code", "Region": "region", "IncomeGroup": "income_group",
                     "SpecialNotes": "special_notes", "TableName": "table_name"}
# Export headers of the doctor counts.
DOCTOR_HEADERS = {"Country": "country", "Year": "year",
                  "Medical doctors (per 10 000 population)": "doctors_per_10000",
                  "Medical doctors (number)": "medical_doctors",
                  "Generalist medical practitioners (number)": "generalist_practitioners",
                  "Specialist medical practitioners (number)": "specialist_practitioners",
                  "Medical doctors not further defined (number)": "doctors_not_defined"}


def _conform(df: DataFrame, mapping: dict[str, str], table: str) -> DataFrame:
    by_trimmed = {c.strip(): c for c in df.columns}
    cols = []
    for field in TABLE_SCHEMAS[table].fields:
        header = next((h for h, name in mapping.items() if name == field.name), None)
        if header is None and field.name.startswith("y") and field.name[1:].isdigit():
            header = field.name[1:]
        src = by_trimmed.get(header) if header else None
        cols.append(F.col(f"`{src}`").alias(field.name) if src else F.lit(None).cast("string").alias(field.name))
    return df.select(*cols)


def read_indicator_exports(spark: SparkSession, paths) -> DataFrame:
    """Wide indicator exports (one or many files) in the ``indicator_wide`` layout."""
    return _conform(read_csv(spark, paths), INDICATOR_HEADERS, "indicator_wide")


def read_dimension_export(spark: SparkSession, paths) -> DataFrame:
    """Area dimension export in the ``area_meta`` layout; quote characters inside values stay for the jobs."""
    return _conform(read_csv(spark, paths), DIMENSION_HEADERS, "area_meta")


def read_doctor_export(spark: SparkSession, paths) -> DataFrame:
    """Doctor counts export in the ``doctor_counts`` layout."""
    return _conform(read_csv(spark, paths), DOCTOR_HEADERS, "doctor_counts")
