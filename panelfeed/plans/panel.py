"""The area-by-year indicator panel and the jobs built on its stages.

Stages: four wide indicator exports (one per measure code) are joined with
each other and with the quote-stripped area dimension, expanded to one row per
year, filtered to rows with any measure, left-joined to doctor counts by exact
area name and year, published as text CSV, cast to floats, and published as a
typed table.

The four measures come from one wide table, so the measure joins run on wide
rows (one per area and measure) and the years are expanded once afterwards:
joining on (code, name) and then expanding gives exactly the rows of joining
the long tables on (code, year, name), with 60 times fewer rows in the joins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelfeed.functions.text import strip_quotes
from panelfeed.operators.cleaning import any_not_null, cast_columns
from panelfeed.operators.joins import attach_optional, enrich_dimension, merge_measures
from panelfeed.operators.reshape import PANEL_YEARS, unpivot_periods, year_columns
from panelfeed.session import work_dir
from panelfeed.sinks import overwrite_table, write_csv, write_single_csv
from panelfeed.sources.exports import read_dimension_export, read_doctor_export, read_indicator_exports
from panelfeed.sources.tables import read_table

# Indicator codes of the panel and the measure each one supplies, in join order.
PANEL_MEASURES = {
    "MRT.CHR.MA": "MortalityMale",
    "SCD.RTE.MA": "SuicideMale",
    "MRT.CHR.FE": "MortalityFemale",
    "SCD.RTE.FE": "SuicideFemale",
}
MEASURE_NAMES = list(PANEL_MEASURES.values())

# Doctor count columns: stored name, typed-table name, CSV header of the export.
DOCTOR_COLUMNS = [
    ("doctors_per_10000", "DoctorsPer10000", "Medical doctors (per 10 000 population)"),
    ("medical_doctors", "numberMedicalDoctors", "Medical doctors (number)"),
    ("generalist_practitioners", "numberGeneralistMedicalPractitioners", "Generalist medical practitioners (number)"),
    ("specialist_practitioners", "numberSpecialistMedicalPractitioners", "Specialist medical practitioners (number)"),
    ("doctors_not_defined", "numberMedicalDoctorsNotDefined", "Medical doctors not further defined (number)"),
]
DOCTOR_RAW = [c[0] for c in DOCTOR_COLUMNS]

PANEL_TEXT_COLUMNS = ["Country", "Year", "Code", "MortalityMale", "Region", "IncomeGroup",
                      "SuicideMale", "MortalityFemale", "SuicideFemale"]
PANEL_COLUMNS = PANEL_TEXT_COLUMNS + [c[1] for c in DOCTOR_COLUMNS]


def _reader(spark: SparkSession, base_dir: str):
    def read(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)
    return read


def clean_dimension(area_meta: DataFrame) -> DataFrame:
    """Remove every ``"`` from every value of the area dimension."""
    return strip_quotes(area_meta)


def dimension_keys(area_meta: DataFrame) -> DataFrame:
    """Cleaned dimension projected to the join key and the two attributes."""
    return clean_dimension(area_meta).select(
        F.col("area_code").alias("Code"), F.col("region").alias("Region"),
        F.col("income_group").alias("IncomeGroup"))


def measure_wide(indicator_wide: DataFrame, code: str, name: str, years=None) -> DataFrame:
    """Rows of one indicator code, keyed by (Code, Country), the year cells packed in one array column.

    Packing keeps the joined plan narrow (four arrays instead of 240 columns).
    """
    return indicator_wide.where(F.col("indicator_code") == code).select(
        F.col("country_code").alias("Code"), F.col("country_name").alias("Country"),
        F.array(*[F.col(c) for c in year_columns(years)]).alias(name))


def merged_wide(indicator_wide: DataFrame, years=None, dim: DataFrame | None = None,
                source_count: Observation | None = None) -> DataFrame:
    """The four measures inner-joined on (Code, Country); with ``dim``, also on Code to the dimension.

    ``source_count`` observes the number of rows of the first measure's code.
    """
    frames = [measure_wide(indicator_wide, code, name, years) for code, name in PANEL_MEASURES.items()]
    first = frames[0]
    if source_count is not None:
        first = first.observe(source_count, F.count(F.lit(1)).alias("n"))
    if dim is not None:
        first = enrich_dimension(first, dim, ["Code"])
    return merge_measures([first] + frames[1:], ["Code", "Country"])


def expand_years(wide: DataFrame, ids: list[str], years=None) -> DataFrame:
    """One row per wide row and year, each measure's cell of that year."""
    labels = F.array(*[F.lit(str(y)) for y in (PANEL_YEARS if years is None else years)])
    zipped = F.arrays_zip(F.col("Year"), *[F.col(m) for m in MEASURE_NAMES])
    return wide.withColumn("Year", labels).select(*[F.col(f"`{i}`") for i in ids], F.inline(zipped))


def merged_measures(indicator_wide: DataFrame, years=None) -> DataFrame:
    """Long merged measures: Code, Year, Country and the four text measures."""
    long = expand_years(merged_wide(indicator_wide, years), ["Code", "Country"], years)
    return long.select("Code", "Year", "Country", *MEASURE_NAMES)


def doctors_keyed(doctor_counts: DataFrame) -> DataFrame:
    """Doctor counts keyed by the panel's names (Country, Year), measures as raw text."""
    return doctor_counts.select(F.col("country").alias("Country"), F.col("year").alias("Year"), *DOCTOR_RAW)


def panel_text(indicator_wide: DataFrame, area_meta: DataFrame, doctor_counts: DataFrame,
               years=None, keep_empty: bool = False, source_count: Observation | None = None) -> DataFrame:
    """Joined panel before the cast: text measures, raw doctor columns, in publish order.

    Rows whose four measures are all NULL are dropped unless ``keep_empty``.
    The filter reads only measure columns, so it runs before the doctor join.
    """
    wide = merged_wide(indicator_wide, years, dimension_keys(area_meta), source_count)
    long = expand_years(wide, ["Code", "Country", "Region", "IncomeGroup"], years)
    if not keep_empty:
        long = long.where(any_not_null(MEASURE_NAMES))
    joined = attach_optional(long, doctors_keyed(doctor_counts), ["Country", "Year"])
    return joined.select(*PANEL_TEXT_COLUMNS, *DOCTOR_RAW)


def type_panel(text_panel: DataFrame) -> DataFrame:
    """Cast the nine measures to 32-bit floats and give doctor columns their table names."""
    casts = {m: m for m in MEASURE_NAMES}
    casts.update({raw: typed for raw, typed, _ in DOCTOR_COLUMNS})
    return cast_columns(text_panel, casts, "float")


def indicator_panel_frame(spark: SparkSession, base_dir: str, years=None) -> DataFrame:
    """The typed panel as a plan, without publishing."""
    t = _reader(spark, base_dir)
    return type_panel(panel_text(t("indicator_wide"), t("area_meta"), t("doctor_counts"), years))


def indicator_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    table: str | None = None, years=None, inputs: tuple | None = None,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Build the panel, publish the text CSV and the typed table, return the typed table.

    Stage row counts (source, unpivoted, joined, panel) are gathered with
    ``Observation`` during the CSV write, without extra passes, and
    published beside the panel as ``row_counts``. The filtered text panel is
    persisted once and feeds both sinks; the returned DataFrame reads the
    published table.
    """
    out = out_dir or work_dir(spark, "indicator_panel")
    t = _reader(spark, base_dir)
    n_years = len(PANEL_YEARS if years is None else years)
    seen_source, seen_joined, seen_panel = Observation("source"), Observation("joined"), Observation("panel")
    wide, dim, doctors = inputs or (t("indicator_wide"), t("area_meta"), t("doctor_counts"))
    joined = panel_text(wide, dim, doctors, years, keep_empty=True, source_count=seen_source)
    joined = joined.observe(seen_joined, F.count(F.lit(1)).alias("n"))
    text = joined.where(any_not_null(MEASURE_NAMES)).observe(seen_panel, F.count(F.lit(1)).alias("n"))
    text = text.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv_view = text.withColumnsRenamed({raw: header for raw, _, header in DOCTOR_COLUMNS})
        write_csv(csv_view, f"{out}/csv")
        overwrite_table(type_panel(text), f"{out}/table", table, partition_by=partition_by)
    finally:
        text.unpersist()
    source = seen_source.get["n"]
    counts = [("source", source), ("unpivoted", source * n_years), ("joined", seen_joined.get["n"]),
              ("panel", seen_panel.get["n"])]
    spark.createDataFrame(counts, "stage string, n_rows bigint").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/row_counts")
    return spark.read.parquet(f"{out}/table").select(*PANEL_COLUMNS)


def row_counts(spark: SparkSession, base_dir: str, years=None) -> DataFrame:
    """Row counts at each stage of the panel job: source, unpivoted, joined, panel.

    Two aggregations (the source rows, and the joined rows with a filtered
    count beside the total), each reduced map-side to one row per task.
    """
    t = _reader(spark, base_dir)
    n_years = len(PANEL_YEARS if years is None else years)
    first_code = next(iter(PANEL_MEASURES))
    source = t("indicator_wide").where(F.col("indicator_code") == first_code).agg(
        F.count(F.lit(1)).alias("n"))
    joined = panel_text(t("indicator_wide"), t("area_meta"), t("doctor_counts"), years, keep_empty=True)
    stats = joined.agg(F.count(F.lit(1)).alias("joined"),
                       F.count_if(any_not_null(MEASURE_NAMES)).alias("panel"))
    src_rows = source.select(F.inline(F.array(
        F.struct(F.lit("source").alias("stage"), F.col("n").alias("n_rows")),
        F.struct(F.lit("unpivoted").alias("stage"), (F.col("n") * n_years).alias("n_rows")))))
    join_rows = stats.select(F.inline(F.array(
        F.struct(F.lit("joined").alias("stage"), F.col("joined").alias("n_rows")),
        F.struct(F.lit("panel").alias("stage"), F.col("panel").alias("n_rows")))))
    return src_rows.unionByName(join_rows)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULL first); a top-k, not a sort."""
    if not order_by:
        return df.limit(n)
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order_by]).limit(n)


def panel_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 20 typed panel rows by Code, Year, Country, then the other columns."""
    panel = indicator_panel_frame(spark, base_dir)
    order = ["Code", "Year", "Country"] + [c for c in PANEL_COLUMNS if c not in ("Code", "Year", "Country")]
    return preview(panel, 20, order)


# --- single stages, each a job of its own -------------------------------------------------

def clean_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The area dimension with every double quote removed."""
    return clean_dimension(read_table(spark, base_dir, "area_meta"))


def unpivot_periods_job(spark: SparkSession, base_dir: str, code: str = "MRT.CHR.MA", years=None) -> DataFrame:
    """One indicator, long: area name and code, year text, raw cell (NULL kept)."""
    wide = read_table(spark, base_dir, "indicator_wide").where(F.col("indicator_code") == code)
    return unpivot_periods(wide, ["country_name", "country_code"], year_columns(years), "year", "value")


def enrich_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long male mortality with region and income group; unknown codes dropped."""
    wide = read_table(spark, base_dir, "indicator_wide").where(F.col("indicator_code") == "MRT.CHR.MA")
    long = unpivot_periods(wide.select(F.col("country_code").alias("Code"), F.col("country_name").alias("Country"),
                                       *year_columns()),
                           ["Code", "Country"], year_columns(), "Year", "MortalityMale")
    dim = dimension_keys(read_table(spark, base_dir, "area_meta"))
    return enrich_dimension(long, dim, ["Code"]).select(
        "Code", "Country", "Year", "MortalityMale", "Region", "IncomeGroup")


def merge_measures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four long measures joined on exact (Code, Year, Country)."""
    return merged_measures(read_table(spark, base_dir, "indicator_wide"))


def attach_optional_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged measures with doctor counts left-joined by exact area name and year."""
    merged = merged_measures(read_table(spark, base_dir, "indicator_wide"))
    doctors = doctors_keyed(read_table(spark, base_dir, "doctor_counts"))
    return attach_optional(merged, doctors, ["Country", "Year"]).select(
        "Code", "Year", "Country", *MEASURE_NAMES, *DOCTOR_RAW)


def keep_any_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged measures without the rows whose four measures are all NULL."""
    merged = merged_measures(read_table(spark, base_dir, "indicator_wide"))
    return merged.where(any_not_null(MEASURE_NAMES))


def cast_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doctor counts typed: five measures to float with their table names."""
    doctors = read_table(spark, base_dir, "doctor_counts").select("country", "year", *DOCTOR_RAW)
    return cast_columns(doctors, {raw: typed for raw, typed, _ in DOCTOR_COLUMNS}, "float")


# The smaller batch job: one indicator for four chosen years, still wide.
SNAPSHOT_YEARS = [1990, 2000, 2010, 2020]


def period_snapshot_frame(spark: SparkSession, base_dir: str, code: str = "MRT.CHR.MA",
                          years=None, inputs: tuple | None = None) -> DataFrame:
    """One indicator's chosen year cells, still wide, with region, income group and notes.

    ``inputs`` (indicator_wide, area_meta DataFrames) replaces the stored tables.
    """
    yrs = SNAPSHOT_YEARS if years is None else years
    wide_src, dim_src = inputs or (read_table(spark, base_dir, "indicator_wide"),
                                   read_table(spark, base_dir, "area_meta"))
    wide = wide_src.where(F.col("indicator_code") == code)
    dim = clean_dimension(dim_src).select(
        F.col("area_code").alias("countryCode"), F.col("region").alias("Region"),
        F.col("income_group").alias("IncomeGroup"), F.col("special_notes").alias("SpecialNotes"))
    facts = wide.select(F.col("country_code").alias("countryCode"), F.col("country_name").alias("countryName"),
                        F.col("indicator_name").alias("indicatorName"), F.col("indicator_code").alias("indicatorCode"),
                        *[F.col(f"y{y}").alias(str(y)) for y in yrs])
    return enrich_dimension(facts, dim, ["countryCode"])


def period_snapshot(spark: SparkSession, base_dir: str, code: str = "MRT.CHR.MA", years=None,
                    out_dir: str | None = None, table: str | None = None, inputs: tuple | None = None) -> DataFrame:
    """Publish the snapshot as one CSV file and as a table; return the table."""
    out = out_dir or work_dir(spark, "period_snapshot")
    snap = period_snapshot_frame(spark, base_dir, code, years, inputs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_single_csv(snap, f"{out}/csv")
        overwrite_table(snap, f"{out}/table", table)
    finally:
        snap.unpersist()
    return spark.read.parquet(f"{out}/table")


def indicator_panel_from_exports(spark: SparkSession, indicator_paths, dimension_path, doctor_path,
                                 out_dir: str | None = None, table: str | None = None, years=None) -> DataFrame:
    """The panel job on headed CSV exports (the four indicator files, the dimension, the doctor counts)."""
    inputs = (read_indicator_exports(spark, indicator_paths), read_dimension_export(spark, dimension_path),
              read_doctor_export(spark, doctor_path))
    return indicator_panel(spark, "", out_dir or work_dir(spark, "indicator_panel"), table, years, inputs)


def period_snapshot_from_exports(spark: SparkSession, indicator_path, dimension_path, code: str = "MRT.CHR.MA",
                                 out_dir: str | None = None, table: str | None = None) -> DataFrame:
    """The snapshot job on a headed indicator CSV export and the dimension export."""
    inputs = (read_indicator_exports(spark, indicator_path), read_dimension_export(spark, dimension_path))
    return period_snapshot(spark, "", code, None, out_dir, table, inputs)
