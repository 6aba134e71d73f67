"""Indicator analytics and data-quality jobs over the wide exports and the panel.

Per-cell jobs expand the 61 year columns once (``unpivot``); per-code
summaries aggregate the wide rows directly, so no expansion happens before the
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfeed.functions.text import decimal_to, is_decimal_text, loose_key, strip_quotes_col
from panelfeed.operators.reshape import ALL_YEARS, unpivot_periods, year_columns
from panelfeed.plans.panel import MEASURE_NAMES, indicator_panel_frame
from panelfeed.sources.tables import read_table

CELL_IDS = ["country_code", "country_name", "indicator_code"]


def long_cells(indicator_wide: DataFrame) -> DataFrame:
    """Every non-NULL cell of every year column: ids, ``year`` int, ``raw`` text."""
    long = unpivot_periods(indicator_wide.select(*CELL_IDS, *year_columns(ALL_YEARS)), CELL_IDS,
                           year_columns(ALL_YEARS), "year", "raw")
    return long.where(F.col("raw").isNotNull()).withColumn("year", F.col("year").cast("int"))


def indicator_long_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long typed table of every non-empty cell: raw text and its float value (NULL for junk)."""
    cells = long_cells(read_table(spark, base_dir, "indicator_wide"))
    return cells.select("country_code", "country_name", "indicator_code", "year", "raw",
                        decimal_to("raw", "float").alias("value"))


def junk_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells whose text is not a number after trimming (a blank cell is junk)."""
    cells = long_cells(read_table(spark, base_dir, "indicator_wide"))
    return cells.where(~is_decimal_text("raw")).select(
        "country_code", "country_name", "indicator_code", "year", "raw")


def panel_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per indicator code and year: rows, filled, numeric and junk cells.

    One aggregation over the wide rows with a filled and a numeric counter per
    year column, then a 61-way stack of the (small) per-code result.
    """
    wide = read_table(spark, base_dir, "indicator_wide")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for y in ALL_YEARS:
        aggs.append(F.count(F.col(f"y{y}")).alias(f"f{y}"))
        aggs.append(F.count_if(is_decimal_text(f"y{y}")).alias(f"n{y}"))
    per_code = wide.groupBy("indicator_code").agg(*aggs)
    cells = [F.struct(F.lit(y).alias("year"), F.col(f"f{y}").alias("filled"), F.col(f"n{y}").alias("numeric"))
             for y in ALL_YEARS]
    out = per_code.select("indicator_code", "rows", F.inline(F.array(*cells)))
    return out.select("indicator_code", "year", "rows", "filled", "numeric",
                      (F.col("filled") - F.col("numeric")).alias("junk"))


def yearly_values(indicator_wide: DataFrame) -> DataFrame:
    """Per (country_code, indicator_code, year): mean of the distinct numeric cell values, as double.

    Repeats and revisions collapse here; the map-side partial aggregation
    removes repeated cells before the shuffle.
    """
    cells = long_cells(indicator_wide).select(
        "country_code", "indicator_code", "year", decimal_to("raw", "float").alias("v"))
    distinct_vals = cells.where(F.col("v").isNotNull()).distinct()
    return distinct_vals.groupBy("country_code", "indicator_code", "year").agg(
        F.avg(F.col("v").cast("double")).alias("value"))


def indicator_yoy_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each value from the previous reported year of the same area and indicator."""
    vals = yearly_values(read_table(spark, base_dir, "indicator_wide"))
    w = Window.partitionBy("country_code", "indicator_code").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_val = F.lag("value").over(w)
    out = vals.select("country_code", "indicator_code", "year", "value",
                      prev_year.alias("prev_year"), prev_val.alias("prev_value"))
    change = F.col("value") - F.col("prev_value")
    return out.select("country_code", "indicator_code", "year", "value", "prev_year",
                      change.alias("change"),
                      F.when(F.col("prev_value") != 0, change / F.col("prev_value")).alias("pct_change"))


def latest_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent year with a value, and that value, per area and indicator."""
    vals = yearly_values(read_table(spark, base_dir, "indicator_wide"))
    best = vals.groupBy("country_code", "indicator_code").agg(
        F.max(F.struct("year", "value")).alias("m"))
    return best.select("country_code", "indicator_code", F.col("m.year").alias("year"), F.col("m.value").alias("value"))


def indicator_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed years plus straight-line interpolation of the missing years between them.

    Each observed year is paired with the next observed year (``lead``) and
    emits itself and the missing years up to it; series hold at most 61 years,
    so every window partition is small.
    """
    vals = yearly_values(read_table(spark, base_dir, "indicator_wide"))
    w = Window.partitionBy("country_code", "indicator_code").orderBy("year")
    paired = vals.select("country_code", "indicator_code", "year", "value",
                         F.lead("year").over(w).alias("ny"), F.lead("value").over(w).alias("nv"))
    last_year = F.coalesce(F.col("ny") - 1, F.col("year"))
    steps = paired.select("country_code", "indicator_code", "year", "value", "ny", "nv",
                          F.explode(F.sequence(F.col("year"), last_year)).alias("y"))
    frac = (F.col("y") - F.col("year")) / (F.col("ny") - F.col("year"))
    filled = F.col("y") != F.col("year")
    return steps.select(
        "country_code", "indicator_code", F.col("y").alias("year"),
        F.when(filled, F.col("value") + (F.col("nv") - F.col("value")) * frac).otherwise(F.col("value")).alias("value"),
        filled.alias("filled"))


def indicator_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares slope and intercept of value on year, per area and indicator with two or more years."""
    vals = yearly_values(read_table(spark, base_dir, "indicator_wide"))
    x = F.col("year").cast("double")
    fit = vals.groupBy("country_code", "indicator_code").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("value", x).alias("slope"),
        F.regr_intercept("value", x).alias("intercept"))
    return fit.where(F.col("n_years") >= 2)


def doctors_ranking(spark: SparkSession, base_dir: str, top: int = 10, buckets: int = 64) -> DataFrame:
    """Top ``top`` areas by doctors per 10,000 in each year, ties at the boundary kept.

    Ranking inside one year would put a whole year in one task, so each year is
    first cut into ``buckets`` salted parts: a row in the global top ``top`` is
    also in its part's top ``top``, so only those candidates reach the final
    per-year ranking.
    """
    dc = read_table(spark, base_dir, "doctor_counts")
    ok = dc.where(F.col("year").rlike(r"^[0-9]{4}\z") & is_decimal_text("doctors_per_10000"))
    best = ok.groupBy("country", "year").agg(F.max(decimal_to("doctors_per_10000", "float")).alias("v"))
    salted = best.withColumn("bucket", F.abs(F.hash("country")) % buckets)
    local = Window.partitionBy("year", "bucket").orderBy(F.col("v").desc())
    candidates = salted.withColumn("r", F.rank().over(local)).where(F.col("r") <= top)
    glob = Window.partitionBy("year").orderBy(F.col("v").desc())
    ranked = candidates.withColumn("rank", F.rank().over(glob)).where(F.col("rank") <= top)
    return ranked.select(F.col("year").cast("int").alias("year"), "country",
                         F.col("v").alias("doctors_per_10000"), F.col("rank").cast("int").alias("rank"))


def orphan_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes in the exports but not the dimension ('indicator_only'), and the reverse ('dimension_only').

    Both sides are counted per code once; one full outer join of the two
    (unique per side) yields the codes missing on either side.
    """
    wide_codes = read_table(spark, base_dir, "indicator_wide").groupBy(
        F.col("country_code").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    dim_codes = read_table(spark, base_dir, "area_meta").groupBy(
        strip_quotes_col("area_code").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    both = wide_codes.withColumnRenamed("rows", "w").join(dim_codes.withColumnRenamed("rows", "d"), "code", "full_outer")
    orphans = both.where(F.col("w").isNull() | F.col("d").isNull())
    return orphans.select(
        "code", F.when(F.col("d").isNull(), F.lit("indicator_only")).otherwise(F.lit("dimension_only")).alias("side"),
        F.coalesce("w", "d").alias("rows"))


def name_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doctor-count area names with no exact indicator name, and a loose match when one exists.

    Names are reduced to distinct values before the loose key (a Python
    Unicode helper) is computed, so it runs once per distinct name.
    """
    doctors = read_table(spark, base_dir, "doctor_counts").groupBy("country").agg(
        F.count(F.lit(1)).alias("doctor_rows"))
    names = read_table(spark, base_dir, "indicator_wide").select(F.col("country_name")).distinct()
    unmatched = doctors.join(names, doctors["country"] == names["country_name"], "left_anti")
    loose_names = names.withColumn("k", loose_key("country_name")).groupBy("k").agg(
        F.min("country_name").alias("loose_match"))
    keyed = unmatched.withColumn("k", loose_key("country"))
    return keyed.join(loose_names, "k", "left").select("country", "doctor_rows", "loose_match")


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys with more than one row in the exports and the doctor counts, with distinct complete rows.

    Two aggregations per source: identical rows collapse first (NULLs equal),
    then each key sums its rows and counts its distinct versions.
    """
    def dupes(df: DataFrame, source: str, a: str, b: str) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(F.col(a).alias("key_a"), F.col(b).alias("key_b")).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        return per_key.where(F.col("rows") > 1).select(
            F.lit(source).alias("source"), "key_a", "key_b", "rows", "distinct_rows")

    wide = read_table(spark, base_dir, "indicator_wide")
    dc = read_table(spark, base_dir, "doctor_counts")
    return dupes(wide, "indicator_wide", "country_code", "indicator_code").unionByName(
        dupes(dc, "doctor_counts", "country", "year"))


def dimension_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas per cleaned (region, income group), with quoted-value and notes counts."""
    am = read_table(spark, base_dir, "area_meta")
    quoted = None
    for c in am.columns:
        q = F.coalesce(F.col(c).contains('"'), F.lit(False))
        quoted = q if quoted is None else (quoted | q)
    return am.groupBy(strip_quotes_col("region").alias("region"),
                      strip_quotes_col("income_group").alias("income_group")).agg(
        F.count(F.lit(1)).alias("areas"), F.count_if(quoted).alias("quoted"),
        F.count("special_notes").alias("with_notes"))


def region_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each typed panel measure per region, income group and year."""
    p = indicator_panel_frame(spark, base_dir)
    return p.groupBy(F.col("Region").alias("region"), F.col("IncomeGroup").alias("income_group"),
                     F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("MortalityMale").cast("double")).alias("avg_mortality_male"),
        F.avg(F.col("SuicideMale").cast("double")).alias("avg_suicide_male"),
        F.avg(F.col("MortalityFemale").cast("double")).alias("avg_mortality_female"),
        F.avg(F.col("SuicideFemale").cast("double")).alias("avg_suicide_female"))


def sex_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Female minus male mortality and self-harm per area and year, one row per distinct result."""
    p = indicator_panel_frame(spark, base_dir)
    def gap(female: str, male: str):
        return F.col(female).cast("double") - F.col(male).cast("double")

    return p.select("Code", "Country", "Year",
                    gap("MortalityFemale", "MortalityMale").alias("mortality_gap"),
                    gap("SuicideFemale", "SuicideMale").alias("suicide_gap")).distinct()


def approx_panel_median(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median male mortality per region and year (rank error at most n / accuracy)."""
    p = indicator_panel_frame(spark, base_dir).where(F.col("MortalityMale").isNotNull())
    return p.groupBy(F.col("Region").alias("region"), F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("MortalityMale", 0.5, accuracy).alias("median"))


def doctor_density_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How mortality and self-harm rates go with doctors per 10,000 people, per income group and measure.

    Number of points (area and year with both values), Pearson correlation, and least-squares line of the measure over
    doctor density. Repeated panel rows count once. Correlation and line are NULL where they are not defined: fewer than two
    points, or values that are all equal.
    """
    panel = indicator_panel_frame(spark, base_dir).distinct()
    x = F.col("DoctorsPer10000").cast("double")
    found = []
    for measure in MEASURE_NAMES:
        y = F.when(x.isNotNull(), F.col(measure).cast("double"))
        own_x = F.when(y.isNotNull(), x)
        spread_x, spread_y = F.min(own_x) < F.max(own_x), F.min(y) < F.max(y)
        found.append(F.struct(
            F.lit(measure).alias("measure"), F.count(y).alias("n_points"),
            F.when(spread_x & spread_y, F.try_divide(
                F.covar_pop(own_x, y), F.stddev_pop(own_x) * F.stddev_pop(y))).alias("correlation"),
            F.when(spread_x, F.regr_slope(y, own_x)).alias("slope"),
            F.when(spread_x, F.regr_intercept(y, own_x)).alias("intercept")))
    effects = panel.groupBy(F.col("IncomeGroup").alias("income_group")).agg(F.array(*found).alias("effects"))
    return effects.select("income_group", F.inline("effects"))
