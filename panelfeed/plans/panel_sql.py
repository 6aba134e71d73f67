"""DuckDB statements for the panel jobs, over the stored tables as views."""

from panelfeed.plans.sqlparts import ALL_YEAR_COLUMNS, to_number

_CODES = {"MRT.CHR.MA": "MortalityMale", "SCD.RTE.MA": "SuicideMale",
          "MRT.CHR.FE": "MortalityFemale", "SCD.RTE.FE": "SuicideFemale"}

# Long text measures of the four panel codes, 60 years (1966 left out), NULL cells kept.
_LONG_MEASURES = """
src AS (
  SELECT country_code, country_name, indicator_code, COLUMNS('^y[0-9]{4}$') FROM indicator_wide
  WHERE indicator_code IN ('MRT.CHR.MA', 'SCD.RTE.MA', 'MRT.CHR.FE', 'SCD.RTE.FE')
),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (cell FOR yname IN (""" + ALL_YEAR_COLUMNS + """))),
m AS (
  SELECT country_code AS Code, substr(yname, 2) AS Year, country_name AS Country, indicator_code, cell
  FROM cells WHERE yname <> 'y1966'
),
""" + ",\n".join(
    f"{name} AS (SELECT Code, Year, Country, cell AS {name} FROM m WHERE indicator_code = '{code}')"
    for code, name in _CODES.items()
) + """,
merged AS (
  SELECT Code, Year, Country, MortalityMale, SuicideMale, MortalityFemale, SuicideFemale
  FROM MortalityMale JOIN SuicideMale USING (Code, Year, Country)
  JOIN MortalityFemale USING (Code, Year, Country) JOIN SuicideFemale USING (Code, Year, Country)
),
dim AS (
  SELECT replace(area_code, '"', '') AS Code, replace(region, '"', '') AS Region,
         replace(income_group, '"', '') AS IncomeGroup
  FROM area_meta
)
"""

MERGE_MEASURES_SQL = "WITH " + _LONG_MEASURES + "SELECT * FROM merged"

KEEP_ANY_NOT_NULL_SQL = ("WITH " + _LONG_MEASURES + "SELECT * FROM merged WHERE MortalityMale IS NOT NULL "
                         "OR SuicideMale IS NOT NULL OR MortalityFemale IS NOT NULL OR SuicideFemale IS NOT NULL")

_PANEL_TEXT = _LONG_MEASURES + """,
panel_text AS (
  SELECT g.Country, g.Year, g.Code, g.MortalityMale, dim.Region, dim.IncomeGroup, g.SuicideMale,
         g.MortalityFemale, g.SuicideFemale, d.doctors_per_10000, d.medical_doctors,
         d.generalist_practitioners, d.specialist_practitioners, d.doctors_not_defined
  FROM merged g JOIN dim ON g.Code = dim.Code
  LEFT JOIN doctor_counts d ON d.country = g.Country AND d.year = g.Year
),
panel_filtered AS (
  SELECT * FROM panel_text WHERE MortalityMale IS NOT NULL OR SuicideMale IS NOT NULL
    OR MortalityFemale IS NOT NULL OR SuicideFemale IS NOT NULL
),
panel AS (
  SELECT Country, Year, Code, """ + to_number("MortalityMale") + """ AS MortalityMale, Region, IncomeGroup,
         """ + to_number("SuicideMale") + """ AS SuicideMale,
         """ + to_number("MortalityFemale") + """ AS MortalityFemale,
         """ + to_number("SuicideFemale") + """ AS SuicideFemale,
         """ + to_number("doctors_per_10000") + """ AS DoctorsPer10000,
         """ + to_number("medical_doctors") + """ AS numberMedicalDoctors,
         """ + to_number("generalist_practitioners") + """ AS numberGeneralistMedicalPractitioners,
         """ + to_number("specialist_practitioners") + """ AS numberSpecialistMedicalPractitioners,
         """ + to_number("doctors_not_defined") + """ AS numberMedicalDoctorsNotDefined
  FROM panel_filtered
)
"""

INDICATOR_PANEL_SQL = "WITH " + _PANEL_TEXT + "SELECT * FROM panel"

PREVIEW_SQL = "WITH " + _PANEL_TEXT + """SELECT * FROM panel
ORDER BY Code NULLS FIRST, Year NULLS FIRST, Country NULLS FIRST, MortalityMale NULLS FIRST, Region NULLS FIRST,
  IncomeGroup NULLS FIRST, SuicideMale NULLS FIRST, MortalityFemale NULLS FIRST, SuicideFemale NULLS FIRST,
  DoctorsPer10000 NULLS FIRST, numberMedicalDoctors NULLS FIRST, numberGeneralistMedicalPractitioners NULLS FIRST,
  numberSpecialistMedicalPractitioners NULLS FIRST, numberMedicalDoctorsNotDefined NULLS FIRST
LIMIT 20"""

ROW_COUNTS_SQL = "WITH " + _PANEL_TEXT + """SELECT 'source' AS stage, count(*) AS n_rows FROM indicator_wide
  WHERE indicator_code = 'MRT.CHR.MA'
UNION ALL SELECT 'unpivoted', 60 * count(*) FROM indicator_wide WHERE indicator_code = 'MRT.CHR.MA'
UNION ALL SELECT 'joined', count(*) FROM panel_text
UNION ALL SELECT 'panel', count(*) FROM panel_filtered"""

REGION_YEAR_SUMMARY_SQL = "WITH " + _PANEL_TEXT + """SELECT Region AS region, IncomeGroup AS income_group,
  Year AS year, count(*) AS rows, avg(CAST(MortalityMale AS DOUBLE)) AS avg_mortality_male,
  avg(CAST(SuicideMale AS DOUBLE)) AS avg_suicide_male, avg(CAST(MortalityFemale AS DOUBLE)) AS avg_mortality_female,
  avg(CAST(SuicideFemale AS DOUBLE)) AS avg_suicide_female
FROM panel GROUP BY 1, 2, 3"""

SEX_GAP_SQL = "WITH " + _PANEL_TEXT + """SELECT DISTINCT Code, Country, Year,
  CAST(MortalityFemale AS DOUBLE) - CAST(MortalityMale AS DOUBLE) AS mortality_gap,
  CAST(SuicideFemale AS DOUBLE) - CAST(SuicideMale AS DOUBLE) AS suicide_gap
FROM panel"""

ATTACH_OPTIONAL_SQL = "WITH " + _LONG_MEASURES + """SELECT g.*, d.doctors_per_10000, d.medical_doctors,
  d.generalist_practitioners, d.specialist_practitioners, d.doctors_not_defined
FROM merged g LEFT JOIN doctor_counts d ON d.country = g.Country AND d.year = g.Year"""

ENRICH_DIMENSION_SQL = "WITH " + _LONG_MEASURES + """SELECT m.Code, m.Country, m.Year, m.MortalityMale,
  dim.Region, dim.IncomeGroup FROM MortalityMale m JOIN dim ON m.Code = dim.Code"""

UNPIVOT_PERIODS_SQL = "WITH " + _LONG_MEASURES + """SELECT Country AS country_name, Code AS country_code,
  Year AS year, MortalityMale AS value FROM MortalityMale"""

CLEAN_DIMENSION_SQL = """SELECT replace(area_code, '"', '') AS area_code, replace(region, '"', '') AS region,
  replace(income_group, '"', '') AS income_group, replace(special_notes, '"', '') AS special_notes,
  replace(table_name, '"', '') AS table_name FROM area_meta"""

CAST_COLUMNS_SQL = "SELECT country, year, " + ", ".join(
    f"{to_number(raw)} AS {typed}" for raw, typed in [
        ("doctors_per_10000", "DoctorsPer10000"), ("medical_doctors", "numberMedicalDoctors"),
        ("generalist_practitioners", "numberGeneralistMedicalPractitioners"),
        ("specialist_practitioners", "numberSpecialistMedicalPractitioners"),
        ("doctors_not_defined", "numberMedicalDoctorsNotDefined")]) + " FROM doctor_counts"

PERIOD_SNAPSHOT_SQL = """SELECT w.country_code AS countryCode, w.country_name AS countryName,
  w.indicator_name AS indicatorName, w.indicator_code AS indicatorCode, w.y1990 AS "1990", w.y2000 AS "2000",
  w.y2010 AS "2010", w.y2020 AS "2020", replace(a.region, '"', '') AS Region,
  replace(a.income_group, '"', '') AS IncomeGroup, replace(a.special_notes, '"', '') AS SpecialNotes
FROM indicator_wide w JOIN area_meta a ON w.country_code = replace(a.area_code, '"', '')
WHERE w.indicator_code = 'MRT.CHR.MA'"""

APPROX_PANEL_MEDIAN_SQL = "WITH " + _PANEL_TEXT + """SELECT Region AS region, Year AS year, count(*) AS n,
  quantile_disc(MortalityMale, 0.5) AS median
FROM panel WHERE MortalityMale IS NOT NULL GROUP BY 1, 2"""

DOCTOR_DENSITY_EFFECT_SQL = "WITH " + _PANEL_TEXT + """, points AS (
  SELECT IncomeGroup AS income_group, measure, CASE WHEN y IS NOT NULL THEN x END AS x, CASE WHEN x IS NOT NULL THEN y END AS y
  FROM (SELECT DISTINCT * FROM panel) p, LATERAL (SELECT CAST(DoctorsPer10000 AS DOUBLE) AS x, unnest(
    ['MortalityMale', 'SuicideMale', 'MortalityFemale', 'SuicideFemale']) AS measure, CAST(unnest(
    [MortalityMale, SuicideMale, MortalityFemale, SuicideFemale]) AS DOUBLE) AS y)
)
SELECT income_group, measure, count(x) AS n_points,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
  CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
  CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM points GROUP BY 1, 2"""
