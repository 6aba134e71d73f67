"""DuckDB statements for the indicator analytics and quality jobs."""

from panelfeed.plans.sqlparts import ALL_YEAR_COLUMNS, is_decimal, to_number

_CELLS = """
cells AS (
  SELECT country_code, country_name, indicator_code, CAST(substr(yname, 2) AS INTEGER) AS year, raw
  FROM indicator_wide UNPIVOT (raw FOR yname IN (""" + ALL_YEAR_COLUMNS + """))
)"""

_VALUES = _CELLS + """,
vals AS (
  SELECT country_code, indicator_code, year, avg(CAST(v AS DOUBLE)) AS value FROM (
    SELECT DISTINCT country_code, indicator_code, year, """ + to_number("raw") + """ AS v FROM cells
  ) WHERE v IS NOT NULL GROUP BY 1, 2, 3
)"""

INDICATOR_LONG_ALL_SQL = "WITH " + _CELLS + """ SELECT country_code, country_name, indicator_code, year, raw,
  """ + to_number("raw") + " AS value FROM cells"

JUNK_CELLS_SQL = "WITH " + _CELLS + """ SELECT country_code, country_name, indicator_code, year, raw
FROM cells WHERE NOT """ + is_decimal("raw")

PANEL_COVERAGE_SQL = "WITH " + _CELLS + """,
codes AS (SELECT indicator_code, count(*) AS rows FROM indicator_wide GROUP BY 1),
years AS (SELECT range AS year FROM range(1960, 2021)),
filled AS (SELECT indicator_code, year, count(*) AS filled, count(*) FILTER (WHERE """ + is_decimal("raw") + """) AS numeric
           FROM cells GROUP BY 1, 2)
SELECT c.indicator_code, CAST(y.year AS INTEGER) AS year, c.rows, coalesce(f.filled, 0) AS filled,
  coalesce(f.numeric, 0) AS numeric, coalesce(f.filled, 0) - coalesce(f.numeric, 0) AS junk
FROM codes c CROSS JOIN years y LEFT JOIN filled f ON f.indicator_code = c.indicator_code AND f.year = y.year"""

INDICATOR_YOY_CHANGE_SQL = "WITH " + _VALUES + """,
w AS (SELECT *, lag(year) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS prev_year,
             lag(value) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS pv FROM vals)
SELECT country_code, indicator_code, year, value, prev_year, value - pv AS change,
  CASE WHEN pv <> 0 THEN (value - pv) / pv END AS pct_change FROM w"""

LATEST_VALUE_SQL = "WITH " + _VALUES + """
SELECT country_code, indicator_code, max(year) AS year, arg_max(value, year) AS value FROM vals GROUP BY 1, 2"""

INDICATOR_GAP_FILL_SQL = "WITH " + _VALUES + """,
bounds AS (SELECT country_code, indicator_code, min(year) AS lo, max(year) AS hi FROM vals GROUP BY 1, 2),
grid AS (SELECT country_code, indicator_code, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS year FROM bounds),
filled AS (
  SELECT g.country_code, g.indicator_code, g.year, v.value,
    (SELECT max(p.year) FROM vals p WHERE p.country_code = g.country_code AND p.indicator_code = g.indicator_code
       AND p.year < g.year) AS py,
    (SELECT min(n.year) FROM vals n WHERE n.country_code = g.country_code AND n.indicator_code = g.indicator_code
       AND n.year > g.year) AS ny
  FROM grid g LEFT JOIN vals v USING (country_code, indicator_code, year)
)
SELECT f.country_code, f.indicator_code, f.year,
  CASE WHEN f.value IS NOT NULL THEN f.value
       ELSE p.value + (n.value - p.value) * (f.year - f.py) / (f.ny - f.py) END AS value,
  f.value IS NULL AS filled
FROM filled f
LEFT JOIN vals p ON p.country_code = f.country_code AND p.indicator_code = f.indicator_code AND p.year = f.py
LEFT JOIN vals n ON n.country_code = f.country_code AND n.indicator_code = f.indicator_code AND n.year = f.ny"""

INDICATOR_TREND_SQL = "WITH " + _VALUES + """
SELECT country_code, indicator_code, count(*) AS n_years, regr_slope(value, year) AS slope,
  regr_intercept(value, year) AS intercept FROM vals GROUP BY 1, 2 HAVING count(*) >= 2"""

DOCTORS_RANKING_SQL = """WITH best AS (
  SELECT country, year, max(""" + to_number("doctors_per_10000") + """) AS v FROM doctor_counts
  WHERE regexp_full_match(year, '[0-9]{4}') AND """ + is_decimal("doctors_per_10000") + """ GROUP BY 1, 2
), r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY v DESC) AS rk FROM best)
SELECT CAST(year AS INTEGER) AS year, country, v AS doctors_per_10000, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 10"""

ORPHAN_CODES_SQL = """WITH d AS (SELECT replace(area_code, '"', '') AS code, count(*) AS rows FROM area_meta GROUP BY 1),
i AS (SELECT country_code AS code, count(*) AS rows FROM indicator_wide GROUP BY 1)
SELECT code, 'indicator_only' AS side, rows FROM i WHERE code NOT IN (SELECT code FROM d)
UNION ALL SELECT code, 'dimension_only', rows FROM d WHERE code NOT IN (SELECT code FROM i)"""

NAME_MISMATCH_SQL = """WITH names AS (SELECT DISTINCT country_name FROM indicator_wide),
loose AS (SELECT lower(regexp_replace(regexp_replace(nfc_normalize(country_name), '^\\s+|\\s+$', '', 'g'),
                 '\\s+', ' ', 'g')) AS k, min(country_name) AS loose_match FROM names GROUP BY 1),
dc AS (SELECT country, count(*) AS doctor_rows FROM doctor_counts GROUP BY 1)
SELECT dc.country, dc.doctor_rows, loose.loose_match FROM dc
LEFT JOIN loose ON loose.k = lower(regexp_replace(regexp_replace(nfc_normalize(dc.country), '^\\s+|\\s+$', '', 'g'),
                 '\\s+', ' ', 'g'))
WHERE dc.country NOT IN (SELECT country_name FROM names)"""

DUPLICATE_KEYS_SQL = """SELECT 'indicator_wide' AS source, key_a, key_b, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT country_code AS key_a, indicator_code AS key_b, count(*) AS n FROM indicator_wide
      GROUP BY country_name, country_code, indicator_name, indicator_code, """ + ALL_YEAR_COLUMNS + """)
GROUP BY 1, 2, 3 HAVING sum(n) > 1
UNION ALL
SELECT 'doctor_counts', key_a, key_b, sum(n), count(*) FROM (
  SELECT country AS key_a, year AS key_b, count(*) AS n FROM doctor_counts
  GROUP BY country, year, doctors_per_10000, medical_doctors, generalist_practitioners, specialist_practitioners,
    doctors_not_defined)
GROUP BY 1, 2, 3 HAVING sum(n) > 1"""

DIMENSION_PROFILE_SQL = """SELECT replace(region, '"', '') AS region, replace(income_group, '"', '') AS income_group,
  count(*) AS areas,
  count(*) FILTER (WHERE coalesce(contains(area_code, '"'), false) OR coalesce(contains(region, '"'), false)
    OR coalesce(contains(income_group, '"'), false) OR coalesce(contains(special_notes, '"'), false)
    OR coalesce(contains(table_name, '"'), false)) AS quoted,
  count(special_notes) AS with_notes
FROM area_meta GROUP BY 1, 2"""
