"""DuckDB statements for the meter-reading jobs."""

_KEY = ("lower(regexp_replace(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))")

_LATEST = """latest AS (
  SELECT * FROM grid_readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, poll_time
                             ORDER BY received_at DESC, reading DESC NULLS LAST, zone DESC NULLS LAST,
                                      series DESC NULLS LAST, category DESC NULLS LAST,
                                      last_update DESC NULLS LAST) = 1
)"""

_DELTAS = _LATEST + """,
d AS (
  SELECT *, CASE WHEN x < 0 THEN 0.0 ELSE x END AS delta FROM (
    SELECT *, reading - coalesce(lag(reading) OVER (PARTITION BY meter_id ORDER BY poll_time), 0.0) AS x FROM latest)
)"""

LATEST_READINGS_SQL = "WITH " + _LATEST + " SELECT * FROM latest"

PERIOD_DELTA_SQL = "WITH " + _DELTAS + " SELECT meter_id, poll_time, reading, delta FROM d"

HOURLY_GENERATION_SQL = "WITH " + _DELTAS + """ SELECT zone, """ + _KEY.format(c="series") + """ AS series_key,
  poll_time, sum(delta) AS energy, count(*) AS meters FROM d GROUP BY 1, 2, 3"""

DAILY_GENERATION_SQL = "WITH " + _DELTAS + """ SELECT zone, category, CAST(timezone('UTC', poll_time) AS DATE) AS day,
  sum(delta) AS energy, count(*) AS rows FROM d GROUP BY 1, 2, 3"""

RENEWABLE_SHARE_SQL = "WITH " + _DELTAS + """, a AS (
  SELECT zone, poll_time, coalesce(sum(delta) FILTER (WHERE category = 'Renovable'), 0.0) AS renewable,
    sum(delta) AS total FROM d GROUP BY 1, 2)
SELECT zone, poll_time, renewable, total, CASE WHEN total <> 0 THEN renewable / total END AS share FROM a"""

ZONE_PEAK_HOUR_SQL = "WITH " + _DELTAS + """, h AS (
  SELECT zone, poll_time, sum(delta) AS energy FROM d GROUP BY 1, 2 HAVING sum(delta) IS NOT NULL)
SELECT zone, CAST(timezone('UTC', poll_time) AS DATE) AS day, poll_time, energy FROM h
QUALIFY row_number() OVER (PARTITION BY zone, CAST(timezone('UTC', poll_time) AS DATE) ORDER BY energy DESC, poll_time) = 1"""

READING_ANOMALIES_SQL = "WITH " + _DELTAS + """, s AS (
  SELECT meter_id, poll_time, delta, avg(delta) OVER (PARTITION BY meter_id) AS mean,
    stddev_pop(delta) OVER (PARTITION BY meter_id) AS sd FROM d)
SELECT * FROM s WHERE sd > 0 AND delta > mean + 4 * sd"""

READING_FAULTS_SQL = """SELECT meter_id, count(*) AS rows, count(DISTINCT poll_time) AS polls,
  count(*) FILTER (WHERE reading IS NULL) AS null_readings, count(*) FILTER (WHERE reading < 0) AS negative_readings,
  count(*) FILTER (WHERE received_at > poll_time + INTERVAL 1 HOUR) AS late_rows
FROM grid_readings GROUP BY 1"""

METER_GAPS_SQL = """WITH p AS (SELECT DISTINCT meter_id, poll_time FROM grid_readings),
s AS (SELECT meter_id, poll_time, lag(poll_time) OVER (PARTITION BY meter_id ORDER BY poll_time) AS prev FROM p)
SELECT meter_id, prev + INTERVAL 1 HOUR AS gap_start, poll_time - INTERVAL 1 HOUR AS gap_end,
  CAST(epoch(poll_time - prev) / 3600 AS BIGINT) - 1 AS missing
FROM s WHERE prev IS NOT NULL AND poll_time - prev > INTERVAL 1 HOUR"""

LATE_ARRIVALS_SQL = """SELECT zone, CAST(timezone('UTC', poll_time) AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE received_at > poll_time + INTERVAL 1 HOUR) AS late_rows,
  max(CAST(trunc((epoch_us(received_at) - epoch_us(poll_time)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM grid_readings GROUP BY 1, 2"""

SERIES_NAME_VARIANTS_SQL = """SELECT series, """ + _KEY.format(c="series") + """ AS series_key, count(*) AS rows
FROM grid_readings GROUP BY series"""

_STREAM_KEPT = """o AS (
  SELECT *, max(poll_time) OVER (PARTITION BY meter_id ORDER BY received_at, poll_time, reading DESC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM grid_readings
),
k AS (SELECT * FROM o WHERE prev_max IS NULL OR poll_time > prev_max),
sd AS (
  SELECT meter_id, zone, poll_time, reading,
    CASE WHEN x < 0 THEN 0.0 ELSE x END AS delta FROM (
      SELECT *, reading - coalesce(lag(reading) OVER (PARTITION BY meter_id ORDER BY poll_time), 0.0) AS x FROM k)
)"""

STREAM_DELTA_SQL = "WITH " + _STREAM_KEPT + " SELECT meter_id, poll_time, reading, delta FROM sd"

STREAM_ZONE_GENERATION_SQL = "WITH " + _STREAM_KEPT + """ SELECT zone, poll_time, sum(delta) AS energy,
  count(*) AS meters FROM sd GROUP BY 1, 2"""

STREAM_READING_VALIDATION_SQL = """SELECT *, CASE WHEN reading IS NULL THEN 'null_reading'
  WHEN reading < 0 THEN 'negative_reading' END AS reason FROM grid_readings"""

READING_REVISIONS_SQL = """WITH g AS (
  SELECT meter_id, poll_time, count(*) AS rows,
    count(DISTINCT reading) + max(CASE WHEN reading IS NULL THEN 1 ELSE 0 END) AS versions,
    min(received_at) AS first_received, max(received_at) AS final_received,
    arg_min_null(reading, (received_at, coalesce(-reading, 'inf'::DOUBLE))) AS first_reading,
    arg_max_null(reading, (received_at, coalesce(reading, '-inf'::DOUBLE))) AS final_reading
  FROM grid_readings GROUP BY 1, 2)
SELECT meter_id, poll_time, rows, CAST(versions AS BIGINT) AS versions, first_received, final_received,
  first_reading, final_reading,
  CAST(trunc((epoch_us(final_received) - epoch_us(first_received)) / 1000000.0) AS BIGINT) AS revision_delay_seconds
FROM g WHERE versions > 1"""

GENERATION_PROFILE_SQL = "WITH h AS (" + HOURLY_GENERATION_SQL + """)
SELECT zone, series_key, CAST(hour(timezone('UTC', poll_time)) AS INTEGER) AS hour, count(*) AS hours,
  avg(energy) AS mean_energy, max(energy) AS peak_energy
FROM h WHERE energy IS NOT NULL GROUP BY 1, 2, 3"""
