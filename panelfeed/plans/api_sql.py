"""DuckDB statements for the API document jobs."""

# ASCII folding in DuckDB: NFC, the two-letter expansions, then accents stripped.
_FOLD = ("strip_accents(replace(replace(replace(replace(replace(replace(nfc_normalize({c}), 'ß', 'ss'), 'ẞ', 'SS'),"
         " 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'))")

_PARSABLE = ("json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.included') = 'ARRAY'")

_ELEMENTS = """
docs AS (
  SELECT response_id, zone, poll_end, "window", fetched_at, status, json_extract(body, '$.included') AS inc
  FROM api_responses WHERE body IS NOT NULL AND """ + _PARSABLE + """
),
chosen AS (
  SELECT * FROM docs WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY zone, poll_end, "window" ORDER BY fetched_at DESC, response_id DESC) = 1
),
els AS (
  SELECT zone, poll_end, "window", CAST(p AS INTEGER) AS pos, json_extract(inc, '$[' || p || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(inc) AS BIGINT))) AS p FROM chosen)
),
items AS (
  SELECT zone, poll_end, "window", pos, json_extract_string(e, '$.type') AS type,
    nfc_normalize(json_extract_string(e, '$.type')) AS series,
    nfc_normalize(json_extract_string(e, '$.attributes.type')) AS category,
    TRY_CAST(json_extract_string(e, '$.attributes.values[0].value') AS DOUBLE) AS reading
  FROM els
),
cur AS (SELECT * FROM items WHERE "window" = 'current'),
base AS (SELECT * FROM items WHERE "window" = 'baseline'),
base_first AS (
  SELECT zone, poll_end, series, reading FROM base
  QUALIFY row_number() OVER (PARTITION BY zone, poll_end, series ORDER BY pos) = 1
),
by_name AS (
  SELECT c.zone, c.poll_end, c.pos, c.series, c.category, c.reading AS current_reading, b.reading AS baseline_reading
  FROM cur c LEFT JOIN base_first b ON b.zone = c.zone AND b.poll_end = c.poll_end AND b.series = c.series
),
by_pos AS (
  SELECT c.zone, c.poll_end, c.pos, c.series, c.category, c.reading AS current_reading, b.reading AS baseline_reading
  FROM cur c LEFT JOIN base b ON b.zone = c.zone AND b.poll_end = c.poll_end AND b.pos = c.pos
)"""


def _records(src: str) -> str:
    return f"""SELECT zone, poll_end, pos, {_FOLD.format(c='series')} AS Energy,
  CASE WHEN current_reading - coalesce(baseline_reading, 0.0) < 0 THEN 0.0
       ELSE current_reading - coalesce(baseline_reading, 0.0) END AS Value,
  {_FOLD.format(c='category')} AS Renovable, strftime(timezone('UTC', poll_end), '%Y-%m-%dT%H:%M') AS Time
FROM {src}"""


DELTA_FEED_SQL = "WITH " + _ELEMENTS + "\n" + _records("by_name")

DELTA_FEED_POSITIONAL_SQL = "WITH " + _ELEMENTS + "\n" + _records("by_pos")

ALIGN_SNAPSHOTS_SQL = "WITH " + _ELEMENTS + """
SELECT zone, poll_end, pos, series, current_reading, baseline_reading FROM by_name"""

PACK_RECORDS_SQL = "WITH " + _ELEMENTS + ", recs AS (" + _records("by_name") + """)
SELECT zone, poll_end, list({'Energy': Energy, 'Value': Value, 'Renovable': Renovable, 'Time': Time} ORDER BY pos)
  AS records
FROM recs GROUP BY zone, poll_end"""

FLATTEN_RESPONSE_SQL = """WITH d AS (
  SELECT response_id, zone, poll_end, "window", json_extract(body, '$.included') AS inc FROM api_responses
  WHERE body IS NOT NULL AND """ + _PARSABLE + """
), e AS (
  SELECT response_id, zone, poll_end, "window", CAST(p AS INTEGER) AS pos, json_extract(inc, '$[' || p || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(inc) AS BIGINT))) AS p FROM d)
)
SELECT response_id, zone, poll_end, "window", pos, json_extract_string(e, '$.type') AS series,
  json_extract_string(e, '$.attributes.type') AS category,
  json_extract_string(e, '$.attributes."last-update"') AS updated,
  TRY_CAST(json_extract_string(e, '$.attributes.values[0].value') AS DOUBLE) AS reading
FROM e"""

SERIES_ORDER_DRIFT_SQL = "WITH " + _ELEMENTS + """,
lists AS (
  SELECT c.zone, c.poll_end, c.l AS current_series, b.l AS baseline_series FROM
    (SELECT zone, poll_end, list(series ORDER BY pos) AS l FROM cur GROUP BY 1, 2) c
    JOIN (SELECT zone, poll_end, list(series ORDER BY pos) AS l FROM base GROUP BY 1, 2) b
      ON b.zone = c.zone AND b.poll_end = c.poll_end
),
m AS (
  SELECT *, CAST((SELECT count(*) FROM range(least(len(current_series), len(baseline_series))) t(i)
                  WHERE current_series[i + 1] IS DISTINCT FROM baseline_series[i + 1]) AS INTEGER) AS mismatches
  FROM lists
)
SELECT * FROM m WHERE mismatches > 0 OR len(current_series) <> len(baseline_series)"""

POLL_REQUESTS_SQL = """WITH p AS (SELECT DISTINCT zone, poll_end FROM api_responses),
w AS (
  SELECT zone, poll_end, 'current' AS role, poll_end - INTERVAL 1 HOUR AS "start", poll_end AS "end" FROM p
  UNION ALL
  SELECT zone, poll_end, 'baseline', poll_end - INTERVAL 2 HOUR, poll_end - INTERVAL 1 HOUR FROM p
)
SELECT *, 'https://api.example/generation?start_date=' || strftime(timezone('UTC', "start"), '%Y-%m-%dT%H:%M')
  || '&end_date=' || strftime(timezone('UTC', "end"), '%Y-%m-%dT%H:%M') || '&time_trunc=day' AS url
FROM w"""

RESPONSE_ERRORS_SQL = """SELECT zone, CAST(timezone('UTC', poll_end) AS DATE) AS day, count(*) AS fetches,
  count(*) FILTER (WHERE status <> 200) AS failed,
  count(*) FILTER (WHERE status = 200 AND NOT coalesce(body IS NOT NULL AND """ + _PARSABLE + """, false))
    AS unparsable,
  count(*) - count(DISTINCT (poll_end, "window")) AS repeated
FROM api_responses GROUP BY 1, 2"""

# The first usable answer of every recorded window, as current document of its own poll and baseline of the next.
LIVE_FEED_SQL = """WITH first_usable AS (
  SELECT * FROM recorded_responses WHERE status = 200 AND body IS NOT NULL AND """ + _PARSABLE + """
  QUALIFY row_number() OVER (PARTITION BY zone, window_end ORDER BY fetched_at, response_id) = 1
),
api_responses AS (
  SELECT response_id, zone, window_end AS poll_end, 'current' AS "window", fetched_at, status, body FROM first_usable
  UNION ALL
  SELECT response_id, zone, window_end + INTERVAL 1 HOUR, 'baseline', fetched_at, status, body FROM first_usable
), """ + _ELEMENTS + ", recs AS (" + _records("by_name") + """)
SELECT zone, poll_end, pos, Energy, Value, Renovable, timezone('UTC', strptime(Time, '%Y-%m-%dT%H:%M')) AS Time
FROM recs WHERE Energy IS NOT NULL"""
