"""DuckDB statements for the feed message jobs."""

_FOLD = ("strip_accents(replace(replace(replace(replace(replace(replace(nfc_normalize({c}), 'ß', 'ss'), 'ẞ', 'SS'),"
         " 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'))")

_TIME = ("CASE WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') "
         "THEN try_strptime(Time, '%Y-%m-%dT%H:%M') "
         "WHEN regexp_full_match(Time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
         "THEN try_strptime(Time, '%Y-%m-%d %H:%M:%S') END")

_RECORDS = """
msgs AS (
  SELECT message_id, min(publish_time) AS publish_time, any_value(zone) AS zone, any_value(payload) AS payload,
    count(*) AS deliveries FROM feed_messages GROUP BY message_id
),
dec AS (SELECT *, TRY(decode(payload)) AS text FROM msgs),
kinds AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(text) = 'ARRAY' THEN 'array'
                 WHEN text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT' THEN 'object' END AS kind
  FROM dec
),
elements AS (
  SELECT message_id, zone, publish_time, CAST(i AS INTEGER) AS pos, json_extract(text, '$[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(text) AS BIGINT))) AS i FROM kinds WHERE kind = 'array')
  UNION ALL
  SELECT message_id, zone, publish_time, 0, CAST(text AS JSON) FROM kinds WHERE kind = 'object'
),
records AS (
  SELECT message_id, zone, publish_time, pos,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Energy') END AS Energy,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Value') END AS Value,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Renovable') END AS Renovable,
    CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.Time') END AS Time
  FROM elements
),
checked AS (
  SELECT *, CASE WHEN Energy IS NULL THEN 'no_energy' WHEN Time IS NULL THEN 'no_time'
                 WHEN (""" + _TIME + """) IS NULL THEN 'bad_time' END AS reason
  FROM records
),
accepted AS (
  SELECT message_id, zone, publish_time, pos, Energy,
    CASE WHEN regexp_full_match(regexp_replace(Value, '^\\s+|\\s+$', '', 'g'),
                                '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(regexp_replace(Value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS Value,
    Renovable, timezone('UTC', """ + _TIME + """) AS Time
  FROM checked WHERE reason IS NULL
),
rejected AS (
  SELECT message_id, -1 AS pos, CASE WHEN text IS NULL THEN 'bad_utf8' ELSE 'bad_json' END AS reason
  FROM kinds WHERE kind IS NULL
  UNION ALL
  SELECT message_id, pos, reason FROM checked WHERE reason IS NOT NULL
)"""

MESSAGE_DEDUPE_SQL = "SELECT message_id, min(publish_time) AS publish_time, any_value(zone) AS zone, " \
    "any_value(payload) AS payload, count(*) AS deliveries FROM feed_messages GROUP BY message_id"

DECODE_PAYLOAD_SQL = "WITH " + _RECORDS + " SELECT message_id, text IS NOT NULL AS valid, text FROM dec"

EXPLODE_RECORDS_SQL = "WITH " + _RECORDS + " SELECT message_id, pos, Energy, Value, Renovable, Time FROM records"

FOLD_ASCII_SQL = "WITH " + _RECORDS + """ SELECT message_id, pos, """ + _FOLD.format(c="Energy") + """ AS Energy,
  """ + _FOLD.format(c="Renovable") + " AS Renovable FROM records"

INGEST_FEED_SQL = "WITH " + _RECORDS + " SELECT message_id, pos, Energy, Value, Renovable, Time FROM accepted"

CONFORM_RECORDS_SQL = "WITH " + _RECORDS + " SELECT message_id, CAST(pos AS INTEGER) AS pos, reason FROM rejected"

REJECT_SUMMARY_SQL = "WITH " + _RECORDS + """ SELECT reason, count(DISTINCT message_id) AS messages,
  count(*) AS items FROM rejected GROUP BY reason"""

MESSAGE_LATENESS_SQL = "WITH " + _RECORDS + """, per AS (
  SELECT message_id, any_value(zone) AS zone, min(Time) AS poll_time, any_value(publish_time) AS publish_time
  FROM accepted GROUP BY message_id)
SELECT message_id, zone, poll_time, publish_time,
  CAST(trunc((epoch_us(publish_time) - epoch_us(poll_time)) / 1000000.0) AS BIGINT) AS delay_seconds FROM per"""

STREAM_RENEWABLE_SHARE_SQL = "WITH " + _RECORDS + """, a AS (
  SELECT zone, Time, coalesce(sum(Value) FILTER (WHERE Renovable = 'Renovable'), 0.0) AS renewable,
    sum(Value) AS total FROM accepted GROUP BY zone, Time)
SELECT zone, Time, renewable, total, CASE WHEN total <> 0 THEN renewable / total END AS share FROM a"""

STREAM_MESSAGE_DEDUPE_SQL = "SELECT DISTINCT message_id, publish_time, zone, payload FROM feed_messages"

FAN_OUT_SQL = "WITH " + _RECORDS + """ SELECT 'table' AS sink, count(*) AS n_rows, count(DISTINCT message_id) AS n_messages
FROM accepted UNION ALL SELECT 'archive', count(*), count(DISTINCT message_id) FROM accepted"""

APPEND_CSV_SQL = "WITH " + _RECORDS + """ SELECT message_id, CAST(pos AS VARCHAR) AS pos, coalesce(Energy, '') AS Energy,
  coalesce(CAST(Value AS VARCHAR), '') AS Value, coalesce(Renovable, '') AS Renovable,
  coalesce(strftime(Time, '%Y-%m-%dT%H:%M:%S'), '') AS Time FROM accepted"""

FEED_GAPS_SQL = "WITH " + _RECORDS + """, h AS (
  SELECT DISTINCT zone, date_trunc('hour', min(Time)) AS hour FROM accepted WHERE zone IS NOT NULL
  GROUP BY message_id, zone),
s AS (SELECT zone, hour, lag(hour) OVER (PARTITION BY zone ORDER BY hour) AS prev FROM h)
SELECT zone, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
  CAST(epoch(hour - prev) / 3600 AS BIGINT) - 1 AS missing
FROM s WHERE prev IS NOT NULL AND hour - prev > INTERVAL 1 HOUR"""

COMPACT_FEED_SQL = "WITH " + _RECORDS + """ SELECT sink, CAST(timezone('UTC', Time) AS DATE) AS date, count(*) AS n_rows,
  count(DISTINCT message_id) AS n_messages, sum(Value) AS energy, 1 AS n_files
FROM accepted, (VALUES ('table'), ('archive')) AS sinks(sink) GROUP BY 1, 2"""
