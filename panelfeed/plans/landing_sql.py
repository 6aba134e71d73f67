"""DuckDB statements for the landing-folder jobs."""

LAND_FILES_SQL = """SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
  regexp_extract(path, '[^/]*$') AS name, CAST(octet_length(content) AS BIGINT) AS length, content
FROM landed_files
WHERE octet_length(content) > 0 AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')"""

FILE_INVENTORY_SQL = """SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS files,
  sum(length) AS bytes, count(*) FILTER (WHERE length = 0) AS empty_files,
  count(*) FILTER (WHERE regexp_matches(name, '^[_.]')) AS hidden_files
FROM landed_files GROUP BY 1"""

FILE_DUPLICATES_SQL = """SELECT md5(content) AS content_md5, any_value(length) AS length, count(*) AS files,
  list(path ORDER BY path) AS paths
FROM landed_files WHERE length > 0 GROUP BY content HAVING count(*) > 1"""

# Landed CSV text: byte order mark dropped, split at LF, final empty piece dropped, CR of CRLF removed.
_LINES = r"""
files AS (
  SELECT path, name, CASE WHEN hex(content) LIKE 'EFBBBF%' THEN true ELSE false END AS has_bom,
    decode(content) AS raw_text
  FROM landed_files WHERE length > 0 AND NOT regexp_matches(name, '^[_.]') AND ends_with(name, '.csv')
),
texts AS (
  SELECT path, name, has_bom,
    CASE WHEN has_bom THEN raw_text[2:] ELSE raw_text END AS t
  FROM files
),
pieces AS (
  SELECT path, name, has_bom, CASE WHEN list_last(p) = '' THEN p[:len(p) - 1] ELSE p END AS p
  FROM (SELECT *, string_split(t, chr(10)) AS p FROM texts)
),
lined AS (
  SELECT path, name, has_bom, p, list_transform(p, lambda x: regexp_replace(x, '\r$', '')) AS lines FROM pieces
),
numbered AS (
  SELECT path, name, lines, list_position(list_transform(lines, lambda x: x <> ''), true) AS header_no,
    list_filter(lines, lambda x: x <> '')[1] AS header, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no
  FROM lined
),
records AS (SELECT * FROM numbered WHERE line <> '' AND line_no > header_no)
"""

_FIELDS = r"regexp_extract_all(',' || {x}, ',(\"(?:[^\"]|\"\")*\"[^,]*|[^,]*)', 1)"
_UNQUOTE = (r"""nullif(CASE WHEN regexp_matches(f, '^"(?:[^"]|"")*"')
  THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(f, '^"(?:[^"]|"")*"(.*)$', 1)
  ELSE f END, '')""")

READ_CSV_SQL = "WITH " + _LINES + """, split AS (
  SELECT path, line_no, list_transform(""" + _FIELDS.format(x="line") + """, lambda f: """ + _UNQUOTE + """) AS v
  FROM records WHERE starts_with(name, 'area_meta_'))
SELECT path, CAST(line_no AS INTEGER) AS line_no, v[1] AS country_code, v[2] AS region, v[3] AS income_group,
  v[4] AS special_notes, v[5] AS table_name FROM split"""

CSV_SHAPE_AUDIT_SQL = "WITH " + _LINES + """, shapes AS (
  SELECT path, has_bom,
    coalesce(list_bool_or(list_transform(p[:len(p) - 1], lambda x: ends_with(x, chr(13)))), false) AS crlf,
    list_filter(lines, lambda x: x <> '') AS ne, len(list_filter(lines, lambda x: x = '')) AS blank_lines
  FROM lined)
SELECT path, has_bom, crlf,
  CAST(CASE WHEN len(ne) > 0 THEN len(""" + _FIELDS.format(x="ne[1]") + """) END AS INTEGER) AS header_fields,
  CAST(greatest(len(ne) - 1, 0) AS BIGINT) AS records,
  CAST(len(list_filter(ne[2:], lambda x: len(""" + _FIELDS.format(x="x") + """) <> len(""" + _FIELDS.format(x="ne[1]") + """)))
    AS BIGINT) AS ragged,
  CAST(blank_lines AS BIGINT) AS blank_lines
FROM shapes"""

LANDED_INDICATOR_LONG_SQL = "WITH " + _LINES + """, split AS (
  SELECT path, list_transform(""" + _FIELDS.format(x="header") + """, lambda f: """ + _UNQUOTE + """) AS h,
    list_transform(""" + _FIELDS.format(x="line") + """, lambda f: """ + _UNQUOTE + """) AS v
  FROM records WHERE starts_with(name, 'indicator_')),
cells AS (SELECT path, h, v, unnest(range(1, len(h) + 1)) AS i FROM split)
SELECT path, v[list_position(h, 'Country Name')] AS country_name, v[list_position(h, 'Country Code')] AS country_code,
  v[list_position(h, 'Indicator Code')] AS indicator_code, CAST(h[i] AS INTEGER) AS year, v[i] AS raw,
  CASE WHEN regexp_full_match(regexp_replace(v[i], '^\\s+|\\s+$', '', 'g'),
                              '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(v[i], '^\\s+|\\s+$', '', 'g') AS FLOAT) END AS value
FROM cells WHERE regexp_full_match(h[i], '[0-9]{4}') AND v[i] IS NOT NULL"""
