"""Plain-SQL statements of the municipal jobs (DuckDB dialect)."""

from wattlake.plans.sql_common import num, whole, with_ctes

DIM = f"""dim_lines AS (
  SELECT {whole('code_nis')} AS nis_code, line_no,
         regexp_replace(unit_name, '^[ \\t]+|[ \\t]+$', '', 'g') AS gemeente,
         {whole('parent_code')} AS parent_code
  FROM municipalities
),
dim AS (
  SELECT nis_code, arg_min_null(gemeente, line_no) AS gemeente, arg_min_null(parent_code, line_no) AS parent_code
  FROM dim_lines WHERE nis_code IS NOT NULL GROUP BY nis_code
)"""

FILES = """mfile AS (
  SELECT file_id, min(line) AS header, any_value(feed_type) AS feed_type, any_value(publisher_id) AS publisher_id,
         any_value(file_date) AS file_date
  FROM municipal_lines WHERE line_no = 0 GROUP BY file_id
),
mdata AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, line FROM municipal_lines WHERE line_no > 0)"""

LONG = f"""mlong AS (
  SELECT d.file_id, d.line_no, CAST(i AS INTEGER) AS column_no, h.feed_type AS type,
         split_part(d.line, ',', 1) AS datumtijd,
         {whole("string_split(h.header, ',')[i + 1]")} AS nis_code,
         {num("string_split(d.line, ',')[i + 1]")} AS vermogen_mw,
         h.file_date
  FROM mdata d JOIN mfile h USING (file_id), range(1, len(string_split(h.header, ','))) AS t(i)
),
mp AS (
  SELECT l.file_id, l.line_no, l.column_no, l.type, l.datumtijd,
         (CASE WHEN regexp_matches(l.datumtijd, '([+-][0-9]{{2}}(:?[0-9]{{2}})?|Z)$')
               THEN timezone('UTC', try_cast(l.datumtijd AS TIMESTAMPTZ)) ELSE try_cast(l.datumtijd AS TIMESTAMP) END) AS ts,
         l.nis_code, coalesce(d.gemeente, CAST(l.nis_code AS VARCHAR)) AS gemeente, l.vermogen_mw, l.file_date
  FROM mlong l LEFT JOIN dim d ON l.nis_code = d.nis_code
  WHERE lower(coalesce(d.gemeente, CAST(l.nis_code AS VARCHAR))) IS DISTINCT FROM 'antwerpen'
)"""

UNIQ = """uniq AS (
  SELECT type, nis_code, ts, avg(vermogen_mw) AS mw, max(gemeente) AS gemeente
  FROM mp WHERE type IN ('solar', 'wind') AND nis_code IS NOT NULL
  GROUP BY 1, 2, 3 HAVING avg(vermogen_mw) IS NOT NULL
),
daily_energy AS (
  SELECT type, nis_code, max(gemeente) AS gemeente, CAST(ts AS DATE) AS day, count(*) AS hours, sum(mw) AS energy_mwh
  FROM uniq GROUP BY type, nis_code, CAST(ts AS DATE)
)"""

MUNICIPALITY_DIMENSION_SQL = with_ctes(DIM) + "SELECT nis_code, gemeente FROM dim"

MUNICIPAL_PRODUCTION_SQL = with_ctes(DIM, FILES, LONG) + """
SELECT file_id, line_no, column_no, type, datumtijd, ts, nis_code, gemeente, vermogen_mw FROM mp
"""

MUNICIPAL_HISTORY_WINDOW_SQL = with_ctes(DIM, FILES, LONG) + """
SELECT file_id, line_no, column_no, type, datumtijd, ts, nis_code, gemeente, vermogen_mw FROM mp
WHERE ts >= (SELECT max(ts) FROM mp) - INTERVAL 90 DAY
"""

MUNICIPAL_DAILY_ENERGY_SQL = with_ctes(DIM, FILES, LONG, UNIQ) + """
SELECT type, nis_code, gemeente, day, hours, energy_mwh FROM daily_energy
"""

MUNICIPAL_CAPACITY_FACTOR_SQL = with_ctes(DIM, FILES, LONG, UNIQ) + """
, cap AS (
  SELECT CASE type WHEN 'capacity_solar' THEN 'solar' ELSE 'wind' END AS type, nis_code, file_date AS day,
         avg(vermogen_mw) AS capacity_mw
  FROM mp WHERE type IN ('capacity_solar', 'capacity_wind') AND nis_code IS NOT NULL GROUP BY 1, 2, 3
)
SELECT e.type, e.nis_code, e.day, e.energy_mwh / e.hours AS mean_mw, c.capacity_mw,
       (e.energy_mwh / e.hours) / NULLIF(c.capacity_mw, 0) AS capacity_factor
FROM daily_energy e LEFT JOIN cap c ON e.type = c.type AND e.nis_code = c.nis_code AND e.day = c.day
"""

TOP_PRODUCING_MUNICIPALITIES_SQL = with_ctes(DIM, FILES, LONG, UNIQ) + """
, monthly AS (
  SELECT type, CAST(date_trunc('month', day) AS DATE) AS month, nis_code, max(gemeente) AS gemeente,
         sum(energy_mwh) AS energy_mwh
  FROM daily_energy GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY type, month ORDER BY energy_mwh DESC, nis_code) AS rank FROM monthly
)
SELECT type, month, CAST(rank AS INTEGER) AS rank, nis_code, gemeente, energy_mwh FROM ranked WHERE rank <= 10
"""

ARRONDISSEMENT_DAILY_PRODUCTION_SQL = with_ctes(DIM, FILES, LONG, UNIQ) + """
SELECT d.parent_code, p.gemeente AS parent_name, e.type, e.day, count(DISTINCT e.nis_code) AS municipalities,
       sum(e.energy_mwh) AS energy_mwh
FROM daily_energy e JOIN dim d ON e.nis_code = d.nis_code AND d.parent_code IS NOT NULL
LEFT JOIN dim p ON p.nis_code = d.parent_code
GROUP BY 1, 2, 3, 4
"""

MUNICIPAL_HOURLY_TOTALS_SQL = with_ctes(DIM, FILES, LONG, UNIQ) + """
SELECT type, ts, sum(mw) AS total_mw, count(*) AS municipalities FROM uniq GROUP BY 1, 2
"""

MUNICIPAL_LATEST_CAPACITY_SQL = with_ctes(DIM, FILES, LONG) + """
, capd AS (
  SELECT type, nis_code, file_date, avg(vermogen_mw) AS capacity_mw, max(gemeente) AS gemeente
  FROM mp WHERE type IN ('capacity_solar', 'capacity_wind') AND nis_code IS NOT NULL AND vermogen_mw IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT type, nis_code, arg_max_null(gemeente, file_date) AS gemeente, max(file_date) AS as_of,
       arg_max_null(capacity_mw, file_date) AS capacity_mw
FROM capd GROUP BY 1, 2
"""

MUNICIPAL_MISSING_FILES_SQL = """
WITH f AS (SELECT DISTINCT publisher_id, feed_type, file_date FROM municipal_lines),
span AS (SELECT publisher_id, feed_type, min(file_date) AS a, max(file_date) AS b FROM f GROUP BY 1, 2),
spine AS (
  SELECT publisher_id, feed_type, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM span
)
SELECT s.publisher_id, s.feed_type, s.missing_date FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.publisher_id = s.publisher_id AND f.feed_type = s.feed_type AND f.file_date = s.missing_date)
"""

MUNICIPAL_HEADER_AUDIT_SQL = with_ctes(DIM) + f"""
, hdr AS (
  SELECT file_id, any_value(publisher_id) AS publisher_id, any_value(feed_type) AS feed_type,
         any_value(file_date) AS file_date, min(line) AS header
  FROM municipal_lines WHERE line_no = 0 GROUP BY file_id
),
flds AS (
  SELECT file_id, {whole("string_split(header, ',')[i + 1]")} AS code
  FROM hdr, range(1, len(string_split(header, ','))) AS t(i)
),
per_file AS (
  SELECT file_id, count(code) AS codes, count(*) - count(code) AS non_numeric FROM flds GROUP BY file_id
),
unknown AS (
  SELECT file_id, list_sort(list(DISTINCT code)) AS unknown_codes FROM flds
  WHERE code IS NOT NULL AND code NOT IN (SELECT nis_code FROM dim) GROUP BY file_id
),
cnt AS (SELECT file_id, count(DISTINCT line_no) AS data_lines FROM municipal_lines WHERE line_no > 0 GROUP BY file_id)
SELECT h.file_id, h.publisher_id, h.feed_type, h.file_date, string_split(h.header, ',')[1] AS time_column,
       CAST(coalesce(p.codes, 0) AS INTEGER) AS codes, coalesce(u.unknown_codes, CAST([] AS BIGINT[])) AS unknown_codes,
       CAST(coalesce(p.non_numeric, 0) AS INTEGER) AS non_numeric, CAST(coalesce(c.data_lines, 0) AS INTEGER) AS data_lines
FROM hdr h LEFT JOIN per_file p USING (file_id) LEFT JOIN unknown u USING (file_id) LEFT JOIN cnt c USING (file_id)
"""
