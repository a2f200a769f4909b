"""Plain-SQL statements of the meter jobs (DuckDB dialect)."""

from wattlake.plans.sql_common import num, ts, whole, with_ctes

_COMPONENTS = ["Warmtenet", "Warmtepomp", "Waterzuivering", "Vacuum", "Laadpalen", "Overig"]
_KNOWN = ", ".join(f"'{c.lower()}'" for c in ["Time", "Total", *_COMPONENTS])

HEADERS = """mf AS (
  SELECT file_id, any_value(site_id) AS site_id, any_value(layout) AS layout, any_value(year) AS year,
         min(CASE WHEN line_no = 0 THEN line END) AS raw_header, count(*) FILTER (WHERE line_no > 0) AS data_lines
  FROM meter_lines GROUP BY file_id
),
mh AS (
  SELECT *, CASE WHEN starts_with(raw_header, chr(65279)) THEN substr(raw_header, 2) ELSE raw_header END AS header,
         coalesce(starts_with(raw_header, chr(65279)), false) AS has_bom
  FROM mf
),
mc AS (
  SELECT *, length(header) - length(replace(header, ',', '')) AS n1, length(header) - length(replace(header, ';', '')) AS n2,
         length(header) - length(replace(header, chr(9), '')) AS n3, length(header) - length(replace(header, '|', '')) AS n4
  FROM mh
),
md AS (
  SELECT *, CASE WHEN n1 >= n2 AND n1 >= n3 AND n1 >= n4 THEN ',' WHEN n2 >= n3 AND n2 >= n4 THEN ';'
                 WHEN n3 >= n4 THEN chr(9) ELSE '|' END AS delimiter
  FROM mc
),
mn AS (
  SELECT *, list_transform(string_split(header, delimiter), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS names
  FROM md
)"""

_POS = ",\n         ".join(f"coalesce(list_position(names, '{c}'), 0) AS p_{c.lower()}" for c in _COMPONENTS)
_MISSING = ", ".join(f"'{c}'" for c in _COMPONENTS)

DISTRICT = f"""dh AS (
  SELECT file_id, site_id, year, delimiter, names, coalesce(list_position(names, 'Time'), 1) AS tp,
         coalesce(list_position(names, 'Total'), 0) AS totp,
         {_POS},
         list_filter([{_MISSING}], lambda c: NOT list_contains(names, c)) AS missing
  FROM mn WHERE layout = 'district'
),
dl AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, line FROM meter_lines WHERE line_no > 0 AND layout = 'district'),
dv AS (
  SELECT l.file_id, h.site_id, l.line_no, h.year, string_split(l.line, h.delimiter) AS v, h.names, h.tp, h.totp,
         {", ".join(f"h.p_{c.lower()}" for c in _COMPONENTS)}
  FROM dl l JOIN dh h USING (file_id) WHERE len(h.missing) = 0
),
dp AS (
  SELECT file_id, site_id, line_no, CAST(year AS INTEGER) AS year, {ts('v[tp]')} AS time,
         {", ".join(f"CASE WHEN p_{c.lower()} > 0 THEN {num(f'v[p_{c.lower()}]')} END AS {c.lower()}" for c in _COMPONENTS)},
         CASE WHEN totp > 0 THEN {num('v[totp]')} END AS total,
         map_from_entries(list_transform(
           list_filter(range(1, len(names) + 1), lambda i: lower(names[i]) NOT IN ({_KNOWN})
                       AND list_position(list_transform(names, lambda x: lower(x)), lower(names[i])) = i),
           lambda i: {{'k': lower(names[i]), 'v': {num('v[i]')}}})) AS extras
  FROM dv
),
district AS (
  SELECT file_id, site_id, line_no, time,
         {", ".join(f"CASE WHEN time >= make_timestamp(year, 6, 6, 0, 0, 0) THEN {c.lower()} / 1000 ELSE {c.lower()} END AS {c.lower()}" for c in _COMPONENTS)},
         CASE WHEN time >= make_timestamp(year, 6, 6, 0, 0, 0) THEN total / 1000 ELSE total END AS total,
         CASE WHEN time >= make_timestamp(year, 6, 6, 0, 0, 0) THEN map_from_entries(list_transform(map_entries(extras),
              lambda e: {{'k': e.key, 'v': e.value / 1000}})) ELSE extras END AS extras,
         year
  FROM dp
),
district_power AS (
  SELECT *, {" + ".join(f"coalesce({c.lower()}, 0)" for c in _COMPONENTS)} AS total_calc FROM district
)"""

UNITS = f"""uh AS (SELECT * FROM mn WHERE layout = 'units'),
ucols AS (
  SELECT file_id, year, i AS pos, names[i] AS name FROM uh, range(1, len(names) + 1) AS t(i)
  WHERE names[i] <> 'Time' AND list_position(names, names[i]) = i
),
ukept AS (
  SELECT file_id, pos,
         CASE WHEN year = 2021 THEN {whole('name', False)} ELSE {whole("split_part(name, '.', 1)", False)} END AS apartment,
         CASE WHEN year = 2021 THEN 0 ELSE {whole("split_part(name, '.', 2)", False)} END AS tariff
  FROM ucols WHERE year = 2021 OR len(string_split(name, '.')) = 2
),
ubad AS (SELECT DISTINCT file_id FROM ukept WHERE apartment IS NULL OR tariff IS NULL),
ul AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, line FROM meter_lines WHERE line_no > 0 AND layout = 'units'),
uv AS (
  SELECT l.file_id, h.site_id, l.line_no, h.year, string_split(l.line, h.delimiter) AS v,
         coalesce(list_position(h.names, 'Time'), 1) AS tp
  FROM ul l JOIN uh h USING (file_id) WHERE l.file_id NOT IN (SELECT file_id FROM ubad)
),
apartment_power AS (
  SELECT uv.file_id, uv.site_id, uv.line_no, {ts('v[tp]')} AS time, k.apartment, CAST(k.tariff AS INTEGER) AS tariff,
         {num('v[k.pos]')} / 1000 AS power_kw, CAST(uv.year AS INTEGER) AS year
  FROM uv JOIN ukept k ON uv.file_id = k.file_id
)"""

UNIQUE_APT = """ua AS (
  SELECT site_id, apartment, tariff, time, year, avg(power_kw) AS kw FROM apartment_power
  GROUP BY 1, 2, 3, 4, 5 HAVING avg(power_kw) IS NOT NULL
)"""

UNIQUE_DISTRICT = ("ud AS (SELECT site_id, file_id, time, "
                   + ", ".join(f"avg({c.lower()}) AS {c.lower()}" for c in _COMPONENTS)
                   + ", avg(total_calc) AS total_calc FROM district_power GROUP BY 1, 2, 3)")

DISTRICT_POWER_SQL = with_ctes(HEADERS, DISTRICT) + "SELECT * FROM district_power"

APARTMENT_POWER_SQL = with_ctes(HEADERS, UNITS) + "SELECT * FROM apartment_power"

METER_FILE_AUDIT_SQL = with_ctes(HEADERS, DISTRICT, UNITS) + """
SELECT m.file_id, m.site_id, m.layout, CAST(m.year AS INTEGER) AS year, m.delimiter, m.has_bom,
       CAST(len(m.names) AS INTEGER) AS header_fields, CAST(m.data_lines AS BIGINT) AS data_lines,
       CASE WHEN reason IS NOT NULL THEN 'rejected' ELSE 'ok' END AS status, reason
FROM (
  SELECT m.*, CASE WHEN m.layout = 'district' AND len(d.missing) > 0 THEN 'missing: ' || array_to_string(d.missing, ', ')
    WHEN m.layout = 'units' AND (m.file_id IN (SELECT file_id FROM ubad) OR m.file_id NOT IN (SELECT file_id FROM ukept)) THEN 'bad header'
    WHEN coalesce(m.data_lines, 0) = 0 THEN 'no data lines' END AS reason
  FROM mn m LEFT JOIN dh d USING (file_id)
) m
"""

APARTMENT_DAILY_ENERGY_SQL = with_ctes(HEADERS, UNITS, UNIQUE_APT) + """
, t AS (SELECT site_id, apartment, tariff, time, avg(kw) AS kw FROM ua GROUP BY 1, 2, 3, 4)
SELECT site_id, apartment, tariff, CAST(time AS DATE) AS day, count(*) AS readings, sum(kw * 0.25) AS energy_kwh
FROM t GROUP BY 1, 2, 3, 4
"""

APARTMENT_PEAK_DEMAND_SQL = with_ctes(HEADERS, UNITS, UNIQUE_APT) + """
, d AS (SELECT site_id, apartment, year, time, sum(kw) AS kw FROM ua GROUP BY 1, 2, 3, 4)
SELECT site_id, apartment, year, max(kw) AS peak_kw, arg_min(time, (-kw, time)) AS peak_time, avg(kw) AS mean_kw
FROM d GROUP BY 1, 2, 3
"""

# Readings of a time count once, whatever the year of the file they stand in.
_BY_YEAR = """ub AS (
  SELECT site_id, apartment, tariff, CAST(year(time) AS INTEGER) AS year, avg(power_kw) AS kw FROM apartment_power
  GROUP BY site_id, apartment, tariff, time HAVING avg(power_kw) IS NOT NULL
)"""

APARTMENT_TARIFF_SPLIT_SQL = with_ctes(HEADERS, UNITS, _BY_YEAR) + """
, e AS (SELECT site_id, apartment, year, tariff, sum(kw * 0.25) AS energy_kwh FROM ub GROUP BY 1, 2, 3, 4)
SELECT *, energy_kwh / NULLIF(sum(energy_kwh) OVER (PARTITION BY site_id, apartment, year), 0) AS share FROM e
"""

TOP_CONSUMING_APARTMENTS_SQL = with_ctes(HEADERS, UNITS, _BY_YEAR) + """
, e AS (SELECT site_id, year, apartment, sum(kw * 0.25) AS energy_kwh FROM ub GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id, year ORDER BY energy_kwh DESC, apartment) AS rank FROM e)
SELECT site_id, year, CAST(rank AS INTEGER) AS rank, apartment, energy_kwh FROM r WHERE rank <= 10
"""

SITE_LOAD_PROFILE_SQL = with_ctes(HEADERS, UNITS, UNIQUE_APT) + """
, s AS (SELECT site_id, time, sum(kw) AS kw FROM ua GROUP BY 1, 2)
SELECT site_id, CASE WHEN dayofweek(time) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(time) AS INTEGER) AS hour, avg(kw) AS mean_kw, count(*) AS times
FROM s GROUP BY 1, 2, 3
"""

DISTRICT_COMPONENT_SHARE_SQL = with_ctes(HEADERS, DISTRICT, UNIQUE_DISTRICT) + (
    ", long AS ("
    + " UNION ALL ".join(
        f"SELECT site_id, CAST(date_trunc('month', time) AS DATE) AS month, '{c.lower()}' AS component, {c.lower()} AS kw FROM ud"
        for c in _COMPONENTS
    )
    + """),
e AS (SELECT site_id, month, component, sum(kw * 0.25) AS energy_kwh FROM long GROUP BY 1, 2, 3)
SELECT *, energy_kwh / NULLIF(sum(energy_kwh) OVER (PARTITION BY site_id, month), 0) AS share FROM e
"""
)

DISTRICT_DAILY_ENERGY_SQL = with_ctes(HEADERS, DISTRICT, UNIQUE_DISTRICT) + """
, t AS (SELECT site_id, CAST(time AS DATE) AS day, time, count(*) AS n, sum(total_calc) AS kw FROM ud GROUP BY 1, 2, 3)
SELECT site_id, day, sum(n) AS rows, sum(kw * 0.25) AS energy_kwh, max(kw) AS peak_kw FROM t GROUP BY 1, 2
"""

UNIT_CHANGE_CHECK_SQL = with_ctes(HEADERS, DISTRICT) + (
    ", long AS ("
    + " UNION ALL ".join(
        f"SELECT file_id, site_id, year, time, '{c.lower()}' AS component, {c.lower()} AS kw FROM district_power"
        for c in _COMPONENTS
    )
    + """),
w AS (
  SELECT file_id, component, any_value(site_id) AS site_id, any_value(year) AS year,
    avg(kw) FILTER (WHERE time >= make_timestamp(year, 6, 6, 0, 0, 0) - INTERVAL 24 HOUR
                      AND time < make_timestamp(year, 6, 6, 0, 0, 0)) AS before_kw,
    avg(kw) FILTER (WHERE time >= make_timestamp(year, 6, 6, 0, 0, 0)
                      AND time < make_timestamp(year, 6, 6, 0, 0, 0) + INTERVAL 24 HOUR) AS after_kw
  FROM long GROUP BY 1, 2
)
SELECT file_id, component, site_id, year, before_kw, after_kw, after_kw / NULLIF(before_kw, 0) AS ratio
FROM w WHERE before_kw IS NOT NULL AND after_kw IS NOT NULL
"""
)

DISTRICT_TOTAL_CHECK_SQL = with_ctes(HEADERS, DISTRICT) + """
, p AS (
  SELECT file_id, line_no, time, total,
         total_calc + coalesce(list_sum(list_transform(map_values(extras), lambda x: coalesce(x, 0))), 0) AS parts
  FROM district_power WHERE total IS NOT NULL
)
SELECT file_id, line_no, time, total, parts, total - parts AS difference FROM p WHERE abs(total - parts) > 0.01
"""
