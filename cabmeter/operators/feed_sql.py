"""SQL statements (DuckDB dialect) of what the feed parsing and ingest queries return.

Over views ``feed_files`` and ``feed_lines``; a URL's content is its lines.
"""

from cabmeter.schema import TRIP_FIELDS, TRIP_COLUMNS
from pyspark.sql import types as T

_INT = r"[+-]?[0-9]+"
_DOUBLE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _field(i: int) -> str:
    return f"""regexp_replace(f[{i}], '^"(.*)"$', '\\1')"""


def _typed(i: int, dtype) -> str:
    x = _field(i)
    if isinstance(dtype, T.IntegerType):
        return f"CASE WHEN regexp_full_match({x}, '{_INT}') THEN TRY_CAST({x} AS INTEGER) END"
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN regexp_full_match({x}, '{_DOUBLE}') THEN TRY_CAST({x} AS DOUBLE) END"
    if isinstance(dtype, T.TimestampType):
        return f"CASE WHEN regexp_full_match({x}, '{_TS}') THEN timezone('UTC', try_strptime({x}, '%Y-%m-%d %H:%M:%S')) END"
    return x


_TYPED = ",\n         ".join(
    f"CASE WHEN {_field(i + 1)} = '' THEN NULL ELSE {_typed(i + 1, t)} END AS {n}" for i, (n, t) in enumerate(TRIP_FIELDS)
)
_BAD = " OR ".join(f"({_field(i + 1)} <> '' AND {n} IS NULL)" for i, (n, _) in enumerate(TRIP_FIELDS))

PARSED_CTE = f"""
l AS (SELECT url, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM feed_lines),
h AS (SELECT url, t AS header FROM l WHERE line_no = 1),
s AS (SELECT l.*, h.header, string_split(l.t, ',') AS f FROM l LEFT JOIN h USING (url)),
typed AS (
  SELECT url, line_no, line, t, header, f,
         {_TYPED}
  FROM s
),
parsed AS (
  SELECT *,
         CASE WHEN line_no = 1 THEN 'header_row'
              WHEN regexp_full_match(t, '\\s*') THEN 'blank'
              WHEN t = header THEN 'header'
              WHEN len(f) <> {len(TRIP_FIELDS)} THEN 'field_count'
              WHEN {_BAD} THEN 'bad_value'
         END AS reason
  FROM typed
)"""

TRIP_LIST = ", ".join(TRIP_COLUMNS)

QUARANTINE_BAD_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT url, line_no, line, reason FROM parsed WHERE reason IS NOT NULL AND reason <> 'header_row'"""

SCAN_CSV_URL_SQL = f"""WITH {PARSED_CTE},
listed AS (SELECT DISTINCT url FROM feed_files)
SELECT url, {TRIP_LIST} FROM parsed WHERE reason IS NULL AND url IN (SELECT url FROM listed)"""

SCAN_CSV_SQL = f"""WITH {PARSED_CTE}
SELECT {TRIP_LIST} FROM parsed WHERE reason IS NULL"""

INGEST_CSV_FEED_SQL = f"""WITH {PARSED_CTE},
listed AS (SELECT DISTINCT url FROM feed_files WHERE lower(file_format) = 'csv'),
rec AS (
  SELECT url, {TRIP_LIST},
         CAST(year(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS month
  FROM parsed WHERE reason IS NULL AND url IN (SELECT url FROM listed)
),
yc AS (SELECT url, year, count(*) AS c FROM rec GROUP BY ALL),
mc AS (SELECT url, month, count(*) AS c FROM rec GROUP BY ALL),
ty AS (SELECT url, year FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY c DESC, year ASC NULLS FIRST) AS r FROM yc) WHERE r = 1),
tm AS (SELECT url, month FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY c DESC, month ASC NULLS FIRST) AS r FROM mc) WHERE r = 1)
SELECT {TRIP_LIST}, rec.year, rec.month
FROM rec JOIN ty ON ty.url = rec.url JOIN tm ON tm.url = rec.url
WHERE rec.year = ty.year AND rec.month = tm.month"""

FEED_FETCH_REPORT_SQL = """
WITH listed AS (SELECT DISTINCT url FROM feed_files),
n AS (SELECT url, count(line) AS lines FROM feed_lines GROUP BY url)
SELECT listed.url, CAST(coalesce(n.lines, 0) AS BIGINT) AS lines,
       CASE WHEN coalesce(n.lines, 0) > 0 THEN 'ok' ELSE 'failed' END AS status
FROM listed LEFT JOIN n USING (url)"""

FEED_MONTH_CHECK_SQL = f"""WITH {PARSED_CTE},
rec AS (
  SELECT url, year(tpep_pickup_datetime AT TIME ZONE 'UTC') AS y, month(tpep_pickup_datetime AT TIME ZONE 'UTC') AS m
  FROM parsed WHERE reason IS NULL
),
years AS (SELECT url, y, row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, y NULLS FIRST) AS i FROM rec GROUP BY url, y),
months AS (SELECT url, m, row_number() OVER (PARTITION BY url ORDER BY count(*) DESC, m NULLS FIRST) AS i FROM rec GROUP BY url, m),
found AS (
  SELECT rec.url, printf('%04d-%02d', any_value(years.y), any_value(months.m)) AS found_month, count(*) AS records,
         count(*) FILTER (WHERE (rec.y = years.y AND rec.m = months.m) IS NOT TRUE) AS stray_records
  FROM rec JOIN years ON years.url = rec.url AND years.i = 1 JOIN months ON months.url = rec.url AND months.i = 1
  GROUP BY rec.url
)
SELECT file_id, url, service_month, found_month, coalesce(records, 0) AS records, coalesce(stray_records, 0) AS stray_records,
       CASE WHEN records IS NULL THEN 'empty' WHEN service_month IS NULL THEN 'unclaimed'
            WHEN service_month = found_month THEN 'match' ELSE 'mismatch' END AS status
FROM feed_files LEFT JOIN found USING (url) WHERE lower(file_format) = 'csv'"""
