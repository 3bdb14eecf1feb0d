"""SQL statements (DuckDB dialect) of what the traffic jobs return, over views named after the tables."""

from cabmeter.operators.profile_sql import DOMINANT_MONTH_FILTER_SQL

NEXT_PICKUP_WAIT_SQL = f"""WITH kept AS ({DOMINANT_MONTH_FILTER_SQL}),
starts AS (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS t FROM kept),
ends AS (SELECT DOLocationID AS zone, tpep_dropoff_datetime AS t FROM kept WHERE tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT e.zone, e.t AS tpep_dropoff_datetime, s.t AS next_pickup_datetime, epoch_us(s.t - e.t) / 60000000.0 AS wait_minutes
FROM ends e ASOF LEFT JOIN starts s ON e.zone = s.zone AND s.t >= e.t"""

TRIPS_UNDER_WAY_SQL = """WITH good AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
changes AS (SELECT a AS t, 1 AS n FROM good UNION ALL SELECT b, -1 FROM good),
spanned AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('day', a), date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS t FROM good
),
moments AS (SELECT t, sum(n) AS n FROM (FROM changes UNION ALL SELECT t, 0 FROM spanned) GROUP BY t),
counts AS (SELECT t, sum(n) OVER (ORDER BY t) AS n FROM moments),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date_trunc('day', t) ORDER BY n DESC, t) AS place FROM counts)
SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS day, CAST(n AS BIGINT) AS peak, t AS peak_start FROM ranked WHERE place = 1 AND n > 0"""

NEAR_DOUBLE_TRIPS_SQL = """WITH kept AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         row_number() OVER () AS i, CAST(round(trip_distance * 100) AS BIGINT) AS miles
  FROM trips
)
SELECT a.tpep_pickup_datetime, a.tpep_dropoff_datetime, a.PULocationID, a.DOLocationID, a.trip_distance, count(*) AS near_doubles
FROM kept a JOIN kept b ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID AND a.i <> b.i
  AND abs(epoch_us(a.tpep_pickup_datetime - b.tpep_pickup_datetime)) <= 60000000
  AND abs(epoch_us(a.tpep_dropoff_datetime - b.tpep_dropoff_datetime)) <= 60000000
  AND abs(a.miles - b.miles) <= 10
GROUP BY a.i, 1, 2, 3, 4, 5"""

LEGACY_HOTSPOTS_SQL = """WITH RECURSIVE cells AS (
  SELECT CAST(floor(CAST(pickup_longitude AS DECIMAL(18, 8)) * 200) AS INTEGER) AS cx, CAST(floor(CAST(pickup_latitude AS DECIMAL(18, 8)) * 200) AS INTEGER) AS cy,
         count(*) AS n, sum(CAST(pickup_longitude AS DECIMAL(18, 8))) AS lon, sum(CAST(pickup_latitude AS DECIMAL(18, 8))) AS lat
  FROM trips_legacy WHERE pickup_longitude <> 0 OR pickup_latitude <> 0 GROUP BY ALL
),
dense AS (SELECT * FROM cells WHERE n * 500 >= (SELECT sum(n) FROM cells)),
reached(cx, cy, x, y) AS (
  SELECT cx, cy, cx, cy FROM dense
  UNION SELECT d.cx, d.cy, r.x, r.y FROM reached r JOIN dense d ON abs(d.cx - r.cx) <= 1 AND abs(d.cy - r.cy) <= 1
),
named AS (SELECT cx, cy, min((x, y)) AS first FROM reached GROUP BY cx, cy)
SELECT first[1] AS x, first[2] AS y, count(*) AS cells, CAST(sum(n) AS BIGINT) AS pickups, CAST(sum(lon) AS DOUBLE) / sum(n) AS longitude, CAST(sum(lat) AS DOUBLE) / sum(n) AS latitude
FROM named JOIN dense USING (cx, cy) GROUP BY first"""

YEAR, MONTH = ("CAST({}(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER)".format(part) for part in ("year", "month"))


def _dominant_month(table: str) -> str:
    """The rows of a trip table of either layout in its most frequent year and month."""
    top = "(SELECT {0} FROM {1} GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS FIRST LIMIT 1)"
    return f"""SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount, fare_amount
  FROM {table} WHERE {YEAR} = {top.format(YEAR, table)} AND {MONTH} = {top.format(MONTH, table)}"""


YEAR_COMPARISON_SQL = f"""WITH months AS (
  {_dominant_month("trips")}
  UNION ALL {_dominant_month("trips_legacy")}
),
rated AS (
  SELECT {YEAR} AS year, CAST(hour(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0 AS minutes, trip_distance, total_amount
  FROM months WHERE trip_distance > 0 AND total_amount > 0 AND fare_amount > 0
)
SELECT year, hour, count(*) AS trips, quantile_disc(minutes / trip_distance, 0.5) AS minutes_per_distance, quantile_disc(total_amount / trip_distance, 0.5) AS price_per_distance
FROM rated WHERE minutes > 0 GROUP BY year, hour"""


ZONE_SPELLS_SQL = """WITH marked AS (
  SELECT PULocationID AS zone, tpep_pickup_datetime AS t,
         coalesce(t - lag(t) OVER (PARTITION BY zone ORDER BY t) >= INTERVAL 15 MINUTE, true) AS begins
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL
),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY zone ORDER BY t ROWS UNBOUNDED PRECEDING) AS spell FROM marked)
SELECT zone, min(t) AS spell_start, max(t) AS spell_end, count(*) AS pickups FROM numbered GROUP BY zone, spell"""

UNIQUE_TRIPS_SQL = "SELECT DISTINCT * FROM trips"
