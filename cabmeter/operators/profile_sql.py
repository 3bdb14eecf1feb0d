"""SQL statements (DuckDB dialect) of what the profiling, feature and regression queries return.

Calendar fields are read in UTC (``AT TIME ZONE 'UTC'``) and durations from
whole epoch seconds, matching the Spark jobs. The test suite runs these over
views named after the tables and compares the Spark results with them.
"""

from cabmeter.operators.cleaning_sql import CLEANED_CTE
from cabmeter.schema import BILLING_COLUMNS, DIMENSION_COLUMNS, FEATURE_COLUMNS, TRIP_COLUMNS

TRIP_LIST = ", ".join(TRIP_COLUMNS)

DURATION = "(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0"
YEAR = "CAST(year(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER)"
MONTH = "CAST(month(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER)"

FEATURES_CTE = f"""
with_duration AS (SELECT *, {DURATION} AS duration_minutes FROM trips),
features AS (
  SELECT *,
         total_amount / NULLIF(trip_distance, 0) AS price_per_distance,
         duration_minutes / NULLIF(trip_distance, 0) AS minutes_per_distance,
         total_amount / NULLIF(duration_minutes, 0) AS price_per_minute,
         abs(DOLocationID - PULocationID) AS gap
  FROM with_duration
)"""

# Bucket index on the edges -inf, 0, 2.5, 5, 10, 20, 30, 40, 50, 100, 150, 250, +inf.
def _bucket(x: str) -> str:
    edges = [0, 2.5, 5, 10, 20, 30, 40, 50, 100, 150, 250]
    whens = " ".join(f"WHEN {x} < {e} THEN {i}" for i, e in enumerate(edges))
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN NULL {whens} ELSE 11 END"


LABELS = (
    "['below 0', 'between 0 and 2.5', 'between 2.5 and 5', 'between 5 and 10', 'between 10 and 20', "
    "'between 20 and 30', 'between 30 and 40', 'between 40 and 50', 'between 50 and 100', "
    "'between 100 and 150', 'between 150 and 250', 'over 250']"
)


def _label(split: str) -> str:
    return f"{LABELS}[{split} + 1]"


TOP_VALUE_BY_COUNT_SQL = f"""
WITH ym AS (SELECT {YEAR} AS y, {MONTH} AS m FROM trips),
ys AS (SELECT y AS value, count(*) AS c FROM ym GROUP BY y ORDER BY c DESC, y ASC NULLS FIRST LIMIT 1),
ms AS (SELECT m AS value, count(*) AS c FROM ym GROUP BY m ORDER BY c DESC, m ASC NULLS FIRST LIMIT 1)
SELECT 'year' AS "column", value, CAST(c AS BIGINT) AS count FROM ys
UNION ALL
SELECT 'month', value, CAST(c AS BIGINT) FROM ms"""

PROFILE_DISTINCT_EXACT_SQL = "SELECT " + ", ".join(
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS {c}_count" for c in TRIP_COLUMNS
) + " FROM trips"

PROFILE_NULLS_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}_nulls" for c in TRIP_COLUMNS
) + " FROM trips"


def _describe(columns, source: str, cte: str = "") -> str:
    parts = [
        f"SELECT '{c}' AS \"column\", CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
        f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {source}"
        for c in columns
    ]
    return (f"WITH {cte} " if cte else "") + "\nUNION ALL\n".join(parts)


DESCRIBE_DIMENSIONS_SQL = _describe(DIMENSION_COLUMNS, "trips")
DESCRIBE_BILLING_SQL = _describe(BILLING_COLUMNS, "trips")
DESCRIBE_TRIP_FEATURES_SQL = _describe(FEATURE_COLUMNS, "features", FEATURES_CTE)

EVENT_RATE_HOURLY_CTE = """
hourly AS (
  SELECT CAST(dayofyear(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS day,
         CAST(hour(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS hour,
         CAST(count(*) AS BIGINT) AS count,
         count(*) / 3600.0 AS events_per_sec
  FROM trips GROUP BY ALL
)"""

EVENT_RATE_HOURLY_SQL = f"WITH {EVENT_RATE_HOURLY_CTE} SELECT * FROM hourly"

EVENT_RATE_SUMMARY_SQL = f"""WITH {EVENT_RATE_HOURLY_CTE}
SELECT CAST(count(*) AS BIGINT) AS count, avg(events_per_sec) AS mean, stddev_samp(events_per_sec) AS stddev,
       min(events_per_sec) AS min, max(events_per_sec) AS max
FROM hourly"""

ROUTE_STATS_CTE = f"""
valid_any_fare AS (
  SELECT *, {DURATION} AS duration_minutes FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND {DURATION} > 0
),
route_stats AS (
  SELECT PULocationID, DOLocationID,
         avg(trip_distance) AS avg_trip_distance, max(trip_distance) AS max_trip_distance,
         avg(total_amount) AS avg_total_amount, max(total_amount) AS max_total_amount,
         avg(duration_minutes) AS avg_duration_minutes, max(duration_minutes) AS max_duration_minutes,
         CAST(count(*) AS BIGINT) AS count
  FROM valid_any_fare GROUP BY PULocationID, DOLocationID
  HAVING count(*) > 10
)"""

ROUTE_STATS_SQL = f"WITH {ROUTE_STATS_CTE} SELECT * FROM route_stats"

TOP_ROUTES_BY_AVG_SQL = f"""WITH {ROUTE_STATS_CTE}
SELECT * FROM route_stats
ORDER BY avg_total_amount DESC, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST LIMIT 50"""

TOP_ROUTES_BY_MAX_SQL = f"""WITH {ROUTE_STATS_CTE}
SELECT * FROM route_stats
ORDER BY max_total_amount DESC, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST LIMIT 50"""


def _pearson(x: str, y: str) -> str:
    ok = f"{x} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({x}) AND NOT isnan({y})"
    return (
        f"regr_sxy(CASE WHEN {ok} THEN {y} END, CASE WHEN {ok} THEN {x} END) / "
        f"NULLIF(sqrt(regr_sxx(CASE WHEN {ok} THEN {y} END, CASE WHEN {ok} THEN {x} END) * "
        f"regr_syy(CASE WHEN {ok} THEN {y} END, CASE WHEN {ok} THEN {x} END)), 0)"
    )


FEATURE_CORRELATIONS_SQL = f"""WITH {FEATURES_CTE}
SELECT {_pearson('CAST(gap AS DOUBLE)', 'trip_distance')} AS corr_gap_distance,
       {_pearson('trip_distance', 'duration_minutes')} AS corr_distance_duration,
       {_pearson('trip_distance', 'total_amount')} AS corr_distance_total,
       {_pearson('duration_minutes', 'total_amount')} AS corr_duration_total
FROM features"""


def _fit(x: str = "trip_distance", y: str = "total_amount") -> str:
    ok = f"{x} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({x}) AND NOT isnan({y})"
    px, py = f"CASE WHEN {ok} THEN {x} END", f"CASE WHEN {ok} THEN {y} END"
    beta = f"(regr_sxy({py}, {px}) / NULLIF(regr_sxx({py}, {px}), 0))"
    return (
        f"CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) AS n, "
        f"regr_avgy({py}, {px}) - {beta} * regr_avgx({py}, {px}) AS alpha, {beta} AS beta"
    )


PRICE_FIT_SQL = f"SELECT {_fit()} FROM trips"

PRICE_FIT_COMPARE_SQL = f"""WITH {CLEANED_CTE}
SELECT 'raw' AS stage, {_fit()} FROM trips
UNION ALL
SELECT 'cleaned', {_fit()} FROM cleaned"""

PRICE_FIT_BY_ROUTE_SQL = f"""WITH {CLEANED_CTE}
SELECT PULocationID, DOLocationID, {_fit()} FROM cleaned
GROUP BY PULocationID, DOLocationID HAVING count(*) > 10"""

DERIVE_YEAR_MONTH_SQL = f"SELECT {TRIP_LIST}, {YEAR} AS year, {MONTH} AS month FROM trips"

TRIP_DURATION_SQL = f"SELECT {TRIP_LIST}, {DURATION} AS duration_minutes FROM trips"

TRIP_RATIOS_SQL = f"""WITH {FEATURES_CTE}
SELECT {TRIP_LIST}, duration_minutes, price_per_distance, minutes_per_distance, price_per_minute FROM features"""

ZONE_ID_GAP_SQL = f"SELECT {TRIP_LIST}, CAST(abs(DOLocationID - PULocationID) AS INTEGER) AS DOLocationID_PULocationID_distance FROM trips"

VALID_TRIPS_SQL = f"""SELECT {TRIP_LIST}, {DURATION} AS duration_minutes FROM trips
WHERE trip_distance > 0 AND total_amount > 0 AND fare_amount > 0 AND {DURATION} > 0"""

BUCKETIZE_SQL = f"""WITH b AS (SELECT {TRIP_LIST}, {_bucket('trip_distance')} AS split FROM trips)
SELECT *, {_label('split')} AS label FROM b"""

DISTANCE_HISTOGRAM_SQL = f"""WITH b AS (SELECT {_bucket('trip_distance')} AS split FROM trips),
c AS (SELECT split, CAST(count(*) AS BIGINT) AS count FROM b GROUP BY split)
SELECT split, count, {_label('split')} AS trip_distance, round(count / sum(count) OVER (), 6) AS percent FROM c"""

OUTLIER_REPORT_SQL = f"""WITH {CLEANED_CTE},
staged AS (
  SELECT 'raw' AS stage, trip_distance, total_amount FROM trips
  UNION ALL SELECT 'cleaned', trip_distance, total_amount FROM cleaned
),
long AS (
  SELECT stage, 'trip_distance' AS measure, trip_distance AS value FROM staged
  UNION ALL SELECT stage, 'total_amount', total_amount FROM staged
),
c AS (
  SELECT stage, measure, {_bucket('value')} AS split, CAST(count(*) AS BIGINT) AS count
  FROM long GROUP BY ALL
)
SELECT stage, measure, split, {_label('split')} AS label, count,
       round(count / sum(count) OVER (PARTITION BY stage, measure), 6) AS percent
FROM c"""

YEAR_MONTH_CTE = f"""
ym AS (SELECT {TRIP_LIST}, {YEAR} AS year, {MONTH} AS month FROM trips),
top_year AS (SELECT year FROM ym GROUP BY year ORDER BY count(*) DESC, year ASC NULLS FIRST LIMIT 1),
top_month AS (SELECT month FROM ym GROUP BY month ORDER BY count(*) DESC, month ASC NULLS FIRST LIMIT 1)"""

DOMINANT_MONTH_FILTER_SQL = f"""WITH {YEAR_MONTH_CTE}
SELECT * FROM ym WHERE year = (SELECT year FROM top_year) AND month = (SELECT month FROM top_month)"""

STRAY_MONTH_ROWS_SQL = f"""WITH {YEAR_MONTH_CTE}
SELECT * FROM ym
WHERE NOT coalesce(year = (SELECT year FROM top_year) AND month = (SELECT month FROM top_month), false)"""

DOMINANT_MONTH_JOINT_SQL = f"""WITH {YEAR_MONTH_CTE},
top_pair AS (
  SELECT year, month FROM ym WHERE year IS NOT NULL AND month IS NOT NULL
  GROUP BY year, month ORDER BY count(*) DESC, year, month LIMIT 1
)
SELECT ym.* FROM ym JOIN top_pair USING (year, month)"""

WRITE_CLEANED_TRIPS_SQL = f"""WITH {CLEANED_CTE}
SELECT *, {YEAR} AS year, {MONTH} AS month FROM cleaned"""

LEGACY_GPS_GAPS_SQL = """
SELECT CAST(hour(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS trips,
       count(*) FILTER (WHERE (pickup_longitude = 0 AND pickup_latitude = 0)
                           OR (dropoff_longitude = 0 AND dropoff_latitude = 0)) AS gap_trips,
       gap_trips / count(*) AS gap_share
FROM trips_legacy WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1"""

ZONE_BALANCE_HOURLY_SQL = f"""WITH kept AS ({DOMINANT_MONTH_FILTER_SQL}),
moves AS (
  SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS dep, 0 AS arr FROM kept
  UNION ALL SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM kept
),
hours AS (
  SELECT zone, hour_start, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
  FROM moves GROUP BY ALL
)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY zone ORDER BY hour_start NULLS FIRST) AS BIGINT) AS balance
FROM hours"""
