"""SQL statements (DuckDB dialect) of what the cleaning and route queries return.

They restate each query's definition row by row, with window ranks instead of
distributed quantiles, over views named after the tables (``trips``). The test
suite runs them in DuckDB and compares the Spark jobs' results with them.
"""

# Valid trips with the cleaning features: distance, total, fare and duration
# above zero; duration from whole epoch seconds.
VALID_FEATURES_CTE = """
durations AS (
  SELECT *,
         (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0 AS duration_minutes
  FROM trips
  WHERE trip_distance > 0 AND total_amount > 0 AND fare_amount > 0
),
valid AS (
  SELECT *,
         duration_minutes / trip_distance AS minutes_per_distance,
         total_amount / trip_distance AS price_per_distance
  FROM durations
  WHERE duration_minutes > 0
)"""

# Discrete quartiles (ranks ceil(n/4) and ceil(3n/4)) and fences per route and
# per whole table.
FENCES_CTE = """
stacked AS (
  SELECT 'route' AS scope, 'minutes_per_distance' AS feature, PULocationID AS pu, DOLocationID AS dl,
         minutes_per_distance AS value FROM valid
  UNION ALL SELECT 'route', 'price_per_distance', PULocationID, DOLocationID, price_per_distance FROM valid
  UNION ALL SELECT 'route', 'trip_distance', PULocationID, DOLocationID, trip_distance FROM valid
  UNION ALL SELECT 'all', 'minutes_per_distance', NULL, NULL, minutes_per_distance FROM valid
  UNION ALL SELECT 'all', 'price_per_distance', NULL, NULL, price_per_distance FROM valid
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY scope, feature, pu, dl ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY scope, feature, pu, dl) AS n
  FROM stacked WHERE value IS NOT NULL
),
quartiles AS (
  SELECT scope, feature, pu, dl, max(n) AS n,
         max(value) FILTER (WHERE rn = ceil(0.25 * n)) AS q1,
         max(value) FILTER (WHERE rn = ceil(0.75 * n)) AS q3
  FROM ranked GROUP BY ALL
),
fences AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles
)"""

FLAGS_CTE = """
flagged AS (
  SELECT v.*,
         v.minutes_per_distance < rm.low OR v.minutes_per_distance > rm.high AS grp_minutes_per_distance_out,
         v.price_per_distance < rp.low OR v.price_per_distance > rp.high AS grp_price_per_distance_out,
         v.trip_distance < rd.low OR v.trip_distance > rd.high AS grp_trip_distance_out,
         v.minutes_per_distance < gm.low OR v.minutes_per_distance > gm.high AS minutes_per_distance_out,
         v.price_per_distance < gp.low OR v.price_per_distance > gp.high AS price_per_distance_out
  FROM valid v
  LEFT JOIN fences rm ON rm.scope = 'route' AND rm.feature = 'minutes_per_distance'
       AND rm.pu IS NOT DISTINCT FROM v.PULocationID AND rm.dl IS NOT DISTINCT FROM v.DOLocationID
  LEFT JOIN fences rp ON rp.scope = 'route' AND rp.feature = 'price_per_distance'
       AND rp.pu IS NOT DISTINCT FROM v.PULocationID AND rp.dl IS NOT DISTINCT FROM v.DOLocationID
  LEFT JOIN fences rd ON rd.scope = 'route' AND rd.feature = 'trip_distance'
       AND rd.pu IS NOT DISTINCT FROM v.PULocationID AND rd.dl IS NOT DISTINCT FROM v.DOLocationID
  LEFT JOIN fences gm ON gm.scope = 'all' AND gm.feature = 'minutes_per_distance'
  LEFT JOIN fences gp ON gp.scope = 'all' AND gp.feature = 'price_per_distance'
),
cleaned AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
  FROM flagged
  WHERE NOT grp_minutes_per_distance_out AND NOT grp_price_per_distance_out AND NOT grp_trip_distance_out
    AND NOT minutes_per_distance_out AND NOT price_per_distance_out
)"""

CLEANED_CTE = ",".join([VALID_FEATURES_CTE, FENCES_CTE, FLAGS_CTE])

ROUTE_MAX_CTE = """
route_max AS (
  SELECT PULocationID, DOLocationID, max(total_amount) AS total_amount
  FROM cleaned GROUP BY PULocationID, DOLocationID
  HAVING count(total_amount) > 2
)"""

REMOVE_OUTLIERS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

ROUTE_FENCES_SQL = f"""WITH {VALID_FEATURES_CTE}, {FENCES_CTE}
SELECT CAST(pu AS INTEGER) AS PULocationID, CAST(dl AS INTEGER) AS DOLocationID, feature,
       CAST(n AS BIGINT) AS n, q1, q3, low, high
FROM fences WHERE scope = 'route'"""

GLOBAL_FENCES_SQL = f"""WITH {VALID_FEATURES_CTE}, {FENCES_CTE}
SELECT feature, CAST(n AS BIGINT) AS n, q1, q3, low, high FROM fences WHERE scope = 'all'"""

OUTLIER_FLAG_GROUPED_SQL = f"""WITH {VALID_FEATURES_CTE}, {FENCES_CTE}, {FLAGS_CTE}
SELECT * EXCLUDE (minutes_per_distance_out, price_per_distance_out) FROM flagged"""

OUTLIER_FLAG_GLOBAL_SQL = f"""WITH {VALID_FEATURES_CTE}, {FENCES_CTE}, {FLAGS_CTE}
SELECT * EXCLUDE (grp_minutes_per_distance_out, grp_price_per_distance_out, grp_trip_distance_out) FROM flagged"""

ROUTE_MAX_AMOUNT_SQL = f"WITH {CLEANED_CTE}, {ROUTE_MAX_CTE} SELECT * FROM route_max"

TRIP_TOP_SQL = f"""WITH {CLEANED_CTE}, {ROUTE_MAX_CTE}
SELECT * FROM route_max
ORDER BY total_amount DESC, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST
LIMIT 10"""

ROUTE_OUTLIER_SHARE_SQL = f"""WITH {VALID_FEATURES_CTE}, {FENCES_CTE}, {FLAGS_CTE}
SELECT PULocationID, DOLocationID, count(*) AS valid_trips,
       count(*) FILTER (WHERE grp_minutes_per_distance_out) AS grp_minutes_per_distance_out,
       count(*) FILTER (WHERE grp_price_per_distance_out) AS grp_price_per_distance_out,
       count(*) FILTER (WHERE grp_trip_distance_out) AS grp_trip_distance_out,
       count(*) FILTER (WHERE f.minutes_per_distance_out) AS minutes_per_distance_out,
       count(*) FILTER (WHERE f.price_per_distance_out) AS price_per_distance_out,
       count(*) FILTER (WHERE NOT (grp_minutes_per_distance_out OR grp_price_per_distance_out OR grp_trip_distance_out
                                   OR f.minutes_per_distance_out OR f.price_per_distance_out)) / count(*) AS kept_share
FROM flagged f GROUP BY PULocationID, DOLocationID"""

CLEANING_SUMMARY_SQL = f"""WITH {CLEANED_CTE}, {ROUTE_MAX_CTE}
SELECT (SELECT count(*) FROM trips) AS raw_rows,
       (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(*) FROM cleaned) AS kept_rows,
       (SELECT count(*) FROM (SELECT DISTINCT PULocationID, DOLocationID FROM cleaned)) AS kept_routes,
       (SELECT count(*) FROM route_max) AS qualifying_routes"""

NEIGHBOURHOOD_CTE = """
cells AS (
  SELECT r.PULocationID + i AS PULocationID, r.DOLocationID + j AS DOLocationID, r.total_amount
  FROM route_max r, (VALUES (-1), (0), (1)) AS a(i), (VALUES (-1), (0), (1)) AS b(j)
),
cell_max AS (
  SELECT PULocationID, DOLocationID, max(total_amount) AS neighbourhood_total_amount
  FROM cells GROUP BY PULocationID, DOLocationID
),
joined AS (
  SELECT r.PULocationID, r.DOLocationID, c.neighbourhood_total_amount, r.total_amount
  FROM route_max r LEFT JOIN cell_max c
    ON c.PULocationID = r.PULocationID AND c.DOLocationID = r.DOLocationID
)"""

EXPAND_NEIGHBOURHOOD_SQL = f"""WITH {CLEANED_CTE}, {ROUTE_MAX_CTE}, {NEIGHBOURHOOD_CTE}
SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID, total_amount
FROM cells"""

NEIGHBOURHOOD_MAX_SQL = f"""WITH {CLEANED_CTE}, {ROUTE_MAX_CTE}, {NEIGHBOURHOOD_CTE}
SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
       neighbourhood_total_amount
FROM cell_max"""

NEIGHBOURHOOD_JOIN_SQL = f"""WITH {CLEANED_CTE}, {ROUTE_MAX_CTE}, {NEIGHBOURHOOD_CTE}
SELECT * FROM joined"""

NEIGHBOURHOOD_TOP_SQL = f"""WITH {CLEANED_CTE}, {ROUTE_MAX_CTE}, {NEIGHBOURHOOD_CTE}
SELECT * FROM joined
ORDER BY neighbourhood_total_amount DESC NULLS LAST, total_amount DESC,
         PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST
LIMIT 10"""
