"""Record layouts of yellow-taxi trip data."""

from pyspark.sql import types as T

# The 18 columns of a trip record, in file order, with their types.
TRIP_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]

# The older record layout: coordinates instead of zone IDs, no congestion surcharge.
LEGACY_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("RateCodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]
LEGACY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEGACY_FIELDS])
LEGACY_COLUMNS = [n for n, _ in LEGACY_FIELDS]
COORDINATE_COLUMNS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# A route is the ordered pair (pickup zone, drop-off zone).
ROUTE = ["PULocationID", "DOLocationID"]

# Column groups profiled by the metrics report.
DIMENSION_COLUMNS = ["VendorID", "PULocationID", "DOLocationID", "passenger_count", "payment_type"]
BILLING_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "total_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
]
FEATURE_COLUMNS = [
    "trip_distance",
    "duration_minutes",
    "price_per_distance",
    "minutes_per_distance",
    "price_per_minute",
]

PARTITION_COLUMNS = ["year", "month"]
