"""Row-level trip features and validity filters.

All functions are narrow transformations: no shuffle, and filters on plain
columns reach the Parquet/ORC scan as pushed predicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.numeric import bucket_index, bucket_label, ratio
from cabmeter.functions.time import duration_minutes, utc_month, utc_year
from cabmeter.schema import DROPOFF, PICKUP


def with_year_month(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Adds ``year`` and ``month`` of the pickup, in UTC (NULL for a NULL pickup)."""
    return df.withColumn("year", utc_year(ts)).withColumn("month", utc_month(ts))


def with_duration(df: DataFrame) -> DataFrame:
    """Adds ``duration_minutes``: (drop-off - pickup) in whole seconds / 60."""
    return df.withColumn("duration_minutes", duration_minutes(PICKUP, DROPOFF))


def with_ratios(df: DataFrame) -> DataFrame:
    """Adds duration and the three ratios; a ratio is NULL when its divisor is zero."""
    if "duration_minutes" not in df.columns:
        df = with_duration(df)
    return (
        df.withColumn("price_per_distance", ratio("total_amount", "trip_distance"))
        .withColumn("minutes_per_distance", ratio("duration_minutes", "trip_distance"))
        .withColumn("price_per_minute", ratio("total_amount", "duration_minutes"))
    )


def with_zone_gap(df: DataFrame) -> DataFrame:
    """Adds the absolute zone-ID difference (ID arithmetic, not geography)."""
    return df.withColumn(
        "DOLocationID_PULocationID_distance", F.abs(F.col("DOLocationID") - F.col("PULocationID"))
    )


def valid_trips(df: DataFrame, require_fare: bool = True) -> DataFrame:
    """Keeps trips with distance, total and duration above zero (and fare, if asked).

    Adds ``duration_minutes``. NULL fails every test; NaN compares above every
    number and passes. Cleaning requires a positive fare, route statistics do not.
    """
    cond = (F.col("trip_distance") > 0) & (F.col("total_amount") > 0)
    if require_fare:
        cond = cond & (F.col("fare_amount") > 0)
    return with_duration(df.where(cond)).where(F.col("duration_minutes") > 0)


def with_distance_bucket(df: DataFrame, column: str = "trip_distance") -> DataFrame:
    """Adds ``split`` (bucket number 0-11) and ``label`` for a measure."""
    return df.withColumn("split", bucket_index(column)).withColumn("label", bucket_label(F.col("split")))
