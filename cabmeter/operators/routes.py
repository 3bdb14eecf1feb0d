"""Route aggregates and route rankings.

Every aggregate here is a ``groupBy`` on the route with partial (map-side)
aggregation, so a hot route costs one partial row per input partition before
the shuffle. Rankings are top-k (``TakeOrderedAndProject``), never a full sort,
and every ranking ends with the route so ties break deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.operators.features import valid_trips
from cabmeter.operators.outliers import remove_outliers
from cabmeter.schema import PARTITION_COLUMNS, ROUTE

def route_order():
    """Route ascending, NULL zones first: the final tie-break of every ranking."""
    return [F.col("PULocationID").asc_nulls_first(), F.col("DOLocationID").asc_nulls_first()]


def route_max_amount(cleaned: DataFrame, min_trips: int = 2) -> DataFrame:
    """Largest total per route, for routes with more than ``min_trips`` non-null totals.

    Columns: PULocationID, DOLocationID, total_amount (a maximum, not a sum).
    """
    return (
        cleaned.groupBy(*ROUTE)
        .agg(F.max("total_amount").alias("total_amount"), F.count("total_amount").alias("_n"))
        .where(F.col("_n") > min_trips)
        .select(*ROUTE, "total_amount")
    )


def rank_by_total(routes: DataFrame, k: int | None = 10) -> DataFrame:
    """Routes by total_amount descending, then route ascending (NULL first); top ``k``."""
    ranked = routes.orderBy(F.col("total_amount").desc_nulls_last(), *route_order())
    return ranked.limit(k) if k is not None else ranked


def trip_top(trips: DataFrame, k: int = 10, accuracy: int | None = None) -> DataFrame:
    """The ``k`` routes with the highest single cleaned total (routes with more than 2 trips)."""
    return rank_by_total(route_max_amount(remove_outliers(trips, accuracy=accuracy)), k)


def monthly_route_top(trips: DataFrame, k: int = 10, min_trips: int = 2) -> DataFrame:
    """The ``trip_top`` of every (year, month) of a trip table, each month cleaned on its own.

    Columns: year, month, rank (from 1), the route and its highest total. A month's
    rows depend on no other month, so loading another file leaves them as they are.
    """
    month = Window.partitionBy(*PARTITION_COLUMNS).orderBy(F.col("total_amount").desc_nulls_last(), *route_order())
    return (
        remove_outliers(trips, by=PARTITION_COLUMNS)
        .groupBy(*PARTITION_COLUMNS, *ROUTE)
        .agg(F.max("total_amount").alias("total_amount"), F.count("total_amount").alias("_n"))
        .where(F.col("_n") > min_trips)
        .withColumn("rank", F.row_number().over(month))
        .where(F.col("rank") <= k)
        .select(*PARTITION_COLUMNS, "rank", *ROUTE, "total_amount")
    )


def route_stats(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Per route of valid trips (no fare test): mean and max of distance, total and
    duration, and the trip count; routes with more than ``min_trips`` trips.
    """
    v = valid_trips(trips, require_fare=False)
    return (
        v.groupBy(*ROUTE)
        .agg(
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.max("trip_distance").alias("max_trip_distance"),
            F.avg("total_amount").alias("avg_total_amount"),
            F.max("total_amount").alias("max_total_amount"),
            F.avg("duration_minutes").alias("avg_duration_minutes"),
            F.max("duration_minutes").alias("max_duration_minutes"),
            F.count(F.lit(1)).alias("count"),
        )
        .where(F.col("count") > min_trips)
    )


def top_routes_by(stats: DataFrame, column: str, k: int = 50) -> DataFrame:
    """Top ``k`` rows of ``route_stats`` by ``column`` descending, route ascending."""
    return stats.orderBy(F.col(column).desc_nulls_last(), *route_order()).limit(k)
