"""Jobs on how trips follow each other in time and space, over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmeter.operators import daily, demand, doubles, hotspots, importance, speeds, waits
from cabmeter.operators.months import dominant_month_filter
from cabmeter.plans import tables
from cabmeter.sources.files import read_trips, scratch_dir, write_table


def next_pickup_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    return waits.next_pickup_wait(dominant_month_filter(tables.trips(spark, base_dir)))


def trips_under_way(spark: SparkSession, base_dir: str) -> DataFrame:
    return waits.trips_under_way(tables.trips(spark, base_dir))


def near_double_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return doubles.near_double_trips(tables.trips(spark, base_dir))


def zone_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return importance.zone_importance(tables.trips(spark, base_dir))


def daily_sketches(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Stores the daily summaries of the service month and answers every range of days from them."""
    path = output or scratch_dir(spark, "daily_summaries")
    write_table(daily.daily_summaries(dominant_month_filter(tables.trips(spark, base_dir))), path)
    return daily.day_ranges(read_trips(spark, path))


def legacy_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspots.pickup_hotspots(tables.trips_legacy(spark, base_dir))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.demand_forecast(tables.trips(spark, base_dir))


def year_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return speeds.year_comparison([dominant_month_filter(t(spark, base_dir)) for t in (tables.trips, tables.trips_legacy)])
