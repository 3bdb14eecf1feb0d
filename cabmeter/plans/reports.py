"""Profiling jobs over the raw trip table of a data folder, and the metrics report.

The report unions every profile into one long table (section, subject,
metric, value).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators import features as FT
from cabmeter.operators import months as M
from cabmeter.operators import profile as P
from cabmeter.operators import regression as R
from cabmeter.operators import routes as RT
from cabmeter.operators import zones as Z
from cabmeter.plans import tables
from cabmeter.schema import BILLING_COLUMNS, DIMENSION_COLUMNS, FEATURE_COLUMNS, ROUTE, TRIP_COLUMNS
from cabmeter.sources.files import file_row, stored


def top_value_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_value_by_count(tables.trips(spark, base_dir))


def profile_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.profile_distinct(tables.trips(spark, base_dir).select(*TRIP_COLUMNS))


def profile_distinct_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.profile_distinct_exact(tables.trips(spark, base_dir).select(*TRIP_COLUMNS))


def profile_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.profile_nulls(tables.trips(spark, base_dir).select(*TRIP_COLUMNS))


def describe_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.describe(tables.trips(spark, base_dir), DIMENSION_COLUMNS)


def describe_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.describe(tables.trips(spark, base_dir), BILLING_COLUMNS)


def describe_trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.describe(FT.with_ratios(tables.trips(spark, base_dir)), FEATURE_COLUMNS)


def event_rate_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.event_rate_hourly(tables.trips(spark, base_dir))


def event_rate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.event_rate_summary(P.event_rate_hourly(tables.trips(spark, base_dir)))


def route_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return RT.route_stats(tables.trips(spark, base_dir))


def top_routes_by_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return RT.top_routes_by(RT.route_stats(tables.trips(spark, base_dir)), "avg_total_amount", 50)


def top_routes_by_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return RT.top_routes_by(RT.route_stats(tables.trips(spark, base_dir)), "max_total_amount", 50)


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.feature_correlations(tables.trips(spark, base_dir))


def distance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.distance_histogram(tables.trips(spark, base_dir))


def derive_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.with_year_month(tables.trips(spark, base_dir))


def trip_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.with_duration(tables.trips(spark, base_dir))


def trip_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.with_ratios(tables.trips(spark, base_dir))


def zone_id_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.with_zone_gap(tables.trips(spark, base_dir))


def valid_trips(spark: SparkSession, base_dir: str, require_fare: bool = True) -> DataFrame:
    return FT.valid_trips(tables.trips(spark, base_dir), require_fare)


def bucketize(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.with_distance_bucket(tables.trips(spark, base_dir))


def dominant_month_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dominant_month_filter(tables.trips(spark, base_dir))


def dominant_month_joint(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dominant_month_joint(tables.trips(spark, base_dir))


def stray_month_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.stray_month_rows(tables.trips(spark, base_dir))


def zone_balance_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return Z.zone_balance_hourly(M.dominant_month_filter(tables.trips(spark, base_dir)))


def legacy_gps_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return Z.position_gaps_hourly(tables.trips_legacy(spark, base_dir))


def price_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.price_fit(tables.trips(spark, base_dir))


def sample_rows(spark: SparkSession, base_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    return R.sample_rows(tables.trips(spark, base_dir), n, seed, row=file_row()).select(*TRIP_COLUMNS)


def price_predict(spark: SparkSession, base_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    return R.price_predict(tables.trips(spark, base_dir), n, seed, row=file_row())


# ------------------------------------------------------------------ metrics report


def _long(df: DataFrame, section: str, subject_cols, metrics) -> DataFrame:
    """Reshapes rows into (section, subject, metric, value)."""
    if subject_cols:
        subject = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in subject_cols])
    else:
        subject = F.lit("")
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), subject.alias("subject"), F.inline(cells))


def metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole raw-table profile as one long table: section, subject, metric, value.

    Sections: distinct (approximate) and NULL counts per column; summary
    statistics of dimensions, billing and trip features; the hourly event-rate
    summary; the top 50 routes by mean and by maximum total; the four feature
    correlations; the distance histogram. Each profile reads just its own columns
    in a pass of its own: one aggregate over all of them would be too large for
    the JVM to compile. Both route tops share one aggregation.
    """
    trips = tables.trips(spark, base_dir)
    features = P.trip_features(trips)
    routes = stored(RT.route_stats(trips), "route_stats")
    route_metrics = [c for c in routes.columns if c not in ROUTE]
    distinct, nulls = P.profile_distinct(trips, TRIP_COLUMNS), P.profile_nulls(trips, TRIP_COLUMNS)
    correlations, rates = P.feature_correlations(trips), P.event_rate_summary(P.event_rate_hourly(trips))
    parts = [
        _long(distinct, "distinct", [], distinct.columns),
        _long(nulls, "nulls", [], nulls.columns),
        *(
            _long(P.describe(features, columns), section, ["column"], P.SUMMARY)
            for section, columns in (
                ("describe_dimensions", DIMENSION_COLUMNS),
                ("describe_billing", BILLING_COLUMNS),
                ("describe_trip_features", FEATURE_COLUMNS),
            )
        ),
        _long(correlations, "correlations", [], correlations.columns),
        _long(rates, "event_rate", [], rates.columns),
        _long(RT.top_routes_by(routes, "avg_total_amount", 50), "top_routes_by_avg", ROUTE, route_metrics),
        _long(RT.top_routes_by(routes, "max_total_amount", 50), "top_routes_by_max", ROUTE, route_metrics),
        _long(P.distance_histogram(trips), "distance_histogram", ["split", "trip_distance"], ["count", "percent"]),
    ]
    return reduce(DataFrame.unionByName, parts)
