"""Jobs over the trip table of a data folder: cleaning, route tops, neighbourhoods.

Each job takes the session and the data folder and returns a lazy DataFrame;
the jobs that publish a result write it first (in the requested format and
mode) and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators import neighbourhood as N
from cabmeter.operators import outliers as O
from cabmeter.operators import price_model as PM
from cabmeter.operators import regression as R
from cabmeter.operators import routes as RT
from cabmeter.operators.features import with_year_month
from cabmeter.operators.profile import staged_histograms
from cabmeter.plans import tables
from cabmeter.schema import ROUTE
from cabmeter.sources.files import check_write, read_partitioned, read_trips, scratch_dir, write_partitioned, write_table

# Exact discrete quartiles unless a job asks for approximate ones.
EXACT = None
# Bounded rank error (n / 10,000) with fixed memory per group, for very large tables.
FINE_ACCURACY = 10_000
# A coarse sketch setting (rank error up to n / 10), kept to compare with results computed that way.
COARSE_ACCURACY = 10


def _publish(spark: SparkSession, df: DataFrame, name: str, output: str | None, fmt: str, mode: str) -> DataFrame:
    check_write(fmt, mode)
    path = output or scratch_dir(spark, name)
    write_table(df, path, fmt, mode)
    return read_trips(spark, path, fmt)


def remove_outliers(spark: SparkSession, base_dir: str, accuracy: int | None = EXACT) -> DataFrame:
    """Trips kept by outlier removal, with the 18 trip columns unchanged."""
    return O.remove_outliers(tables.trips(spark, base_dir), accuracy=accuracy)


def remove_outliers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier removal with approximate quartiles of rank error at most n / 10,000."""
    return remove_outliers(spark, base_dir, FINE_ACCURACY)


def outlier_flag_grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips with their three route flags."""
    features = O.cleaning_features(tables.trips(spark, base_dir))
    return O.flag_route_outliers(features)


def outlier_flag_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips with their two whole-table flags."""
    features = O.cleaning_features(tables.trips(spark, base_dir))
    return O.flag_global_outliers(features)


def route_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (route, feature) quartiles and fences of valid trips."""
    return O.route_fences(O.cleaning_features(tables.trips(spark, base_dir)))


def global_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table quartiles and fences of valid trips."""
    return O.global_fences(O.cleaning_features(tables.trips(spark, base_dir)))


def route_outlier_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route, the valid trips that fail each outlier test and the share kept."""
    return O.route_outlier_share(tables.trips(spark, base_dir))


def price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices of cleaned trips from day 25 of a month on, learned from the days before."""
    return PM.price_late_trips(remove_outliers(spark, base_dir))


def route_max_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest cleaned total per route with more than two cleaned trips, unranked."""
    return RT.route_max_amount(remove_outliers(spark, base_dir))


def trip_top_routes(spark: SparkSession, base_dir: str, accuracy: int | None = EXACT, k: int = 10) -> DataFrame:
    """The top-k routes by single highest cleaned total, unpublished."""
    return RT.trip_top(tables.trips(spark, base_dir), k=k, accuracy=accuracy)


def trip_top(
    spark: SparkSession,
    base_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
    mode: str = "overwrite",
    accuracy: int | None = EXACT,
) -> DataFrame:
    """Removes outliers, ranks routes by their highest total, writes the top 10 and reads them back."""
    return _publish(spark, trip_top_routes(spark, base_dir, accuracy), "trip_top", output, fmt, mode)


def trip_top_coarse_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The route top 10 with coarse approximate quartiles (accuracy 10); results vary with partitioning."""
    return trip_top_routes(spark, base_dir, COARSE_ACCURACY)


def _route_maxima(spark: SparkSession, base_dir: str, accuracy=EXACT) -> DataFrame:
    return RT.route_max_amount(O.remove_outliers(tables.trips(spark, base_dir), accuracy=accuracy))


def expand_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each qualifying route's maximum copied to the nine cells of its block."""
    return N.expand_neighbourhood(_route_maxima(spark, base_dir))


def neighbourhood_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest qualifying-route amount per touched cell."""
    return N.neighbourhood_max(N.expand_neighbourhood(_route_maxima(spark, base_dir)))


def neighbourhood_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every qualifying route with its neighbourhood maximum, unranked."""
    return N.neighbourhood_routes(_route_maxima(spark, base_dir))


def neighbourhood_top(
    spark: SparkSession,
    base_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
    mode: str = "overwrite",
    accuracy: int | None = EXACT,
) -> DataFrame:
    """Routes ranked by the highest total in their 3 x 3 block; top 10 written and read back."""
    ranked = N.rank_neighbourhoods(N.neighbourhood_routes(_route_maxima(spark, base_dir, accuracy)), 10)
    return _publish(spark, ranked, "neighbourhood_top", output, fmt, mode)


def cleaning_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """raw_rows, valid_rows, kept_rows, kept_routes, qualifying_routes in one row.

    The kept rows are reduced to one row per route first; the route counts are
    taken over that small table.
    """
    trips = tables.trips(spark, base_dir)
    features = O.cleaning_features(trips)
    flagged = O.flag_outliers(features)
    keep = O.within_fences()
    per_route = (
        flagged.groupBy(*ROUTE)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.coalesce(keep, F.lit(False))).alias("_kept"),
            F.count_if(F.coalesce(keep, F.lit(False)) & F.col("total_amount").isNotNull()).alias("_kept_totals"),
        )
        .agg(
            F.sum("_rows").alias("valid_rows"),
            F.sum("_kept").alias("kept_rows"),
            F.count_if(F.col("_kept") > 0).alias("kept_routes"),
            F.count_if(F.col("_kept_totals") > 2).alias("qualifying_routes"),
        )
    )
    raw = trips.agg(F.count(F.lit(1)).alias("raw_rows"))
    row = per_route.select(F.struct("*")).scalar()
    return raw.select(
        "raw_rows",
        F.coalesce(row["valid_rows"], F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce(row["kept_rows"], F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce(row["kept_routes"], F.lit(0)).cast("long").alias("kept_routes"),
        F.coalesce(row["qualifying_routes"], F.lit(0)).cast("long").alias("qualifying_routes"),
    )


def write_cleaned_trips(
    spark: SparkSession, base_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Writes the outlier-free trips partitioned by year and month (overwriting), read back."""
    cleaned = with_year_month(remove_outliers(spark, base_dir))
    path = output or scratch_dir(spark, "cleaned_trips")
    write_partitioned(cleaned, path, fmt, "overwrite")
    return read_partitioned(spark, path, fmt, schema=cleaned.schema)


def outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histograms of distance and total, raw and cleaned."""
    trips = tables.trips(spark, base_dir)
    stages = {"raw": trips, "cleaned": O.remove_outliers(trips)}
    return staged_histograms(stages, ["trip_distance", "total_amount"])


def price_fit_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares price line on raw and on cleaned trips."""
    trips = tables.trips(spark, base_dir)
    return R.price_fit_stages({"raw": trips, "cleaned": O.remove_outliers(trips)})


def price_fit_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price line per route with more than ten cleaned trips."""
    return R.price_fit_by_route(remove_outliers(spark, base_dir))

