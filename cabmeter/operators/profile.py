"""Profiling aggregates of a trip table.

Each profile is one global or low-cardinality aggregation: partial aggregates
are combined map-side, so only a handful of rows per task reach a shuffle, and
no profile ever collects to the driver while planning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.numeric import bucket_index, bucket_label
from cabmeter.functions.stats import pearson
from cabmeter.functions.time import utc_day_of_year, utc_hour, utc_month, utc_year
from cabmeter.operators.features import with_ratios, with_zone_gap
from cabmeter.schema import PICKUP

# ---------------------------------------------------------------- most frequent


def _top_value(counts: DataFrame, column: str) -> DataFrame:
    """The value with the highest count; ties go to the smaller value, NULL first."""
    per_value = counts.groupBy(column).agg(F.sum("_n").alias("count"))
    return (
        per_value.orderBy(F.col("count").desc(), F.col(column).asc_nulls_first())
        .limit(1)
        .select(F.lit(column).alias("column"), F.col(column).cast("int").alias("value"), "count")
    )


def year_month_counts(trips: DataFrame, ts: str = PICKUP, keys=()) -> DataFrame:
    """Rows per (year, month) of the pickup in UTC, within ``keys``; NULL pickups form one row."""
    return trips.groupBy(*keys, utc_year(ts).alias("year"), utc_month(ts).alias("month")).agg(F.count(F.lit(1)).alias("_n"))


def top_value_by_count(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Most frequent pickup year and most frequent pickup month, with their counts.

    Both come from one (year, month) aggregation. NULL is a candidate value.
    Empty input gives no rows.
    """
    counts = year_month_counts(trips, ts)
    return _top_value(counts, "year").unionByName(_top_value(counts, "month"))


# ---------------------------------------------------------------- per-column profiles


def profile_nulls(df: DataFrame, columns=None) -> DataFrame:
    """One row: ``<col>_nulls`` for every column. NaN is not NULL."""
    columns = columns or df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in columns])


def distinct_estimate(column: str, bits: int = 12) -> Column:
    """Aggregate: the approximate number of distinct non-null values."""
    sketch = F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), bits)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def profile_distinct(df: DataFrame, columns=None, bits: int = 12) -> DataFrame:
    """One row: approximate distinct non-null count ``<col>_count``.

    The sketches keep small sets as they are, so small counts are exact.
    """
    return df.agg(*[distinct_estimate(c, bits).alias(f"{c}_count") for c in columns or df.columns])


def profile_distinct_exact(df: DataFrame, columns=None) -> DataFrame:
    """One row: exact distinct non-null count ``<col>_count``."""
    columns = columns or df.columns
    return df.agg(*[F.count_distinct(c).alias(f"{c}_count") for c in columns])


SUMMARY = ["count", "mean", "stddev", "min", "max"]


def summary(column: str) -> dict[str, Column]:
    """Aggregates: count, mean, stddev (sample), min and max of a column as double."""
    x = F.col(column).cast("double")
    return {"count": F.count(x), "mean": F.avg(x), "stddev": F.stddev_samp(x), "min": F.min(x), "max": F.max(x)}


def describe(df: DataFrame, columns) -> DataFrame:
    """Typed summary: column, count, mean, stddev (sample), min, max -- one aggregation."""
    wide = df.agg(*[agg.alias(f"{c}__{name}") for c in columns for name, agg in summary(c).items()])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                *[F.col(f"{c}__{name}").alias(name) for name in summary(c)],
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def trip_features(trips: DataFrame) -> DataFrame:
    """Unfiltered trips with duration, the three ratios and the zone-ID gap."""
    return with_zone_gap(with_ratios(trips))


# ---------------------------------------------------------------- event rate


def event_rate_hourly(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Pickups per (day of year, hour) in UTC, years merged; events_per_sec = count / 3600."""
    return with_event_rate(trips.groupBy(*pickup_hour(ts)).agg(F.count(F.lit(1)).alias("count")))


def pickup_hour(ts: str = PICKUP) -> list[Column]:
    """Day of year and hour of the pickup in UTC."""
    return [utc_day_of_year(ts).alias("day"), utc_hour(ts).alias("hour")]


def with_event_rate(hourly: DataFrame) -> DataFrame:
    """Adds events_per_sec to rows with the ``count`` of one hour."""
    return hourly.withColumn("events_per_sec", F.col("count") / F.lit(3600.0))


def event_rate_summary(hourly: DataFrame) -> DataFrame:
    """count, mean, stddev, min, max of events_per_sec over the hourly rows."""
    r = F.col("events_per_sec")
    return hourly.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("stddev"),
        F.min(r).alias("min"),
        F.max(r).alias("max"),
    )


# ---------------------------------------------------------------- correlations


def feature_correlations(trips: DataFrame) -> DataFrame:
    """Pearson r of four feature pairs over unfiltered trips, in one aggregation."""
    return trip_features(trips).agg(
        pearson("DOLocationID_PULocationID_distance", "trip_distance").alias("corr_gap_distance"),
        pearson("trip_distance", "duration_minutes").alias("corr_distance_duration"),
        pearson("trip_distance", "total_amount").alias("corr_distance_total"),
        pearson("duration_minutes", "total_amount").alias("corr_duration_total"),
    )


# ---------------------------------------------------------------- histograms


def distance_histogram(trips: DataFrame, column: str = "trip_distance") -> DataFrame:
    """Rows and share of rows per bucket: split, count, <column> (the label), percent."""
    return with_shares(trips.groupBy(bucket_index(column).alias("split")).agg(F.count(F.lit(1)).alias("count")), column)


def with_shares(counts: DataFrame, column: str = "trip_distance") -> DataFrame:
    """Adds the label and the share of all rows to the ``count`` of each bucket (``split``).

    The grand total comes from a window over the few bucket rows, not a second scan.
    """
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "split",
        "count",
        bucket_label(F.col("split")).alias(column),
        F.round(F.col("count") / total, 6).alias("percent"),
    )


def staged_histograms(stages: dict[str, DataFrame], measures) -> DataFrame:
    """Bucket histograms per (stage, measure): stage, measure, split, label, count, percent.

    The stages are tagged and unioned, the measures unpivoted, and all histograms
    computed in one aggregation.
    """
    tagged = None
    for name, df in stages.items():
        t = df.select(F.lit(name).alias("stage"), *[F.col(m).cast("double").alias(m) for m in measures])
        tagged = t if tagged is None else tagged.unionByName(t)
    long = tagged.select(
        "stage",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])),
    )
    counts = long.groupBy("stage", "measure", bucket_index("value").alias("split")).agg(
        F.count(F.lit(1)).alias("count")
    )
    stage_rows = F.sum("count").over(Window.partitionBy("stage", "measure"))
    return counts.select(
        "stage",
        "measure",
        "split",
        bucket_label(F.col("split")).alias("label"),
        "count",
        F.round(F.col("count") / stage_rows, 6).alias("percent"),
    )
