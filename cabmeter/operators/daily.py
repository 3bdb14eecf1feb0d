"""Daily summaries that merge: any range of days is answered without reading trips again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.time import utc_date
from cabmeter.schema import PICKUP, ROUTE

#: Precision of the summaries: about 1.6 % for distinct routes, 0.7 % of the rank for quantiles.
ROUTE_BITS, RANK_ITEMS = 12, 400


def daily_summaries(trips: DataFrame) -> DataFrame:
    """One row of bounded size for each UTC day of pickup: day, trips, and sketches of routes and total amounts."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(utc_date(PICKUP).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), F.lit(ROUTE_BITS)).alias("routes"),
            F.kll_sketch_agg_double("total_amount", F.lit(RANK_ITEMS)).alias("totals"),
        )
    )


def day_ranges(summaries: DataFrame) -> DataFrame:
    """Trips, distinct routes, median and 95th percentile of the total for every range between two summarised days."""
    last = summaries.select(F.col("day").alias("last_day"))
    ranges = summaries.select(F.col("day").alias("first_day")).join(last, F.col("first_day") <= F.col("last_day"))
    merged = (
        ranges.join(summaries, F.col("day").between(F.col("first_day"), F.col("last_day")))
        .groupBy("first_day", "last_day")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
            F.kll_merge_agg_double("totals").alias("totals"),
        )
    )
    known = F.kll_sketch_get_n_double("totals") > 0
    quantiles = {name: F.when(known, F.kll_sketch_get_quantile_double("totals", F.lit(p))) for name, p in (("median_total", 0.5), ("p95_total", 0.95))}
    return merged.withColumns(quantiles).drop("totals")
