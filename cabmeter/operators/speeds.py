"""Speed and price of traffic by hour of day, compared between years and record layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.time import utc_hour
from cabmeter.operators.outliers import cleaning_features
from cabmeter.operators.quantiles import exact_quantiles
from cabmeter.schema import PICKUP

MEASURES = ["minutes_per_distance", "price_per_distance"]


def year_comparison(months: list[DataFrame]) -> DataFrame:
    """Trips and the medians of minutes and price per mile, by pickup year and hour of day (UTC).

    ``months`` are trip tables of any layout with a ``year`` column. Only valid
    trips count, and a median is always an observed value.
    """
    rows = reduce(DataFrame.unionByName, [cleaning_features(t).select("year", utc_hour(PICKUP).alias("hour"), *MEASURES) for t in months])
    stacked = rows.select("year", "hour", F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))))
    medians = exact_quantiles(stacked, ["year", "hour", "measure"], "value", {"median": 0.5})
    return medians.groupBy("year", "hour").agg(
        F.max("n").alias("trips"), *(F.max(F.when(F.col("measure") == m, F.col("median"))).alias(m) for m in MEASURES)
    )
