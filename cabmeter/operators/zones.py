"""Where taxis gather and run short, and where positions are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.time import SECONDS_PER_HOUR, epoch_seconds, utc_hour
from cabmeter.schema import DROPOFF, PICKUP


def _hour_start(ts: str) -> Column:
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_HOUR)) * SECONDS_PER_HOUR)


def zone_balance_hourly(trips: DataFrame) -> DataFrame:
    """Taxis leaving and arriving per zone and clock hour, with the running balance.

    ``balance`` is the zone's arrivals minus its departures up to and including the
    hour. Every trip leaves one zone and reaches one, so the last balances of all
    zones add up to 0. NULL zones form one zone; a NULL time is an hour of its own,
    before all others. The running sum sees one row per zone and hour, not trips.
    """
    moves = F.array(
        F.struct(F.col("PULocationID").alias("zone"), _hour_start(PICKUP).alias("hour_start"), F.lit(0).alias("in")),
        F.struct(F.col("DOLocationID").alias("zone"), _hour_start(DROPOFF).alias("hour_start"), F.lit(1).alias("in")),
    )
    so_far = Window.partitionBy("zone").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (
        trips.select(F.inline(moves))
        .groupBy("zone", "hour_start")
        .agg(F.count_if(F.col("in") == 0).alias("departures"), F.count_if(F.col("in") == 1).alias("arrivals"))
        .withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
    )


def position_gaps_hourly(trips: DataFrame) -> DataFrame:
    """Share of coordinate-layout trips without a pickup or drop-off position, per hour of day (UTC).

    A position is missing when its longitude and latitude are both 0, which is what
    a meter writes without a GPS fix. Trips without a pickup time have no hour and
    are left out.
    """
    missing = [(F.col(f"{end}_longitude") == 0) & (F.col(f"{end}_latitude") == 0) for end in ("pickup", "dropoff")]
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(utc_hour(PICKUP).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(missing[0] | missing[1]).alias("gap_trips"))
        .withColumn("gap_share", F.col("gap_trips") / F.col("trips"))
    )
