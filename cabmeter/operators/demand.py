"""Hourly demand of zones, and what to expect of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_seconds
from cabmeter.operators.months import dominant_month_filter
from cabmeter.schema import PICKUP
from cabmeter.sources.files import stored

#: Days' worth of weight that the usual course of a zone's day has against what the zone showed in that very hour.
PRIOR_DAYS = 2.0


def _weekend(day: Column) -> Column:
    """Whether a day, counted from 1970-01-01 (a Thursday), is a Saturday or Sunday."""
    return F.pmod(day + 4, F.lit(7)).isin(0, 6)


def demand_forecast(trips: DataFrame, learn_days: int = 24) -> DataFrame:
    """Expected pickups per zone and clock hour for the rest of the dominant month, learnt from its first days.

    Columns: zone, hour_start, pickups (what came), naive (the same hour a week
    earlier) and forecast. A zone's expectation is its mean for the hour of day, on
    working days and weekends apart, drawn towards its mean day spread out like
    everyone's. Zones without a pickup in the first days have no rows; NULL is a
    zone like any other.
    """
    month = F.unix_date(F.make_date("year", "month", F.lit(1)))
    days = F.day(F.last_day(F.make_date("year", "month", F.lit(1))))
    hour = F.floor((epoch_seconds(PICKUP) - F.col("month") * SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")
    kept = dominant_month_filter(trips).select(F.col("PULocationID").alias("zone"), month.alias("month"), days.alias("days"), PICKUP)
    demand = stored(kept.groupBy("zone", "month", "days", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")), "demand")

    learnt = demand.where(F.col("hour") < learn_days * 24).withColumns(
        {"weekend": _weekend(F.col("month") + F.floor(F.col("hour") / 24)), "of_day": F.col("hour") % 24}
    )
    seen = F.size(F.filter(F.transform(F.sequence(F.lit(0), F.lit(learn_days - 1)), lambda d: F.col("month") + d), lambda d: _weekend(d) == F.col("weekend")))
    everywhere = learnt.groupBy("weekend", "of_day").agg(F.sum("n").alias("all"))
    whole = learnt.groupBy("weekend").agg(F.sum("n").alias("whole"))
    course = stored(everywhere.join(whole, "weekend").select("weekend", "of_day", (F.col("all") / F.col("whole")).alias("course")), "course")
    usual = learnt.groupBy(F.col("zone").alias("_zone"), "weekend").agg(F.sum("n").alias("zone_n"))
    own = learnt.groupBy(F.col("zone").alias("_zone"), "weekend", "of_day").agg(F.sum("n").alias("own_n"))

    first = learn_days * 24
    coming = learnt.select("zone", "month", "days").distinct()
    coming = coming.select("zone", "month", F.explode(F.sequence(F.lit(first), F.col("days") * 24 - 1)).alias("hour"))
    coming = coming.withColumns({"weekend": _weekend(F.col("month") + F.floor(F.col("hour") / 24)), "of_day": F.col("hour") % 24})
    for known, keys in ((course, []), (usual, ["_zone"]), (own, ["_zone"])):
        match = [coming[k] == known[k] for k in ("weekend", "of_day") if k in known.columns] + [coming["zone"].eqNullSafe(known[k]) for k in keys]
        coming = coming.join(known, match, "left").select(coming["*"], *(known[c] for c in known.columns if c not in ("_zone", "weekend", "of_day")))
    for name, back in (("pickups", 0), ("naive", 7 * 24)):
        then = demand.select(F.col("zone").alias("_zone"), (F.col("hour") + back).alias("_hour"), F.col("n").alias(name))
        match = coming["zone"].eqNullSafe(then["_zone"]) & (coming["hour"] == then["_hour"])
        coming = coming.join(then, match, "left").drop("_zone", "_hour")
    n_days, zero = F.greatest(seen, F.lit(1)), F.lit(0)
    prior = F.coalesce(F.col("zone_n") * F.col("course"), zero) / n_days
    forecast = (F.coalesce("own_n", zero) + PRIOR_DAYS * prior) / (n_days + PRIOR_DAYS)
    return coming.select(
        "zone",
        F.timestamp_seconds(F.col("month") * F.lit(SECONDS_PER_DAY).cast("long") + F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        F.coalesce("pickups", zero).cast("long").alias("pickups"),
        F.coalesce("naive", zero).cast("long").alias("naive"),
        forecast.alias("forecast"),
    )
