"""What taxis do between and during trips: waits for the next pickup, and trips under way at once.

Both follow events in time. A zone's or a day's events are small slices of the
table, and what one slice hands to the next is one row, so neither a busy zone nor
the whole month ever passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date
from cabmeter.schema import DROPOFF, PICKUP
from cabmeter.sources.files import stored


def _slice(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def next_pickup_wait(trips: DataFrame) -> DataFrame:
    """For each drop-off, the next pickup in its zone and the minutes until then.

    A pickup in the same instant counts. Trips whose drop-off is not later than
    their pickup only count as pickups. Both times are NULL if no pickup follows.
    The next pickup is looked for within the drop-off's zone and hour; only
    where that has none does the first one of the zone's later hours count.
    """
    pickup = F.struct(F.col("PULocationID").alias("zone"), F.col(PICKUP).alias("at"), F.lit(True).alias("starts"))
    dropoff = F.struct(F.col("DOLocationID").alias("zone"), F.col(DROPOFF).alias("at"), F.lit(False).alias("starts"))
    events = (
        trips.select(F.inline(F.array(pickup, F.when(F.col(DROPOFF) > F.col(PICKUP), dropoff))))
        .where(F.col("at").isNotNull())
        .withColumn("hour", _slice("at", SECONDS_PER_HOUR))
    )
    started = F.when(F.col("starts"), F.col("at"))
    later = Window.partitionBy("_zone").orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(F.col("zone").alias("_zone"), F.col("hour").alias("_hour")).agg(F.min(started).alias("first"))
    hours = stored(hours.select("_zone", "_hour", F.min("first").over(later).alias("later")), "zone_hours")
    ahead = Window.partitionBy("zone", "hour").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    waits = events.withColumn("next", F.min(started).over(ahead)).where(~F.col("starts"))
    found = waits.join(hours, waits["zone"].eqNullSafe(hours["_zone"]) & (waits["hour"] == hours["_hour"]))
    found = found.withColumn("next", F.coalesce("next", "later"))
    return found.select(
        "zone",
        F.col("at").alias(DROPOFF),
        F.col("next").alias("next_pickup_datetime"),
        ((F.unix_micros("next") - F.unix_micros("at")) / F.lit(60_000_000.0)).alias("wait_minutes"),
    )


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per UTC day, the most trips on the road at once and when that number is first reached.

    A trip is under way from its pickup up to its drop-off, which no longer counts.
    Days that a long trip only passes through have a row, days without any trip
    have none.
    """
    moves = F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("n")), F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("n")))
    changes = trips.where(F.col(DROPOFF) > F.col(PICKUP)).select(F.inline(moves))
    changes = changes.groupBy(F.unix_micros("at").alias("at")).agg(F.sum("n").alias("n"))
    changes = stored(changes.withColumn("day", F.floor(F.col("at") / F.lit(SECONDS_PER_DAY * 1_000_000))), "changes")

    # One row for each day with a change: how many trips it takes over, and the next such day.
    days = Window.partitionBy().orderBy("day")
    net = changes.groupBy("day").agg(F.sum("n").alias("n"))
    carried = net.select(
        "day",
        F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        F.lead("day").over(days).alias("next"),
    )
    carried = stored(carried, "days")
    passed = carried.where((F.col("after") > 0) & (F.col("next") > F.col("day") + 1)).select(
        F.explode(F.sequence(F.col("day") + 1, F.col("next") - 1)).alias("day"), F.col("after").alias("before")
    )
    starts = carried.select("day", "before").unionByName(passed)
    midnights = starts.select((F.col("day") * F.lit(SECONDS_PER_DAY * 1_000_000)).alias("at"), F.col("before").alias("n"), "day")
    moments = midnights.unionByName(changes).groupBy("day", "at").agg(F.sum("n").alias("n"))
    count = F.sum("n").over(Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    peaks = moments.withColumn("n", count).groupBy("day").agg(F.max(F.struct("n", (-F.col("at")).alias("early"))).alias("top"))
    start = F.timestamp_micros(-F.col("top.early"))
    return peaks.where(F.col("top.n") > 0).select(utc_date(start).alias("day"), F.col("top.n").alias("peak"), start.alias("peak_start"))
