"""Trip records that probably report one trip twice."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.schema import DROPOFF, PICKUP, ROUTE
from cabmeter.sources.files import stored

COMPARED = [PICKUP, DROPOFF, *ROUTE, "trip_distance"]


def near_double_trips(trips: DataFrame, seconds: int = 60, hundredths: int = 10) -> DataFrame:
    """Rows with at least one near double, and how many each has.

    Near doubles share their route, their pickups and drop-offs lie at most
    ``seconds`` apart, and their distances, rounded to hundredths of a mile, differ
    by at most ``hundredths``. A row with a NULL in one of these columns has none.

    Equal rows are counted once. Pickup times are cut into slices of ``seconds``. Each
    row stands in its own slice and, as a guest, in the next one, so near doubles meet
    in one slice, and even a busy route compares only rows of the same minutes. Both
    sides of the comparison have the same columns, so that Spark shuffles them once.
    """
    micros = seconds * 1_000_000
    rows = trips.dropna(subset=COMPARED).groupBy(*COMPARED).agg(F.count(F.lit(1)).alias("rows"))
    own = F.floor(F.unix_micros(PICKUP) / F.lit(micros))
    rows = rows.withColumn("miles", F.round(F.col("trip_distance") * 100).cast("long"))
    placed = rows.select("*", F.posexplode(F.array(own, own + 1)).alias("guest", "slice"))
    a, b = placed.alias("a"), placed.alias("b")

    def apart(column: str) -> Column:
        return F.abs(F.unix_micros(f"a.{column}") - F.unix_micros(f"b.{column}"))

    same = reduce(and_, (F.col(f"a.{c}") == F.col(f"b.{c}") for c in COMPARED))
    near = (
        (F.col("a.guest") + F.col("b.guest") < 2)  # two guests have met in the slice before
        & (apart(PICKUP) <= micros)
        & (apart(DROPOFF) <= micros)
        & (F.abs(F.col("a.miles") - F.col("b.miles")) <= hundredths)
        & (~same | (F.col("a.rows") > 1))
    )
    # The slice comes first: it tells most rows apart, so Spark sorts them faster than by zone.
    meet = reduce(and_, (F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("slice", *ROUTE)))
    doubles = F.col("b.rows") - F.when(same, 1).otherwise(0)
    pairs = a.join(b, meet & near).select(*(f"a.{c}" for c in (*COMPARED, "rows")), doubles.alias("doubles"))
    # Only the trips found are stored, so that reading the result twice does not compare all trips again.
    found = stored(pairs.groupBy(*COMPARED, "rows").agg(F.sum("doubles").alias("near_doubles")), "near_doubles")
    return found.select(*COMPARED, "near_doubles", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows")))).drop("col")
