"""Importance of zones by the trips between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.sources.files import stored

STEPS = 4


def zone_importance(trips: DataFrame, follow: float = 0.85, error: float = 1e-7) -> DataFrame:
    """How often a taxi is found in each zone if it follows the trips' shares from zone to zone.

    With probability ``follow`` it takes a trip that leaves its zone, else it starts
    anew in any zone; from a zone that no trip leaves it goes to every zone alike.
    Importances add up to 1. Steps repeat until no zone's relative error can exceed
    ``error``. NULL is no zone. Only the zones and the links between them, counted
    once, take part in the steps; every few steps are stored.
    """
    links = trips.select(F.col("PULocationID").alias("a"), F.col("DOLocationID").alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    links = stored(links, "links")
    zones = links.select(F.explode(F.array("a", "b")).alias("zone")).where("zone is not null").distinct()
    links = links.dropna()
    leaving = links.groupBy("a").agg(F.sum("n").alias("total"))
    shares = stored(links.join(leaving, "a").select("a", "b", (F.col("n") / F.col("total")).alias("share")), "shares")
    zones = stored(zones.join(leaving.select(F.col("a").alias("zone"), F.lit(False).alias("stuck")), "zone", "left").fillna(True, ["stuck"]), "zones")
    n = zones.count()
    if not n:
        return zones.select("zone", F.lit(0.0).alias("importance"))

    def step(now: DataFrame) -> DataFrame:
        stuck = now.agg(F.sum(F.when(F.col("stuck"), F.col("importance")).otherwise(0.0))).scalar()
        sent = shares.join(now.select(F.col("zone").alias("a"), "importance"), "a").groupBy(F.col("b").alias("zone"))
        arrived = sent.agg(F.sum(F.col("importance") * F.col("share")).alias("arrived"))
        total = F.lit((1 - follow) / n) + follow * (F.coalesce("arrived", F.lit(0.0)) + stuck / n)
        return now.join(arrived, "zone", "left").select("zone", "stuck", F.col("importance").alias("before"), total.alias("importance"))

    now = zones.withColumn("importance", F.lit(1.0 / n))
    while True:
        for _ in range(STEPS):
            now = step(now)
        now = stored(now, "importance")
        # What is left to gain is at most the last change times follow / (1 - follow), in sum over all zones.
        change, least = now.agg(F.sum(F.abs(F.col("importance") - F.col("before"))), F.min("importance")).first()
        if change * follow / (1 - follow) <= error * least:
            return now.select("zone", "importance")
