"""Areas where pickups of the older, coordinate layout crowd together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.sources.files import stored


def _areas(cells: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """The smallest cell that each cell reaches over shared edges and corners."""
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for first in sorted(cells):
        open_ = [] if first in found else [first]
        while open_:
            x, y = open_.pop()
            if (x, y) in cells and (x, y) not in found:
                found[x, y] = first
                open_ += [(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    return found


def pickup_hotspots(trips: DataFrame, cells_per_degree: int = 200, one_in: int = 500) -> DataFrame:
    """Groups of neighbouring grid cells that each hold at least 1 in ``one_in`` of all pickups.

    Columns: x and y of the smallest cell, the number of cells and pickups, and the
    mean position. Pickups without a position (both coordinates 0 or one NULL) do
    not count. At most ``one_in`` cells can be dense, so these few are linked on the
    driver; everything else is counted in Spark.
    """
    # Decimal sums are exact, so the means don't depend on the order of rows.
    at = {name: F.col(f"pickup_{name}").cast("decimal(20,12)") for name in ("longitude", "latitude")}
    placed = trips.where((F.col("pickup_longitude") != 0) | (F.col("pickup_latitude") != 0)).dropna(subset=["pickup_longitude", "pickup_latitude"])
    x, y = (F.floor(c * cells_per_degree).cast("int") for c in at.values())
    sums = {name: F.sum(c).alias(name) for name, c in at.items()}
    cells = stored(placed.groupBy(x.alias("cx"), y.alias("cy")).agg(F.count(F.lit(1)).alias("pickups"), *sums.values()), "cells")
    total = cells.agg(F.sum("pickups")).first()[0] or 0
    dense = cells.where(F.col("pickups") * one_in >= total)
    areas = _areas({(r["cx"], r["cy"]) for r in dense.select("cx", "cy").collect()})
    named = trips.sparkSession.createDataFrame([(*cell, *first) for cell, first in areas.items()], "cx int, cy int, x int, y int")
    return dense.join(named, ["cx", "cy"]).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("pickups").alias("pickups"),
        *((F.sum(name).cast("double") / F.sum("pickups")).alias(name) for name in at),
    )
