"""Neighbourhood ranking of routes on the zone-ID grid.

A route (a, b) is a cell of the integer grid; its neighbourhood is the 3 x 3
block (a + i, b + j), i, j in {-1, 0, 1}. Adjacency is ID arithmetic, not
geography, and there is no bounds check.

The expansion is one ``inline`` of a literal offset array: the same bag as a
nine-way ``UNION ALL`` but produced in a single pass over its input. The input
is the per-route table (one row per route), so the expansion is at most nine
times the number of routes, never a multiple of the trip count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.schema import ROUTE

OFFSETS = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]


def expand_neighbourhood(routes: DataFrame, src: str = "PULocationID", dst: str = "DOLocationID", radius: int = 1) -> DataFrame:
    """Copies every row to the cells around it; a NULL ID stays NULL."""
    steps = range(-radius, radius + 1)
    offsets = F.array(*[F.struct(F.lit(i).alias("_di"), F.lit(j).alias("_dj")) for i in steps for j in steps])
    others = [c for c in routes.columns if c not in (src, dst)]
    return routes.select("*", F.inline(offsets)).select(
        (F.col(src) + F.col("_di")).cast("int").alias(src),
        (F.col(dst) + F.col("_dj")).cast("int").alias(dst),
        *others,
    )


def neighbourhood_max(cells: DataFrame, value: str = "total_amount") -> DataFrame:
    """Largest value per cell: PULocationID, DOLocationID, neighbourhood_total_amount."""
    return cells.groupBy(*ROUTE).agg(F.max(value).alias("neighbourhood_total_amount"))


def neighbourhood_join(routes: DataFrame, cell_max: DataFrame) -> DataFrame:
    """Every route with its cell's neighbourhood maximum (a right outer join on the route).

    A route with a NULL ID matches no cell and keeps a NULL neighbourhood amount.
    """
    joined = cell_max.join(routes, on=ROUTE, how="right")
    return joined.select(*ROUTE, "neighbourhood_total_amount", "total_amount")


def neighbourhood_routes(routes: DataFrame) -> DataFrame:
    """N1 -> N2 -> N3 over a per-route maximum table."""
    return neighbourhood_join(routes, neighbourhood_max(expand_neighbourhood(routes)))


def rank_neighbourhoods(joined: DataFrame, k: int | None = 10) -> DataFrame:
    """By neighbourhood amount (NULL last), own amount, then route ascending."""
    ranked = joined.orderBy(
        F.col("neighbourhood_total_amount").desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        F.col("PULocationID").asc_nulls_first(),
        F.col("DOLocationID").asc_nulls_first(),
    )
    return ranked.limit(k) if k is not None else ranked
