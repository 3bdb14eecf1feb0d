"""Keeping the service month of a monthly trip file.

A monthly file holds stray rows from neighbouring and far-off months. The
dominant year and month are found with one (year, month) aggregation, whose
result is tiny, and are applied as scalar subqueries: Spark evaluates them once
and inlines the values into the filter, so the trip table is never joined or
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.operators.features import with_year_month
from cabmeter.operators.profile import year_month_counts
from cabmeter.schema import PICKUP


def _winner(counts: DataFrame, column: str) -> Column:
    """Scalar: the value with the highest count, ties to the smaller value (NULL smallest)."""
    per_value = counts.groupBy(column).agg(F.sum("_n").alias("_c"))
    best = per_value.agg(
        F.max_by(F.col(column), F.struct(F.col("_c"), F.when(F.col(column).isNull(), F.lit(1)).otherwise(F.lit(0)), -F.col(column)))
    )
    return best.scalar()


def dominant_year_month(trips: DataFrame, ts: str = PICKUP) -> tuple[Column, Column]:
    """Scalars for the most frequent year and, chosen independently, the most frequent month."""
    counts = year_month_counts(trips, ts)
    return _winner(counts, "year"), _winner(counts, "month")


def _in_dominant_month(trips: DataFrame, ts: str) -> Column:
    year, month = dominant_year_month(trips, ts)
    return (F.col("year") == year) & (F.col("month") == month)


def dominant_month_filter(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Rows in the dominant year and the dominant month (chosen independently), plus year and month.

    If no row has both values the result is empty; NULL pickups never match.
    """
    keep = _in_dominant_month(trips, ts)
    return with_year_month(trips, ts).where(keep)


def stray_month_rows(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """The complement of ``dominant_month_filter``: rows outside the pair, and NULL pickups."""
    keep = _in_dominant_month(trips, ts)
    return with_year_month(trips, ts).where(~F.coalesce(keep, F.lit(False)))


def dominant_month_joint(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Rows in the most frequent (year, month) pair; ties to the earlier pair, NULL not a candidate."""
    counts = year_month_counts(trips, ts).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    pair = counts.agg(
        F.max_by(F.struct("year", "month"), F.struct(F.col("_n"), -F.col("year"), -F.col("month")))
    ).scalar()
    return with_year_month(trips, ts).where((F.col("year") == pair["year"]) & (F.col("month") == pair["month"]))
