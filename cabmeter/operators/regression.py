"""Least-squares price lines and repeatable row samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.stats import intercept, pairs, slope
from cabmeter.schema import ROUTE


def _fit_columns(y: str, x: str):
    return [pairs(x, y).alias("n"), intercept(y, x).alias("alpha"), slope(y, x).alias("beta")]


def price_fit(trips: DataFrame, y: str = "total_amount", x: str = "trip_distance") -> DataFrame:
    """One row: n (complete pairs), alpha (intercept), beta (slope) of y on x."""
    return trips.agg(*_fit_columns(y, x))


def price_fit_stages(stages: dict[str, DataFrame], y: str = "total_amount", x: str = "trip_distance") -> DataFrame:
    """One fit per stage, every stage present even when empty: stage, n, alpha, beta."""
    out = None
    for name, df in stages.items():
        fit = df.agg(*_fit_columns(y, x)).select(F.lit(name).alias("stage"), "n", "alpha", "beta")
        out = fit if out is None else out.unionByName(fit)
    return out


def price_fit_by_route(cleaned: DataFrame, min_trips: int = 10, y: str = "total_amount", x: str = "trip_distance") -> DataFrame:
    """Per route with more than ``min_trips`` rows: PULocationID, DOLocationID, n, alpha, beta."""
    return (
        cleaned.groupBy(*ROUTE)
        .agg(F.count(F.lit(1)).alias("_rows"), *_fit_columns(y, x))
        .where(F.col("_rows") > min_trips)
        .select(*ROUTE, "n", "alpha", "beta")
    )


def sample_rows(
    df: DataFrame, n: int = 100_000, seed: int = 42, margin_sigmas: float = 10.0, row: Column | None = None
) -> DataFrame:
    """A uniform sample of exactly min(n, rows) rows without replacement, repeatable by seed.

    ``row`` names each row for good, as ``files.file_row()`` does for stored tables;
    the same seed then draws the same rows on any cluster. Without it the draw
    also depends on how the input is split.

    Every row draws a uniform key; the sample is the n smallest keys. To keep the
    final top-n merge small on a big table, rows are first thinned to keys below
    a threshold t = (n + margin_sigmas * sqrt(n) + margin_sigmas^2) / rows, which
    keeps more than n rows except with probability below 1e-20 at the default
    margin; the top-n then runs over about n rows instead of the whole table.
    """
    if n <= 0:
        return df.limit(0)
    rows = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    wanted = float(n) + margin_sigmas * math.sqrt(n) + margin_sigmas**2
    threshold = F.least(F.lit(1.0), F.lit(wanted) / rows)
    drawn = F.rand(seed) if row is None else F.shiftrightunsigned(F.xxhash64(F.lit(seed), row), 11) / F.lit(float(1 << 53))
    keyed = df.withColumn("_key", drawn)
    return keyed.where(F.col("_key") <= threshold).orderBy("_key").limit(n).drop("_key")


def price_predict(trips: DataFrame, n: int = 100_000, seed: int = 42, row: Column | None = None) -> DataFrame:
    """Samples trips and scores them with the raw price line: trip_distance, total_amount, price."""
    fit = price_fit(trips).select(F.struct("alpha", "beta")).scalar()
    sample = sample_rows(trips, n, seed, row=row)
    return sample.select(
        "trip_distance",
        "total_amount",
        (fit["alpha"] + fit["beta"] * F.col("trip_distance")).alias("price"),
    )
