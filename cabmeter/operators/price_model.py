"""Trip prices learned from distance, duration, rate code and payment type.

A distance-only price line misses waiting time, flat airport fares and tips, which
only card payments record. The model here is one least-squares fit over those
terms. Its normal equations are sums over the training rows, so the fit is one
pass whose result has a fixed size, however many trips there are.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.time import duration_minutes, utc_date
from cabmeter.operators.regression import price_fit
from cabmeter.schema import DROPOFF, PICKUP, ROUTE

#: From this day of the month on, trips are priced; the days before are learned from.
FIRST_PRICED_DAY = 25
#: Codes with a term of their own; any other code, and NULL, shares the base price.
RATE_CODES = range(1, 7)
PAYMENT_TYPES = range(1, 5)


def _terms() -> dict[str, Column]:
    """The model's inputs, none of them ever NULL."""
    distance = F.coalesce(F.col("trip_distance"), F.lit(0.0))
    minutes = F.coalesce(duration_minutes(PICKUP, DROPOFF), F.lit(0.0))
    terms = {"_distance": distance, "_minutes": minutes}
    for column, codes in (("RatecodeID", RATE_CODES), ("payment_type", PAYMENT_TYPES)):
        for code in codes:
            has = F.coalesce(F.col(column) == code, F.lit(False)).cast("double")
            terms |= {f"_{column}_{code}": has, f"_{column}_{code}_distance": has * distance}
    return terms


def price_late_trips(cleaned: DataFrame) -> DataFrame:
    """Prices the trips of each month's last days with a model of the earlier days.

    Returns one row per trip picked up on ``FIRST_PRICED_DAY`` or later (UTC): its
    times, route, distance and total, ``line_price`` (the distance-only line of the
    training trips, NULL if their distances don't differ) and ``price``. Both are
    NULL when there is nothing to learn from. Runs the fit when it is called.
    """
    terms = _terms()
    late = F.dayofmonth(utc_date(PICKUP)) >= FIRST_PRICED_DAY
    training = cleaned.where(~late)
    line = price_fit(training).select(F.struct("alpha", "beta")).scalar()
    priced = cleaned.where(late).withColumn("line_price", line["alpha"] + line["beta"] * F.col("trip_distance"))
    if training.isEmpty():
        priced = priced.withColumn("price", F.lit(None).cast("double"))
    else:
        assembler = VectorAssembler(inputCols=list(terms), outputCol="_terms")
        fit = LinearRegression(
            featuresCol="_terms", labelCol="total_amount", predictionCol="price", solver="normal", regParam=1e-6
        ).fit(assembler.transform(training.withColumns(terms)))
        priced = fit.transform(assembler.transform(priced.withColumns(terms)))
    return priced.select(PICKUP, DROPOFF, *ROUTE, "trip_distance", "total_amount", "line_price", "price")
