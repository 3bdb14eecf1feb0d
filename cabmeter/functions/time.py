"""Calendar fields and durations of trip timestamps, computed in UTC.

Every field is derived from epoch seconds, so results do not depend on the
session time zone. All expressions are built-in Spark functions and stay inside
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch, fractions dropped (floored)."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts) -> Column:
    return F.month(utc_date(ts))


def utc_day_of_year(ts) -> Column:
    return F.dayofyear(utc_date(ts))


def utc_hour(ts) -> Column:
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def duration_minutes(pickup, dropoff) -> Column:
    """(drop-off - pickup) in whole epoch seconds, divided by 60.

    Fractional, and zero or negative when the clock data is wrong; NULL when
    either time is NULL.
    """
    return (epoch_seconds(dropoff) - epoch_seconds(pickup)) / F.lit(60.0)
