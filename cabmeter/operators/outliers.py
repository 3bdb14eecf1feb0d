"""Box-and-whisker outlier removal for trips.

Valid trips (distance, total, fare and duration above zero) are tested five
times: minutes per mile, price per mile and raw distance against the fences of
their route, and minutes per mile and price per mile against the fences of the
whole table. Raw distance gets no whole-table fence, which would discard
ordinary long trips. All five tests see the same rows; filtering happens once.

Plan shape: the fences are aggregates (see ``quantiles``), so no trip row is
ever buffered in a window. Route fences are joined back on the route with
NULL-safe equality (a NULL zone is a route value); the join is planned by
adaptive execution, which broadcasts the fence table when its measured size is
small. They are stored first, so that Spark knows this size; a large one gets a
skew-split sort-merge join. The whole-table fences
are one row, attached as a scalar subquery.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.numeric import ratio
from cabmeter.operators.features import valid_trips
from cabmeter.operators.quantiles import QUARTILES, quartile_fences, value_sketch
from cabmeter.schema import ROUTE
from cabmeter.sources.files import stored

ROUTE_FEATURES = ["minutes_per_distance", "price_per_distance", "trip_distance"]
GLOBAL_FEATURES = ["minutes_per_distance", "price_per_distance"]
FENCE_MULTIPLIER = 1.5


def cleaning_features(trips: DataFrame) -> DataFrame:
    """Valid trips (fare required) with duration_minutes, minutes_per_distance, price_per_distance."""
    return (
        valid_trips(trips, require_fare=True)
        .withColumn("minutes_per_distance", ratio("duration_minutes", "trip_distance"))
        .withColumn("price_per_distance", ratio("total_amount", "trip_distance"))
    )


def _feature_sketches(features: DataFrame, route_names, global_names, by) -> DataFrame:
    """Value sketches of all tests, with the keys that ``fences`` gives them.

    Spark sorts the rows of a task to sketch many groups. So a trip is one row here
    with all its features, and the whole table, which needs no sort, has a pass of its own.
    """
    null_id = F.lit(None).cast("int")
    parts = []
    for keys, names, first in ((ROUTE, route_names, 0), ([], global_names, len(route_names))):
        if names:
            sketched = features.groupBy(*by, *keys).agg(*(value_sketch(f, QUARTILES).alias(f) for f in names))
            tests = (F.struct(F.lit(i).alias("test"), F.col(f)["n"].alias("n"), F.col(f)["_q"].alias("_q")) for i, f in enumerate(names, first))
            parts.append(sketched.select(*by, *((F.col(k) if keys else null_id).alias(k) for k in ROUTE), F.inline(F.array(*tests))))
    return reduce(DataFrame.unionByName, parts)


def fences(
    features: DataFrame,
    route_names=ROUTE_FEATURES,
    global_names=GLOBAL_FEATURES,
    multiplier: float = FENCE_MULTIPLIER,
    accuracy: int | None = None,
    by=(),
) -> DataFrame:
    """Route and whole-table fences from one quartile computation.

    Every valid row contributes one value per route feature (keyed by its route)
    and one per whole-table feature (keyed by scope 'all'), so all five tests
    share the pass that looks into large groups. Columns:
    scope ('route' or 'all'), PULocationID, DOLocationID, feature, n, q1, q3,
    low, high; the route IDs are NULL for scope 'all'. With columns in ``by``, each
    of their values counts as a table of its own, and they come first.
    """
    null_id = F.lit(None).cast("int")
    names = [*route_names, *global_names]
    structs = [
        F.struct(
            *((F.col(k) if i < len(route_names) else null_id).alias(k) for k in ROUTE),
            F.lit(i).alias("test"),
            F.col(f).cast("double").alias("value"),
        )
        for i, f in enumerate(names)
    ]
    stacked = features.select(*by, F.inline(F.array(*structs)))
    sketches = _feature_sketches(features, route_names, global_names, by) if accuracy is None else None
    found = quartile_fences(stacked, [*by, *ROUTE, "test"], "value", multiplier, accuracy, sketches)
    return found.select(
        *by,
        F.when(F.col("test") < len(route_names), "route").otherwise("all").alias("scope"),
        *ROUTE,
        F.element_at(F.array(*map(F.lit, names)), F.col("test") + 1).alias("feature"),
        *(c for c in found.columns if c not in (*by, *ROUTE, "test")),
    )


def route_fences(
    features: DataFrame,
    names=ROUTE_FEATURES,
    multiplier: float = FENCE_MULTIPLIER,
    accuracy: int | None = None,
) -> DataFrame:
    """Per (route, feature) fences: PULocationID, DOLocationID, feature, n, q1, q3, low, high."""
    return fences(features, names, [], multiplier, accuracy).select(
        *ROUTE, "feature", "n", "q1", "q3", "low", "high"
    )


def global_fences(
    features: DataFrame,
    names=GLOBAL_FEATURES,
    multiplier: float = FENCE_MULTIPLIER,
    accuracy: int | None = None,
) -> DataFrame:
    """Whole-table fences per feature: feature, n, q1, q3, low, high."""
    return fences(features, [], names, multiplier, accuracy).select("feature", "n", "q1", "q3", "low", "high")


def _out(value, low, high):
    v = F.col(value)
    return (v < low) | (v > high)


def _with_group_flags(features: DataFrame, fence_table: DataFrame, names, keys, prefix: str) -> DataFrame:
    """Adds ``<prefix><feature>_out`` from fences with one row per group of ``keys`` and feature (NULL-safe join)."""
    wide = fence_table.groupBy(*keys).agg(
        *[F.max(F.when(F.col("feature") == f, F.col(b))).alias(f"_{b}_{f}") for f in names for b in ("low", "high")]
    )
    w = wide.withColumnsRenamed({k: f"_fence_{k}" for k in keys})
    cond = None
    for k in keys:
        term = features[k].eqNullSafe(w[f"_fence_{k}"])
        cond = term if cond is None else cond & term
    joined = features.join(w, cond, "left")
    flags = {f"{prefix}{f}_out": _out(f, F.col(f"_low_{f}"), F.col(f"_high_{f}")) for f in names}
    return joined.withColumns(flags).select(*features.columns, *flags)


def _with_route_flags(features: DataFrame, fence_table: DataFrame, names, by=()) -> DataFrame:
    """Adds ``grp_<feature>_out`` from the route rows of a fence table."""
    return _with_group_flags(features, fence_table.where(F.col("scope") == "route"), names, [*by, *ROUTE], "grp_")


def _with_global_flags(features: DataFrame, fence_table: DataFrame, names) -> DataFrame:
    """Adds ``<feature>_out`` from the whole-table rows of a fence table, attached as one scalar subquery."""
    row = fence_table.where(F.col("scope") == "all").agg(
        F.struct(
            *[F.max(F.when(F.col("feature") == f, F.col(b))).alias(f"{b}_{f}") for f in names for b in ("low", "high")]
        )
    ).scalar()
    flags = {f"{f}_out": _out(f, row[f"low_{f}"], row[f"high_{f}"]) for f in names}
    return features.withColumns(flags)


def flag_route_outliers(
    features: DataFrame,
    names=ROUTE_FEATURES,
    multiplier: float = FENCE_MULTIPLIER,
    accuracy: int | None = None,
) -> DataFrame:
    """Adds ``grp_<feature>_out`` for each feature, against its route's fences.

    A value on a fence is kept (False); a NULL value gives a NULL flag.
    """
    table = stored(fences(features, names, [], multiplier, accuracy), "fences")
    return _with_route_flags(features, table, names)


def flag_global_outliers(
    features: DataFrame,
    names=GLOBAL_FEATURES,
    multiplier: float = FENCE_MULTIPLIER,
    accuracy: int | None = None,
) -> DataFrame:
    """Adds ``<feature>_out`` for each feature, against the whole table's fences."""
    table = stored(fences(features, [], names, multiplier, accuracy), "fences")
    return _with_global_flags(features, table, names)


def flag_outliers(
    features: DataFrame,
    multiplier: float = FENCE_MULTIPLIER,
    accuracy: int | None = None,
    by=(),
) -> DataFrame:
    """All five flags on the same rows: three route flags, then two whole-table flags.

    The fence table (one row per route and feature, plus two) is computed once
    and stored under the session's checkpoint directory, so the route join and
    the whole-table scalar both read that small table instead of recomputing the
    quartiles; this runs the fence job when the flags are defined. With columns in
    ``by``, each of their values is judged as a table of its own.
    """
    table = stored(fences(features, ROUTE_FEATURES, GLOBAL_FEATURES, multiplier, accuracy, by), "fences")
    grouped = _with_route_flags(features, table, ROUTE_FEATURES, by)
    if by:
        return _with_group_flags(grouped, table.where(F.col("scope") == "all"), GLOBAL_FEATURES, by, "")
    return _with_global_flags(grouped, table, GLOBAL_FEATURES)


FLAG_COLUMNS = [f"grp_{f}_out" for f in ROUTE_FEATURES] + [f"{f}_out" for f in GLOBAL_FEATURES]


def within_fences() -> Column:
    """True for a flagged row that is out in none of the five tests."""
    return reduce(and_, [~F.col(f) for f in FLAG_COLUMNS])


def route_outlier_share(trips: DataFrame) -> DataFrame:
    """Per route: valid trips, how many fail each of the five tests, and the share that cleaning keeps.

    A trip that fails several tests counts in each. Sorted by ``kept_share``, the
    routes that cleaning hits hardest come first.
    """
    kept = F.count_if(F.coalesce(within_fences(), F.lit(False)))
    return (
        flag_outliers(cleaning_features(trips))
        .groupBy(*ROUTE)
        .agg(
            F.count(F.lit(1)).alias("valid_trips"),
            *[F.count_if(F.col(f)).alias(f) for f in FLAG_COLUMNS],
            (kept / F.count(F.lit(1))).alias("kept_share"),
        )
    )


def remove_outliers(
    trips: DataFrame,
    multiplier: float = FENCE_MULTIPLIER,
    accuracy: int | None = None,
    by=(),
) -> DataFrame:
    """Valid trips outside none of the five fences, with exactly the input's columns.

    ``accuracy=None`` uses exact discrete quartiles; an integer uses
    ``percentile_approx`` at that accuracy (10,000 bounds the rank error to
    n / 10,000 with fixed memory per group). With ``by=["year", "month"]`` each
    month is cleaned on its own, all of them in one pass.
    """
    flagged = flag_outliers(cleaning_features(trips), multiplier, accuracy, by)
    return flagged.where(within_fences()).select(*trips.columns)
