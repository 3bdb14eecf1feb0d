"""Grouped quantiles and interquartile fences.

Exact quantiles use the discrete definition: over the n non-null values of a
group, sorted ascending, the p-quantile is the value at rank ceil(p * n)
(1-based), so it is always an observed value and never interpolated.

``exact_quantiles`` sketches every group first (``percentile_approx``, combined
map-side). Of a group with fewer values than half the sketch's accuracy every
value is kept, so its quantiles are exact already. For a larger group the sketch
is a bracket: values below it are only counted, and the few inside are counted one
by one until the wanted rank is reached. So one group may hold any share of the
rows: its values never come together in one task.

``approx_quantiles`` is the sketch alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.sources.files import stored

_ALL = "all_rows"
QUARTILES = {"q1": 0.25, "q3": 0.75}
ACCURACY = 20_000


def _null_safe(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[f"_{c}"])
        cond = term if cond is None else cond & term
    return cond


def value_sketch(value: str, probs: dict[str, float], accuracy: int = ACCURACY) -> Column:
    """Aggregate that ``exact_quantiles`` starts from: ``n`` and ``_q``, each wanted quantile with its bracket."""
    # The sketch may be off by 1 / accuracy of the rows; the bracket leaves five times as much on both sides.
    margin = 5 / accuracy
    asked = [float(q) for p in probs.values() for q in (p, max(0.0, p - margin), min(1.0, p + margin))]
    v = F.col(value).cast("double")
    return F.struct(F.count(v).alias("n"), F.percentile_approx(v, asked, accuracy).alias("_q"))


def exact_quantiles(
    df: DataFrame,
    keys,
    value: str,
    probs: dict[str, float],
    accuracy: int = ACCURACY,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Exact discrete quantiles of ``value`` per group of ``keys``.

    Returns one row per group with at least one non-null value: the keys, ``n``
    (the non-null count, repeated rows counting each time) and one column per
    entry of ``probs`` (name -> probability in (0, 1]). NULL keys form groups.
    An empty ``keys`` list means one group over the whole table. ``accuracy`` only
    decides which groups count as large. Runs a job that stores the sketches.

    A caller that can sketch the same groups from fewer rows than ``df`` has gives
    them as ``sketches``: the keys and the fields of ``value_sketch``.
    """
    names = list(probs)
    if not keys:
        return exact_quantiles(df.withColumn(_ALL, F.lit(0)), [_ALL], value, probs, accuracy).drop(_ALL)
    values = df.select(*(F.col(k) for k in keys), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if sketches is None:
        sketches = values.groupBy(*keys).agg(value_sketch("_v", probs, accuracy).alias("_sketch")).select(*keys, "_sketch.*")
    found = stored(sketches.where("n > 0"), "value_sketches")
    large = F.col("n") >= accuracy // 2
    small = found.where(~large).select(*keys, "n", *(F.col("_q")[3 * i].alias(name) for i, name in enumerate(names)))
    brackets = F.array(
        *(
            F.struct(F.lit(name).alias("_name"), F.ceil(F.lit(float(p)) * F.col("n")).alias("_rank"), F.col("_q")[3 * i + 1].alias("_low"), F.col("_q")[3 * i + 2].alias("_high"))
            for i, (name, p) in enumerate(probs.items())
        )
    )
    hot = stored(found.where(large).select(*(F.col(k).alias(f"_{k}") for k in keys), "n", brackets.alias("_brackets")), "value_brackets")
    if hot.isEmpty():
        return small

    inside = values.join(hot, _null_safe(values, hot, keys)).select(*keys, "n", "_v", F.inline("_brackets")).where(F.col("_v") <= F.col("_high"))
    place = F.when(F.col("_v") >= F.col("_low"), F.col("_v"))
    group = [*keys, "n", "_name", "_rank"]
    counts = inside.groupBy(*group, place.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    so_far = F.sum("_c").over(Window.partitionBy(*group).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    hits = counts.withColumn("_sum", so_far).where((F.col("_sum") >= F.col("_rank")) & (F.col("_sum") - F.col("_c") < F.col("_rank")))
    exact = hits.groupBy(*keys, "n").agg(*(F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in names))
    return small.unionByName(exact)


def approx_quantiles(
    df: DataFrame,
    keys,
    value: str,
    probs: dict[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group with ``percentile_approx``.

    The rank error is at most n / accuracy. Sketches are combined map-side, so
    hot groups cost no more than any other. Same output shape as
    ``exact_quantiles``.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    names = list(probs)
    q = F.percentile_approx(v, [float(probs[n]) for n in names], accuracy)
    agg = [F.count(v).alias("n"), q.alias("_qs")]
    grouped = df.groupBy(*keys).agg(*agg) if keys else df.agg(*agg)
    out = grouped.where(F.col("n") > 0).select(
        *keys, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)]
    )
    return out


def quartile_fences(
    df: DataFrame,
    keys,
    value: str,
    multiplier: float = 1.5,
    accuracy: int | None = None,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Interquartile fences per group: keys, n, q1, q3, low, high.

    low = q1 - multiplier * (q3 - q1); high = q3 + multiplier * (q3 - q1).
    ``accuracy=None`` gives exact discrete quartiles, from ``sketches`` if given; an
    integer uses ``percentile_approx`` at that accuracy.
    """
    if accuracy is None:
        q = exact_quantiles(df, keys, value, QUARTILES, sketches=sketches)
    else:
        q = approx_quantiles(df, keys, value, QUARTILES, accuracy)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("low", F.col("q1") - F.lit(multiplier) * iqr).withColumn(
        "high", F.col("q3") + F.lit(multiplier) * iqr
    )
