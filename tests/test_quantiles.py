"""Exact grouped quantiles against a brute-force computation."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cabmeter.operators.quantiles import approx_quantiles, exact_quantiles, quartile_fences


def brute(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[math.ceil(p * len(vals)) - 1]


@pytest.mark.parametrize("accuracy", [20_000, 8002, 8000, 1000, 100])
def test_exact_quantiles_match_brute_force_with_a_hot_group(spark, accuracy):
    rnd = random.Random(7)
    rows = []
    # One hot group holds most rows; others are tiny; NULL keys and values occur.
    for _ in range(4000):
        rows.append(("hot", 1, rnd.choice([rnd.random() * 100, float(rnd.randint(0, 20))])))
    for g in range(60):
        for _ in range(rnd.randint(1, 9)):
            rows.append((f"g{g}", g % 3, float(rnd.randint(-5, 5))))
    rows += [(None, None, 1.0), (None, None, 3.0), ("hot", 1, None), ("nulls", 0, None)]
    df = spark.createDataFrame(rows, "k string, j int, v double")
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.75, "top": 1.0}
    rows_by_group = exact_quantiles(df.repartition(5), ["k", "j"], "v", probs, accuracy=accuracy)
    got = {(r["k"], r["j"]): r for r in rows_by_group.collect()}
    groups = {}
    for k, j, v in rows:
        groups.setdefault((k, j), []).append(v)
    expect_keys = {key for key, vals in groups.items() if any(v is not None for v in vals)}
    assert set(got) == expect_keys
    for key in expect_keys:
        vals = groups[key]
        assert got[key]["n"] == sum(v is not None for v in vals)
        for name, p in probs.items():
            assert got[key][name] == brute(vals, p), (key, name)


def test_whole_table_quantiles_and_repartition_invariance(spark):
    values = [float(v) for v in range(1, 9)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for parts in (1, 3, 8):
        for accuracy in (20_000, 10):
            r = exact_quantiles(df.repartition(parts), [], "v", {"q1": 0.25, "q3": 0.75}, accuracy).collect()[0]
            assert (r["q1"], r["q3"]) == (2.0, 6.0)


def test_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (6.0,)], "v double")
    r = quartile_fences(df, [], "v").collect()[0]
    assert (r["q1"], r["q3"], r["low"], r["high"]) == (1.0, 3.0, -2.0, 6.0)


def test_approx_quantiles_rank_error(spark):
    n = 5000
    df = spark.range(n).select((F.col("id") * 7 % n).cast("double").alias("v"))
    r = approx_quantiles(df, [], "v", {"q1": 0.25, "q3": 0.75}, accuracy=1000).collect()[0]
    assert abs(r["q1"] - (math.ceil(0.25 * n) - 1)) <= n / 1000 + 1
    assert abs(r["q3"] - (math.ceil(0.75 * n) - 1)) <= n / 1000 + 1


def test_empty_input(spark):
    df = spark.createDataFrame([], "k int, v double")
    assert exact_quantiles(df, ["k"], "v", {"q1": 0.25}).count() == 0
    assert exact_quantiles(df, [], "v", {"q1": 0.25}).count() == 0
