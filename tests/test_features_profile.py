"""Row features, profiles, month filters and fits on small hand-built trips."""

import datetime as dt

from pyspark.sql import functions as F

from cabmeter.operators import features as FT
from cabmeter.operators import months as M
from cabmeter.operators import profile as P
from cabmeter.operators import regression as R
from cabmeter.schema import TRIP_COLUMNS
from tests.conftest import trip, trips_df


def at(y, m, d=1):
    return dt.datetime(y, m, d, 0, 6, 48)


def test_duration_uses_whole_seconds(spark):
    rows = [trip(tpep_pickup_datetime=dt.datetime(2022, 5, 1, 0, 0, 0, 900000),
                 tpep_dropoff_datetime=dt.datetime(2022, 5, 1, 0, 0, 1, 100000))]
    r = FT.with_duration(trips_df(spark, rows)).collect()[0]
    assert r["duration_minutes"] == 1 / 60


def test_ratios_null_on_zero_divisor(spark):
    pickup = dt.datetime(2022, 5, 1, 10, 0, 0)
    rows = [trip(trip_distance=0.0), trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup)]
    got = FT.with_ratios(trips_df(spark, rows)).orderBy("trip_distance").collect()
    assert got[0]["price_per_distance"] is None and got[0]["minutes_per_distance"] is None
    assert got[1]["price_per_minute"] is None


def test_buckets(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (2.5,), (250.0,), (None,), (float("nan"),)], "trip_distance double")
    got = [(r["split"], r["label"]) for r in FT.with_distance_bucket(df).collect()]
    assert got == [(0, "below 0"), (1, "between 0 and 2.5"), (2, "between 2.5 and 5"), (11, "over 250"), (None, None), (None, None)]


def test_histogram_counts_add_up(spark):
    df = spark.createDataFrame([(float(x),) for x in range(-3, 300, 7)] + [(None,)], "trip_distance double")
    h = P.distance_histogram(df).collect()
    assert sum(r["count"] for r in h) == df.count()
    assert abs(sum(r["percent"] for r in h) - 1.0) < 1e-5


def test_top_value_by_count(spark):
    rows = [trip(tpep_pickup_datetime=at(2019, m)) for m in (1, 2, 3, 4, 4, 3, 3)]
    got = {r["column"]: (r["value"], r["count"]) for r in P.top_value_by_count(trips_df(spark, rows)).collect()}
    assert got == {"year": (2019, 7), "month": (3, 3)}


def test_top_value_ties_and_null(spark):
    rows = [trip(tpep_pickup_datetime=at(2020, 5))] * 2 + [trip(tpep_pickup_datetime=at(2019, 6))] * 2
    rows += [trip(tpep_pickup_datetime=None)] * 3
    got = {r["column"]: (r["value"], r["count"]) for r in P.top_value_by_count(trips_df(spark, rows)).collect()}
    assert got == {"year": (None, 3), "month": (None, 3)}
    assert M.dominant_month_filter(trips_df(spark, rows)).count() == 0
    assert M.stray_month_rows(trips_df(spark, rows)).count() == len(rows)


def test_dominant_month_independent_choice_can_keep_nothing(spark):
    rows = [trip(tpep_pickup_datetime=at(2019, 1))] * 3 + [trip(tpep_pickup_datetime=at(2019, 2))] * 3
    rows += [trip(tpep_pickup_datetime=at(2018, 3))] * 4
    df = trips_df(spark, rows)
    assert M.dominant_month_filter(df).count() == 0
    assert M.stray_month_rows(df).count() == 10
    joint = M.dominant_month_joint(df).collect()
    assert {(r["year"], r["month"]) for r in joint} == {(2018, 3)}


def test_dominant_month_keeps_six_of_eight(spark):
    rows = [trip(tpep_pickup_datetime=at(2019, 9))] * 6 + [trip(tpep_pickup_datetime=at(2017, 8)), trip(tpep_pickup_datetime=at(2015, 4))]
    out = M.dominant_month_filter(trips_df(spark, rows))
    assert out.columns == TRIP_COLUMNS + ["year", "month"]
    assert {(r["year"], r["month"]) for r in out.collect()} == {(2019, 9)}
    assert out.count() == 6


def test_empty_profiles_do_not_raise(spark):
    empty = trips_df(spark, [])
    assert P.top_value_by_count(empty).count() == 0
    assert P.profile_nulls(empty).collect()[0][0] == 0
    assert M.dominant_month_filter(empty).count() == 0
    s = P.event_rate_summary(P.event_rate_hourly(empty)).collect()[0]
    assert s["count"] == 0 and s["mean"] is None


def test_one_row_and_constant_column(spark):
    df = trips_df(spark, [trip()])
    c = P.feature_correlations(df).collect()[0]
    assert all(v is None for v in c)
    fit = R.price_fit(df).collect()[0]
    assert fit["n"] == 1 and fit["alpha"] is None and fit["beta"] is None
    d = P.describe(df, ["trip_distance"]).collect()[0]
    assert d["count"] == 1 and d["stddev"] is None


def test_price_fit_line(spark):
    rows = [trip(trip_distance=float(x), total_amount=3.0 + 2.0 * x) for x in range(1, 6)]
    rows.append(trip(trip_distance=float("nan"), total_amount=100.0))
    fit = R.price_fit(trips_df(spark, rows)).collect()[0]
    assert fit["n"] == 5 and abs(fit["alpha"] - 3.0) < 1e-9 and abs(fit["beta"] - 2.0) < 1e-9


def test_sample_rows_exact_size_and_repeatable(spark):
    df = spark.range(2000).select(F.col("id"), (F.col("id") % 10).alias("dup"))
    a = R.sample_rows(df, 150, seed=3)
    b = R.sample_rows(df, 150, seed=3)
    got = [r["id"] for r in a.collect()]
    assert len(got) == 150 and len(set(got)) == 150
    assert sorted(got) == sorted(r["id"] for r in b.collect())
    assert R.sample_rows(df, 5000, seed=1).count() == 2000


def test_sample_rows_respects_multiplicity(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(2,)] * 2, "x int")
    got = [r["x"] for r in R.sample_rows(df, 4, seed=5).collect()]
    assert len(got) == 4 and got.count(1) <= 3 and got.count(2) <= 2
