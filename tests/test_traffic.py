"""Jobs on traffic whose result no SQL statement fixes, and small cases of those that have one."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.operators import daily, demand, doubles, hotspots, importance, waits
from cabmeter.operators.months import dominant_month_filter
from cabmeter.plans import tables, traffic
from cabmeter.schema import TRIP_COLUMNS
from cabmeter.sources.files import stored
from conftest import trip, trips_df


def at(day, hour=0, minute=0):
    return dt.datetime(2022, 5, day, hour, minute)


def between(start, end, **columns):
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=end, **columns)


def test_waits_reach_over_hours_and_count_the_same_instant(spark):
    rows = [
        between(at(1, 8), at(1, 9), PULocationID=1, DOLocationID=2),
        between(at(1, 9), at(1, 9, 30), PULocationID=2, DOLocationID=1),
        between(at(2, 7), at(2, 6), PULocationID=1, DOLocationID=2),  # no true drop-off, but a pickup
    ]
    found = {r["zone"]: (r["next_pickup_datetime"], r["wait_minutes"]) for r in waits.next_pickup_wait(trips_df(spark, rows)).collect()}
    assert found == {2: (at(1, 9), 0.0), 1: (at(2, 7), 21.5 * 60)}
    assert waits.next_pickup_wait(trips_df(spark, [rows[0]])).first()["wait_minutes"] is None
    assert waits.next_pickup_wait(trips_df(spark, [])).count() == 0


def test_days_that_a_long_trip_passes_through(spark):
    rows = [between(at(1, 12), at(4)), between(at(1, 13), at(1, 14)), between(at(1, 14), at(1, 15)), between(at(9), at(8)), between(at(6), at(6))]
    found = waits.trips_under_way(trips_df(spark, rows)).orderBy("day").collect()
    assert [tuple(r) for r in found] == [(at(1).date(), 2, at(1, 13)), (at(2).date(), 1, at(2)), (at(3).date(), 1, at(3))]
    assert waits.trips_under_way(trips_df(spark, [])).count() == 0


def test_near_doubles_do_not_carry_over(spark):
    def ride(second, miles, **columns):
        start = at(1) + dt.timedelta(seconds=second)
        return between(start, start + dt.timedelta(minutes=9), trip_distance=miles, **columns)

    rows = [ride(0, 3.1), ride(0, 3.1), ride(60, 3.2), ride(120, 3.3), ride(0, 3.21), ride(0, 3.1, DOLocationID=None)]
    found = doubles.near_double_trips(trips_df(spark, rows)).collect()
    assert sorted((r["trip_distance"], r["near_doubles"]) for r in found) == [(3.1, 2), (3.1, 2), (3.2, 4), (3.21, 1), (3.3, 1)]


def test_near_doubles_match_a_comparison_of_all_pairs(spark):
    rnd, start = random.Random(3), dt.datetime(1969, 12, 31, 23, 55)
    rows = []
    for _ in range(250):
        pickup = start + dt.timedelta(seconds=rnd.choice([20, 30]) * rnd.randint(0, 40))
        zones = {"PULocationID": rnd.choice([1, 2, None]), "DOLocationID": 3}
        rows.append(trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + dt.timedelta(seconds=rnd.choice([600, 640])), trip_distance=rnd.choice([2.0, 2.1, 2.3]), **zones))
    rows += rows[:20]
    compared = [tuple(r[TRIP_COLUMNS.index(c)] for c in doubles.COMPARED) for r in rows]

    def near(a, b):
        close = all(abs((x - y).total_seconds()) <= 60 for x, y in zip(a[:2], b[:2]))
        return None not in a and a[2:4] == b[2:4] and close and abs(round(a[4] * 100) - round(b[4] * 100)) <= 10

    counts = [sum(near(a, b) for j, b in enumerate(compared) if i != j) for i, a in enumerate(compared)]
    expected = sorted((*a, n) for a, n in zip(compared, counts) if n)
    found = doubles.near_double_trips(trips_df(spark, rows)).collect()
    assert sorted(map(tuple, found)) == expected and len(expected) > 100


def test_near_doubles_read_and_shuffle_the_trips_once(spark, workdir, monkeypatch):
    trips_df(spark, [trip()] * 3).write.parquet(f"{workdir}/trips")
    plans = []

    def noted(df, name):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        return stored(df, name)

    monkeypatch.setattr(doubles, "stored", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert doubles.near_double_trips(spark.read.parquet(f"{workdir}/trips")).count() == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    (plan,) = plans
    assert "SortMergeJoin" in plan and "ReusedExchange" in plan and plan.count("FileScan") == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_importance_solves_its_equation(spark, data_root, folder):
    trips = tables.trips(spark, f"{data_root}/{folder}")
    links = trips.groupBy("PULocationID", "DOLocationID").count().dropna().collect()
    found = {r["zone"]: r["importance"] for r in importance.zone_importance(trips).collect()}
    zones = sorted({z for a, b, _ in links for z in (a, b)})
    place = {z: i for i, z in enumerate(zones)}
    share = np.zeros((len(zones), len(zones)))
    for a, b, n in links:
        share[place[b], place[a]] += n
    leaving = share.sum(axis=0)
    share = np.where(leaving > 0, share / np.maximum(leaving, 1), 1 / len(zones))
    exact = np.linalg.solve(np.eye(len(zones)) - 0.85 * share, np.full(len(zones), 0.15 / len(zones)))
    assert found.keys() == set(zones) and all(math.isclose(found[z], exact[i], rel_tol=1e-6) for z, i in place.items())


def test_importance_of_few_zones(spark):
    one_way = importance.zone_importance(trips_df(spark, [trip(PULocationID=1, DOLocationID=2), trip(PULocationID=None, DOLocationID=2)]))
    found = {r["zone"]: r["importance"] for r in one_way.collect()}
    assert math.isclose(found[1], 0.5 / 1.425, rel_tol=1e-6) and math.isclose(sum(found.values()), 1)
    assert importance.zone_importance(trips_df(spark, [])).count() == 0


def test_ranges_are_answered_within_their_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    kept = [(r[0].date(), (r[1], r[2]), r[3]) for r in dominant_month_filter(tables.trips(spark, folder)).select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount").collect()]
    found = traffic.daily_sketches(spark, folder).collect()
    assert len(found) == 31 * 32 / 2
    for r in found[::7]:
        own = [row for row in kept if r["first_day"] <= row[0] <= r["last_day"]]
        totals, routes = np.array([t for *_, t in own]), len({route for _, route, _ in own})
        assert r["trips"] == len(own) and abs(r["routes"] - routes) <= 0.1 * routes
        for value, low, high in ((r["median_total"], 0.48, 0.52), (r["p95_total"], 0.93, 0.97)):
            assert value in totals and (totals < value).mean() <= high and (totals <= value).mean() >= low


def test_summaries_of_odd_days(spark):
    rows = [trip(tpep_pickup_datetime=at(1), total_amount=None), trip(tpep_pickup_datetime=at(3)), trip(tpep_pickup_datetime=None)]
    found = daily.day_ranges(daily.daily_summaries(trips_df(spark, rows))).orderBy("first_day", "last_day").collect()
    assert [(r["trips"], r["routes"], r["median_total"]) for r in found] == [(1, 1, None), (2, 1, 16.7), (1, 1, 16.7)]


def test_hotspots_link_over_corners(spark):
    places = [(-74.001, 40.57)] * 3 + [(-73.996, 40.575)] * 2 + [(-73.9, 40.0)] + [(0.0, 0.0)] * 9 + [(None, 1.0)]
    trips = spark.createDataFrame(places, "pickup_longitude double, pickup_latitude double")
    found = hotspots.pickup_hotspots(trips, one_in=3).collect()
    assert [tuple(r)[:4] for r in found] == [(-14801, 8114, 2, 5)]
    assert math.isclose(found[0]["longitude"], -73.999)
    assert hotspots.pickup_hotspots(trips.limit(0)).count() == 0


def test_forecast_beats_last_week_and_ignores_later_trips(spark, data_root):
    trips = tables.trips(spark, f"{data_root}/sf0.01")
    rows = demand.demand_forecast(trips).collect()
    assert len(rows) == len({r["zone"] for r in rows}) * 7 * 24
    error, naive = (sum((r[c] - r["pickups"]) ** 2 for r in rows) for c in ("forecast", "naive"))
    assert error <= 0.8**2 * naive and min(r["forecast"] for r in rows) >= 0
    fewer = demand.demand_forecast(trips.where((F.dayofmonth("tpep_pickup_datetime") < 25) | (F.col("PULocationID") > 100)))
    assert {(r["zone"], r["hour_start"]): r["forecast"] for r in fewer.collect()} == {(r["zone"], r["hour_start"]): r["forecast"] for r in rows}
    kept = dominant_month_filter(trips).where(F.dayofmonth("tpep_pickup_datetime") >= 25).groupBy("PULocationID").count()
    seen = {r[0]: r[1] for r in kept.collect()}
    assert sum(r["pickups"] for r in rows) == sum(seen.get(z, 0) for z in {r["zone"] for r in rows})
    assert demand.demand_forecast(trips_df(spark, [])).count() == 0
