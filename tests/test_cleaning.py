"""Outlier removal, route tops and neighbourhoods on small hand-built trips."""

import datetime as dt

from pyspark.sql import functions as F

from cabmeter.operators import neighbourhood as N
from cabmeter.operators import outliers as O
from cabmeter.operators import quantiles
from cabmeter.operators import routes as RT
from cabmeter.sources.files import stored
from tests.conftest import trip, trips_df


def two_routes(spark):
    rows = [trip(PULocationID=186, DOLocationID=161, trip_distance=2.0, total_amount=t) for t in (16.7, 16.8, 16.9)]
    rows += [
        trip(PULocationID=187, DOLocationID=162, trip_distance=d, total_amount=t)
        for d, t in [(9.0, 16.8), (7.0, 16.7), (12.0, 17.0), (50.0, 17.1)]
    ]
    return trips_df(spark, rows)


def neighbouring_routes(spark):
    extra = [trip(PULocationID=1, DOLocationID=161, total_amount=t) for t in (14.1, 14.2, 14.3)]
    extra += [trip(PULocationID=185, DOLocationID=161, total_amount=t) for t in (15.1, 15.2, 15.3)]
    return two_routes(spark).unionByName(trips_df(spark, extra))


def test_remove_outliers_drops_the_long_trip(spark):
    df = two_routes(spark)
    kept = O.remove_outliers(df)
    assert kept.columns == df.columns
    assert kept.count() == 6
    assert kept.where(F.col("trip_distance") == 50).count() == 0


def test_flag_names(spark):
    flagged = O.flag_outliers(O.cleaning_features(two_routes(spark)))
    assert {"grp_trip_distance_out", "trip_distance_out"} & set(flagged.columns) == {"grp_trip_distance_out"}
    assert set(O.FLAG_COLUMNS) <= set(flagged.columns)


def test_trip_top_order(spark):
    rows = [tuple(r) for r in RT.trip_top(two_routes(spark)).collect()]
    assert rows == [(187, 162, 17.0), (186, 161, 16.9)]


def test_neighbourhood_top(spark):
    routes = RT.route_max_amount(O.remove_outliers(neighbouring_routes(spark)))
    rows = [tuple(r) for r in N.rank_neighbourhoods(N.neighbourhood_routes(routes)).collect()]
    assert rows == [
        (187, 162, 17.0, 17.0),
        (186, 161, 17.0, 16.9),
        (185, 161, 16.9, 15.3),
        (1, 161, 14.3, 14.3),
    ]


def test_expand_neighbourhood_grid(spark):
    df = spark.createDataFrame([(5, 5, 10), (112, 25, 10)], "PULocationID int, DOLocationID int, total_amount int")
    cells = N.expand_neighbourhood(df)
    assert cells.count() == 18
    got = {(r[0], r[1]) for r in cells.collect()}
    want = {(a, b) for a in (4, 5, 6) for b in (4, 5, 6)} | {(a, b) for a in (111, 112, 113) for b in (24, 25, 26)}
    assert got == want


def test_null_zone_route_keeps_null_neighbourhood(spark):
    rows = [trip(PULocationID=None, DOLocationID=7, total_amount=t) for t in (10.0, 10.1, 10.2)]
    df = trips_df(spark, rows)
    routes = RT.route_max_amount(O.remove_outliers(df))
    assert routes.count() == 1
    joined = N.neighbourhood_routes(routes).collect()
    assert joined[0]["PULocationID"] is None and joined[0]["neighbourhood_total_amount"] is None


def test_iqr_zero_flags_only_the_odd_value(spark):
    rows = [trip(total_amount=t, trip_distance=1.0) for t in (5.0, 5.0, 5.0, 5.0, 6.0)]
    flagged = O.flag_outliers(O.cleaning_features(trips_df(spark, rows)))
    out = sorted((r["total_amount"], r["grp_price_per_distance_out"]) for r in flagged.collect())
    assert out == [(5.0, False)] * 4 + [(6.0, True)]


def test_value_on_fence_is_kept(spark):
    # Distances 1, 2, 3, 6: q1 = 1, q3 = 3, upper fence 6.
    rows = [trip(trip_distance=d, total_amount=10 * d) for d in (1.0, 2.0, 3.0, 6.0)]
    flagged = O.flag_outliers(O.cleaning_features(trips_df(spark, rows)))
    assert flagged.where(F.col("grp_trip_distance_out")).count() == 0


def test_invalid_rows_are_dropped(spark):
    pickup = dt.datetime(2022, 5, 1, 10, 0, 0)
    rows = [
        trip(trip_distance=0.0),
        trip(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup),
        trip(fare_amount=0.0, total_amount=5.0),
        trip(total_amount=None),
    ]
    assert O.cleaning_features(trips_df(spark, rows)).count() == 0


def test_empty_input(spark):
    empty = trips_df(spark, [])
    assert RT.trip_top(empty).count() == 0
    assert O.remove_outliers(empty).count() == 0
    assert N.rank_neighbourhoods(N.neighbourhood_routes(RT.route_max_amount(empty))).count() == 0


def test_routes_need_more_than_two_trips(spark):
    rows = [trip(PULocationID=1, DOLocationID=2)] * 2 + [trip(PULocationID=3, DOLocationID=4)] * 3
    routes = RT.route_max_amount(trips_df(spark, rows))
    assert [(r[0], r[1]) for r in routes.collect()] == [(3, 4)]


def test_a_trip_is_one_row_when_its_route_is_sketched(spark, monkeypatch):
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(quantiles, "stored", noted)
    O.fences(O.cleaning_features(two_routes(spark)))
    below = [part.split("LogicalRDD")[0] for part in plans["value_sketches"].split("Aggregate ")[1:]]
    assert len(below) == 2 and not any("Generate" in part for part in below)


def test_fences_with_null_zones_and_repeated_trips(spark):
    routes = [(1, 2), (1, None), (None, None)]
    rows = [trip(PULocationID=a, DOLocationID=b, trip_distance=float(d)) for a, b in routes for d in (1, 2, 2, 6, 9)]
    found = O.fences(O.cleaning_features(trips_df(spark, rows + [trip(trip_distance=0.0)]))).collect()
    distance = {(r["PULocationID"], r["DOLocationID"]): (r["n"], r["q1"], r["q3"]) for r in found if r["feature"] == "trip_distance"}
    assert distance == dict.fromkeys(routes, (5, 2.0, 6.0))
    assert sorted(r["n"] for r in found if r["scope"] == "all") == [15, 15]
    assert len(found) == 3 * 3 + 2
