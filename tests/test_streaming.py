"""Streaming jobs over arriving files agree with the batch jobs and survive restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cabmeter.operators import profile as P
from cabmeter.operators import quantiles
from cabmeter.operators import routes as RT
from cabmeter.schema import TRIP_COLUMNS
from cabmeter.sources.files import stored
from cabmeter.streaming import jobs
from tests.conftest import trip, trips_df


def write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        trips_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_month_stream_restarts_without_duplicates(spark, workdir):
    incoming = f"{workdir}/in"
    may = [trip(tpep_pickup_datetime=dt.datetime(2022, 5, 3, 1, 0, 0))] * 3
    stray = [trip(tpep_pickup_datetime=dt.datetime(2022, 4, 30, 23, 0, 0)), trip(tpep_pickup_datetime=None)]
    write_batches(spark, incoming, [may + stray])
    args = (2022, 5, f"{workdir}/t", f"{workdir}/s", f"{workdir}/ck")
    jobs.ingest_month_stream(jobs.trip_stream(spark, incoming), *args)
    write_batches(spark, incoming, [may])
    table, strays = jobs.ingest_month_stream(jobs.trip_stream(spark, incoming), *args)
    assert table.count() == 6 and strays.count() == 2
    table, strays = jobs.ingest_month_stream(jobs.trip_stream(spark, incoming), *args)
    assert table.count() == 6 and strays.count() == 2


def test_running_aggregates_match_batch(spark, workdir):
    incoming = f"{workdir}/in"
    b1 = [trip(trip_distance=float(d), total_amount=10.0 + d) for d in range(0, 30, 3)]
    b2 = [trip(trip_distance=None, VendorID=None), trip(PULocationID=7, total_amount=50.0)] * 2
    write_batches(spark, incoming, [b1, b2])
    batch = trips_df(spark, b1 + b2)
    hist = jobs.run_complete(jobs.running_histogram(jobs.trip_stream(spark, incoming)), f"{workdir}/h", f"{workdir}/ck1")
    want = {r["split"]: r["count"] for r in P.distance_histogram(batch).collect()}
    assert {r["split"]: r["count"] for r in hist.collect()} == want
    nulls = jobs.run_complete(jobs.running_nulls(jobs.trip_stream(spark, incoming)), f"{workdir}/n", f"{workdir}/ck2").collect()[0]
    assert nulls["rows"] == 14 and nulls["VendorID_nulls"] == 2 and nulls["trip_distance_nulls"] == 2
    hourly = jobs.run_complete(jobs.hourly_pickups(jobs.trip_stream(spark, incoming)), f"{workdir}/e", f"{workdir}/ck3").collect()
    assert sum(r["count"] for r in hourly) == 14


def test_trip_top_stream_equals_batch(spark, workdir):
    incoming = f"{workdir}/in"
    b1 = [trip(PULocationID=186, DOLocationID=161, total_amount=t) for t in (16.7, 16.8, 16.9)]
    b2 = [trip(PULocationID=187, DOLocationID=162, trip_distance=d, total_amount=t) for d, t in [(9.0, 16.8), (7.0, 16.7), (12.0, 17.0), (50.0, 17.1)]]
    write_batches(spark, incoming, [b1, b2])
    got = jobs.trip_top_stream(jobs.trip_stream(spark, incoming), f"{workdir}/seen", f"{workdir}/out", f"{workdir}/ck")
    want = RT.trip_top(trips_df(spark, b1 + b2))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_trip_top_stream_sketches_each_trip_seen_as_one_row(spark, workdir, monkeypatch):
    plans = []

    def noted(df, name):
        if name == "value_sketches":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(quantiles, "stored", noted)
    unknown_zone = [trip(PULocationID=None, total_amount=t) for t in (20.0, 20.0, 21.0)]
    write_batches(spark, f"{workdir}/in", [unknown_zone[:2], unknown_zone[2:] + [trip()] * 2])
    trips = jobs.trip_stream(spark, f"{workdir}/in", 1)
    args = (f"{workdir}/seen", f"{workdir}/out", f"{workdir}/ck")
    assert [tuple(r) for r in jobs.trip_top_stream(trips, *args).collect()] == [(None, 161, 21.0)]
    below = [part.split("Relation ")[0] for part in plans[0].split("Aggregate ")[1:]]
    assert len(below) == 2 and not any("Generate" in part for part in below)


def test_csv_stream_parses_each_file_once(spark, workdir):
    header = ",".join(TRIP_COLUMNS)
    good = "1,2022-05-01 00:01:28,2022-05-01 00:18:04,1,4.73,1,N,142,239,1,18.5,0.5,0.5,1.92,0,0.3,24.22,2.5"
    # Made-up CSV file contents for the test.
    for name, body in [("a.csv", [header, good, good, "N/A"]), ("b.csv", [header, good, header])]:
        spark.createDataFrame([(line,) for line in body], "value string").coalesce(1).write.mode("append").text(f"{workdir}/in/{name}")
    args = (f"{workdir}/t", f"{workdir}/q", f"{workdir}/ck")
    jobs.ingest_csv_stream(jobs.csv_line_stream(spark, f"{workdir}/in"), *args)
    table, quarantine = jobs.ingest_csv_stream(jobs.csv_line_stream(spark, f"{workdir}/in"), *args)
    assert table.count() == 3
    assert [r["reason"] for r in quarantine.collect()] == ["field_count"]
    assert table.where(F.col("month") == 5).count() == 3


def test_jobs_wait_for_the_first_file(spark, workdir):
    incoming = f"{workdir}/in"
    os.makedirs(incoming)
    trips = jobs.trip_stream(spark, incoming)
    running = {"h": jobs.running_histogram, "n": jobs.running_nulls, "e": jobs.hourly_pickups, "r": jobs.route_max_valid}
    for name, aggregate in running.items():
        found = jobs.run_complete(aggregate(trips), f"{workdir}/{name}", f"{workdir}/ck_{name}")
        assert found.columns == aggregate(trips).columns and found.count() == 0
    month = (2022, 5, f"{workdir}/t", f"{workdir}/s", f"{workdir}/ck_m")
    top = (f"{workdir}/seen", f"{workdir}/top", f"{workdir}/ck_t")
    text = (f"{workdir}/ct", f"{workdir}/cq", f"{workdir}/ck_c")
    assert [t.count() for t in jobs.ingest_month_stream(trips, *month)] == [0, 0]
    assert [t.count() for t in jobs.ingest_csv_stream(jobs.csv_line_stream(spark, incoming), *text)] == [0, 0]
    assert jobs.trip_top_stream(trips, *top).count() == 0

    rows = [trip(total_amount=t) for t in (5.0, 9.0, 7.0)] + [trip(total_amount=99.0, fare_amount=0.0), trip(PULocationID=None)]
    write_batches(spark, incoming, [rows])
    found = jobs.run_complete(jobs.route_max_valid(trips), f"{workdir}/r", f"{workdir}/ck_r").collect()
    assert {tuple(r) for r in found} == {(186, 161, 9.0, 3), (None, 161, 16.7, 1)}
    assert [tuple(r) for r in jobs.trip_top_stream(trips, *top).collect()] == [(186, 161, 9.0)]
    assert jobs.run_complete(jobs.running_nulls(trips), f"{workdir}/n", f"{workdir}/ck_n").first()["PULocationID_nulls"] == 1


def test_late_pickups_join_spells(spark, workdir):
    def at(*minutes, zone=7):
        return [trip(PULocationID=zone, tpep_pickup_datetime=dt.datetime(2022, 5, 1, 12) + dt.timedelta(minutes=m)) for m in minutes]

    def spells():
        found = jobs.run_complete(jobs.zone_spells(jobs.trip_stream(spark, f"{workdir}/in")), f"{workdir}/out", f"{workdir}/ck")
        return sorted((r["zone"] or 0, r["spell_start"].minute, r["spell_end"].minute, r["pickups"]) for r in found.collect())

    write_batches(spark, f"{workdir}/in", [at(0, 15, 15, 40) + at(3, zone=None) + [trip(tpep_pickup_datetime=None)]])
    assert spells() == [(0, 3, 3, 1), (7, 0, 0, 1), (7, 15, 15, 2), (7, 40, 40, 1)]
    write_batches(spark, f"{workdir}/in", [at(27, 1)])
    assert spells() == [(0, 3, 3, 1), (7, 0, 40, 6)]


def test_copies_are_dropped_however_late(spark, workdir):
    def unique():
        return jobs.unique_trips_stream(jobs.trip_stream(spark, f"{workdir}/in", 1), f"{workdir}/t", f"{workdir}/ck")

    far_off = trip(tpep_pickup_datetime=dt.datetime(2088, 1, 1))
    first = [trip(), trip(), trip(VendorID=None), trip(extra=0.0), trip(tpep_pickup_datetime=None), far_off]
    second = [trip(), trip(VendorID=None), trip(extra=-0.0), trip(store_and_fwd_flag="n"), trip(tpep_pickup_datetime=None), trip(extra=1.0)]
    write_batches(spark, f"{workdir}/in", [first, first[:2]])
    assert unique().count() == 5
    write_batches(spark, f"{workdir}/in", [second, second])
    found = unique()
    assert found.columns == TRIP_COLUMNS and found.count() == 7
    write_batches(spark, f"{workdir}/in", [first + second])
    assert unique().count() == 7
