"""Inputs that are empty, cut short or laid out differently."""

import datetime as dt
import os

import pandas as pd
import pytest

from cabmeter.operators import outliers, profile
from cabmeter.plans import cleaning, reports
from cabmeter.schema import LEGACY_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from cabmeter.sources import files
from cabmeter.streaming import jobs
from tests.conftest import trip, trips_df


@pytest.fixture()
def no_trips(spark, workdir):
    spark.createDataFrame([], TRIP_SCHEMA).write.parquet(f"{workdir}/trips.parquet")
    spark.createDataFrame([], LEGACY_SCHEMA).write.parquet(f"{workdir}/trips_legacy.parquet")
    return workdir


@pytest.mark.parametrize("job", [ cleaning.write_cleaned_trips, jobs.stream_ingest_month, jobs.stream_trip_top])
def test_empty_tables_give_empty_results(spark, no_trips, job):
    assert job(spark, no_trips).count() == 0


def split_months(spark):
    """The dominant year (2020) and the dominant month (May) never meet in one row."""
    dates = [dt.datetime(2020, m, 1) for m in (1, 2, 3, 4)] + [dt.datetime(2021, 5, 1)] * 3
    return trips_df(spark, [trip(tpep_pickup_datetime=d) for d in dates])


def test_fences_do_not_need_shuffle_reuse(spark, data_root):
    trips = spark.read.parquet(os.path.join(data_root, "sf0.01", "trips.parquet"))
    features = outliers.cleaning_features(trips)
    found = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            found.append(sorted(map(str, outliers.fences(features).collect())))
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
    assert found[0] == found[1] and len(found[0]) > 1000


def test_trips_are_not_shuffled_to_meet_their_fences(spark, data_root):
    trips = spark.read.parquet(os.path.join(data_root, "sf0.1", "trips.parquet"))
    plan = outliers.remove_outliers(trips)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "bloom" not in plan.lower()


def test_samples_do_not_depend_on_splits(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = reports.sample_rows(spark, folder, 500).toPandas()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        second = reports.sample_rows(spark, folder, 500).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    pd.testing.assert_frame_equal(first, second)
    scored = reports.price_predict(spark, folder, 500).toPandas()
    assert scored["total_amount"].tolist() == first["total_amount"].tolist()


def test_small_distinct_counts_are_exact(spark):
    rows = [tuple(f"{c}-{i}" for c in range(40)) for i in range(10)] * 3 + [(None,) * 40]
    counts = profile.profile_distinct(spark.createDataFrame(rows, ", ".join(f"c{c} string" for c in range(40)))).first()
    assert set(counts) == {10}


def test_first_line_is_the_header_whatever_it_says(spark, workdir):
    line = "1,2022-05-01 00:00:00,2022-05-01 00:10:00,1,2.5,1,N,1,2,1,10,0,0.5,0,0,0.3,11,2.5"
    os.mkdir(f"{workdir}/csv")
    for name, head in (("a", ",".join(TRIP_COLUMNS)), ("b", line)):
        with open(f"{workdir}/csv/{name}.csv", "w") as f:
            f.write("\n".join([head, line, "", ",".join(TRIP_COLUMNS), "no record"]) + "\n")
    assert files.read_csv(spark, f"{workdir}/csv").count() == 2
