import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cabmeter.schema import TRIP_COLUMNS, TRIP_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cabmeter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-")


BASE = dict(
    VendorID=1,
    tpep_pickup_datetime=dt.datetime(2019, 9, 1, 0, 6, 48),
    tpep_dropoff_datetime=dt.datetime(2019, 9, 1, 0, 25, 46),
    passenger_count=1,
    trip_distance=2.0,
    RatecodeID=1,
    store_and_fwd_flag="N",
    PULocationID=186,
    DOLocationID=161,
    payment_type=2,
    fare_amount=13.0,
    extra=3.0,
    mta_tax=0.5,
    tip_amount=1.0,
    tolls_amount=1.0,
    improvement_surcharge=0.3,
    total_amount=16.7,
    congestion_surcharge=2.5,
)


def trip(**overrides):
    row = dict(BASE)
    row.update(overrides)
    return tuple(row[c] for c in TRIP_COLUMNS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)
