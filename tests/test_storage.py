"""Format round trips, write modes, partitions, merged schemas, backfill resume."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cabmeter.operators import regression
from cabmeter.operators.features import with_year_month
from cabmeter.schema import LEGACY_SCHEMA
from cabmeter.sources import files
from cabmeter.streaming import jobs as streams
from tests.conftest import trip, trips_df
from tests.test_feed import GOOD, HEADER


def sample(spark):
    rows = [
        trip(),
        trip(),
        trip(VendorID=None, store_and_fwd_flag=None, tpep_pickup_datetime=dt.datetime(2019, 9, 1, 0, 0, 0, 123456)),
        trip(tpep_pickup_datetime=dt.datetime(2015, 4, 1, 1, 2, 3)),
        trip(tpep_pickup_datetime=None),
    ]
    return trips_df(spark, rows)


def bag(df):
    return sorted(map(repr, map(tuple, df.select(*df.columns).collect())))


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro"])
def test_round_trip(spark, workdir, fmt):
    df = sample(spark)
    files.write_table(df, f"{workdir}/t", fmt, "overwrite")
    back = files.read_trips(spark, f"{workdir}/t", fmt)
    assert back.dtypes == df.dtypes and bag(back) == bag(df)


@pytest.mark.parametrize("fmt", ["csv", "", "json", None])
def test_refuses_formats(spark, workdir, fmt):
    with pytest.raises(ValueError):
        files.write_table(sample(spark), f"{workdir}/t", fmt, "overwrite")


@pytest.mark.parametrize("mode", ["", "ignore", "merge", None])
def test_refuses_modes(spark, workdir, mode):
    with pytest.raises(ValueError):
        files.write_table(sample(spark), f"{workdir}/t", "parquet", mode)


def test_append_doubles_overwrite_replaces(spark, workdir):
    df = sample(spark)
    files.write_table(df, f"{workdir}/t", "parquet", "overwrite")
    files.write_table(df, f"{workdir}/t", "parquet", "append")
    assert files.read_trips(spark, f"{workdir}/t").count() == 10
    files.write_table(df, f"{workdir}/t", "parquet", "overwrite")
    assert files.read_trips(spark, f"{workdir}/t").count() == 5


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro"])
def test_partitioned_round_trip_and_pruning(spark, workdir, fmt):
    df = with_year_month(sample(spark))
    files.write_partitioned(df, f"{workdir}/p", fmt)
    back = files.read_partitioned(spark, f"{workdir}/p", fmt)
    assert bag(back.select(*df.columns)) == bag(df)
    counts = {(r["year"], r["month"]): r["rows"] for r in files.partition_row_counts(spark, f"{workdir}/p", fmt).collect()}
    assert counts == {(2019, 9): 3, (2015, 4): 1, (None, None): 1}
    filtered = back.where((F.col("year") == 2015) & (F.col("month") == 4))
    assert filtered.count() == 1
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_merged_schema(spark, workdir):
    new = with_year_month(sample(spark)).limit(2)
    legacy = spark.createDataFrame(
        [(2, dt.datetime(2015, 6, 1, 1, 0, 0), dt.datetime(2015, 6, 1, 1, 10, 0), 1, 1.5, -73.9, 40.7, 1, "N", -73.8, 40.6, 1, 8.0, 0.5, 0.5, 1.0, 0.0, 0.3, 10.3)],
        LEGACY_SCHEMA,
    )
    files.write_partitioned(new, f"{workdir}/m", "parquet", "append")
    files.write_partitioned(with_year_month(legacy), f"{workdir}/m", "parquet", "append")
    back = files.read_merged_trips(spark, f"{workdir}/m")
    assert back.count() == 3
    old = back.where(F.col("year") == 2015).collect()[0]
    assert old["RatecodeID"] == 1 and old["PULocationID"] is None and old["pickup_latitude"] == 40.7


def test_external_table_recovers_partitions(spark, workdir):
    df = with_year_month(sample(spark))
    path = f"{workdir}/ext"
    files.write_partitioned(df.where(F.col("year") == 2019), path, "parquet", "append")
    files.register_external_table(spark, "trips_ext_test", path)
    files.write_partitioned(df.where(~F.coalesce(F.col("year") == 2019, F.lit(False))), path, "parquet", "append")
    files.recover_partitions(spark, "trips_ext_test")
    assert spark.table("trips_ext_test").count() == 5


def test_csv_lines_that_only_look_like_records(spark, workdir):
    # Made-up lines: the reader must not cut them at lone carriage returns or control characters.
    odd = [GOOD + "\r\r", GOOD + "\u0001more", GOOD + "\u0001", GOOD + "\r" + GOOD]
    with open(f"{workdir}/odd.csv", "w", newline="") as out:
        out.write("\n".join(["any header", GOOD, GOOD + "\r", *odd]) + "\n")
    assert files.read_csv(spark, f"{workdir}/odd.csv").count() == 2
    with open(f"{workdir}/late.csv", "w", newline="") as out:
        out.write("\n".join([HEADER, *odd, GOOD]))
    lines = streams.csv_line_stream(spark, f"{workdir}/late.csv")
    table, quarantine = streams.ingest_csv_stream(lines, f"{workdir}/t", f"{workdir}/q", f"{workdir}/ck")
    assert table.count() == 1 and quarantine.count() == 4


def test_rows_of_every_partition_have_their_own_name(spark, workdir):
    rows = trips_df(spark, [trip()] * 6)
    for month in (4, 5):
        rows.coalesce(1).write.parquet(f"{workdir}/made/year=2022/month={month}")
    (source,) = glob.glob(f"{workdir}/made/year=2022/month=4/*.parquet")
    for month in (4, 5):
        os.makedirs(f"{workdir}/table/year=2022/month={month}")
        shutil.copy(source, f"{workdir}/table/year=2022/month={month}/part.parquet")
    table = files.read_partitioned(spark, f"{workdir}/table")
    assert table.select(files.file_row()).distinct().count() == 12
    assert regression.sample_rows(table, 7, row=files.file_row()).count() == 7


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro"])
def test_writes_by_month_hold_no_sorted_rows(spark, workdir, monkeypatch, fmt):
    df = with_year_month(sample(spark).coalesce(1)).cache()
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    files.register_external_table(spark, f"open_{fmt}", f"{workdir}/t", fmt, columns)

    def plan(rows):
        rows.createOrReplaceTempView("rows_to_write")
        return rows.sparkSession.sql(f"EXPLAIN INSERT INTO open_{fmt} TABLE rows_to_write").first()[0]

    assert "Sort" in plan(df)
    with files.months_open(df) as rows:
        assert "WriteFiles" in plan(rows) and "Sort" not in plan(rows)
    assert "Sort" in plan(df) and df.storageLevel.useMemory
    # More months than a task keeps open.
    monkeypatch.setattr(files, "OPEN_MONTHS", 1)
    files.write_partitioned(df, f"{workdir}/p", fmt)
    assert bag(files.read_partitioned(spark, f"{workdir}/p", fmt).select(*df.columns)) == bag(df)
