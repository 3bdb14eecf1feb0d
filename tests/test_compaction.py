"""Merging small files: rows stay as they are, whenever a run stops."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabmeter.operators.features import with_year_month
from cabmeter.plans import storage
from cabmeter.sources import compaction, files
from tests.conftest import trip, trips_df

COLUMNS = "year int, month int"


def appended_table(spark, workdir, fmt="parquet", appends=4):
    """A table of two months and of rows without a pickup time, each spread over one file for each append."""
    rows = [
        trip(total_amount=1.5),
        trip(total_amount=1.5),
        trip(tpep_pickup_datetime=dt.datetime(2015, 4, 1), VendorID=None, total_amount=2.0),
        trip(tpep_pickup_datetime=None),
    ]
    df = with_year_month(trips_df(spark, rows)).coalesce(1)
    for _ in range(appends):
        files.write_partitioned(df, f"{workdir}/t", fmt, "append")
    name = f"small_files_{uuid.uuid4().hex[:8]}"
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    files.register_external_table(spark, name, f"{workdir}/t", fmt, schema)
    files.recover_partitions(spark, name)
    return name


def bag(spark, name):
    return Counter(map(repr, spark.table(name).collect()))


def files_of(spark, name):
    return {(r["year"], r["month"]): r["files"] for r in compaction.month_files(spark.table(name)).collect()}


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro"])
def test_months_end_in_one_file_with_the_same_rows(spark, workdir, fmt):
    name = appended_table(spark, workdir, fmt)
    rows = bag(spark, name)
    report = {(r["year"], r["month"]): tuple(r)[2:] for r in storage.compact_trip_table(spark, name).collect()}
    assert report == {(2019, 9): (8, 12.0, 4, 1), (2015, 4): (4, 8.0, 4, 1), (None, None): (4, 16.7 * 4, 4, 4)}
    assert bag(spark, name) == rows
    paths = {r[0] for r in spark.table(name).select("_metadata.file_path").collect()}
    storage.compact_trip_table(spark, name)
    assert {r[0] for r in spark.table(name).select("_metadata.file_path").collect()} == paths


def test_a_stopped_run_leaves_every_month_whole(spark, workdir, monkeypatch):
    name = appended_table(spark, workdir)
    rows, run, switched = bag(spark, name), spark.sql, []

    def stops(statement, *args, **kwargs):
        if statement.startswith("ALTER"):
            if switched:
                raise KeyboardInterrupt
            switched.append(statement)
        return run(statement, *args, **kwargs)

    monkeypatch.setattr(spark, "sql", stops)
    with pytest.raises(KeyboardInterrupt):
        compaction.merge_small_files(spark, name)
    monkeypatch.undo()
    assert bag(spark, name) == rows
    assert sorted(files_of(spark, name).values()) == [1, 4, 4]
    compaction.merge_small_files(spark, name)
    assert bag(spark, name) == rows
    assert files_of(spark, name) == {(2019, 9): 1, (2015, 4): 1, (None, None): 4}


def test_large_months_get_as_many_files_as_they_need(spark, workdir):
    name = appended_table(spark, workdir)
    size = compaction.month_files(spark.table(name)).where("year = 2019").first()["bytes"]
    rows = bag(spark, name)
    compaction.merge_small_files(spark, name, target_bytes=size // 2 + 1)
    assert files_of(spark, name)[2019, 9] == 2 and bag(spark, name) == rows
    with pytest.raises(ValueError):
        compaction.merge_small_files(spark, name, target_bytes=0)


def test_later_appends_are_merged_too(spark, workdir):
    name = appended_table(spark, workdir)
    compaction.merge_small_files(spark, name)
    new = with_year_month(trips_df(spark, [trip(total_amount=9.0)])).withColumn("year", F.col("year").cast("int"))
    new.select(*spark.table(name).columns).write.insertInto(name)
    assert files_of(spark, name)[2019, 9] == 2 and spark.table(name).count() == 17
    compaction.merge_small_files(spark, name)
    assert files_of(spark, name)[2019, 9] == 1 and spark.table(name).count() == 17


def test_empty_table(spark, workdir):
    name = f"small_files_{uuid.uuid4().hex[:8]}"
    files.register_external_table(spark, name, f"{workdir}/none", schema=f"total_amount double, {COLUMNS}")
    assert storage.compact_trip_table(spark, name).collect() == []
