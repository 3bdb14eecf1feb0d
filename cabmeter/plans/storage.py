"""Storage jobs over the trip table: format round trips and partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators.features import with_year_month
from cabmeter.plans import tables
from cabmeter.schema import PARTITION_COLUMNS, TRIP_COLUMNS
from cabmeter.sources import compaction, files


def write_formats(spark: SparkSession, base_dir: str, fmt: str = "orc", output: str | None = None) -> DataFrame:
    """Writes the trip table as ORC, Parquet or Avro and reads the folder back in that format.

    CSV, an empty name or an unknown name raise ``ValueError`` before anything
    is written.
    """
    files.check_write(fmt, "overwrite")
    path = output or files.scratch_dir(spark, f"trips_{fmt}")
    files.write_table(tables.trips(spark, base_dir).select(*TRIP_COLUMNS), path, fmt, "overwrite")
    return files.read_trips(spark, path, fmt)


def write_partitioned(spark: SparkSession, base_dir: str, fmt: str = "parquet", output: str | None = None) -> DataFrame:
    """Writes every trip (stray dates included) into year/month folders; returns rows per folder."""
    path = output or files.scratch_dir(spark, "trips_partitioned")
    files.write_partitioned(with_year_month(tables.trips(spark, base_dir)), path, fmt, "overwrite")
    return files.partition_row_counts(spark, path, fmt)


def compact_trip_table(spark: SparkSession, name: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Merges the small files of a partitioned trip table of the catalog.

    Returns one row for each month: its rows, the sum of their total_amount, and
    its number of data files before and after.
    """
    before = compaction.merge_small_files(spark, name, target_bytes)
    table = spark.table(name)
    parts = [
        before.select(*PARTITION_COLUMNS, F.col("files").alias("files_before")),
        compaction.month_files(table).select(*PARTITION_COLUMNS, "rows", F.col("files").alias("files_after")),
        table.groupBy(*PARTITION_COLUMNS).agg(F.sum("total_amount").alias("total_amount")),
    ]
    # Grouping matches months that are NULL, which a join would drop.
    months = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).groupBy(*PARTITION_COLUMNS)
    return months.agg(*[F.max(c).alias(c) for c in ("rows", "total_amount", "files_before", "files_after")])
