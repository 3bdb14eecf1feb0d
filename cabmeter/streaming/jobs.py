"""Structured Streaming versions of the ingest and profiling jobs.

Sources are file streams: new trip files (Parquet) or CSV text files arriving
in a folder. Every query keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off:

* Appending jobs (``ingest_month_stream``, ``ingest_csv_stream``) write with
  the file sink, whose commit log makes each file's rows appear exactly once
  however often the job restarts. Rows are never dropped for arriving late.
* Running aggregates (hourly pickups, route maxima, NULL counts, histogram,
  busy spells) keep one state row per key -- hours, routes, columns, buckets or
  spells -- and write
  the complete result each micro-batch with an idempotent overwrite.
* The cleaned route top cannot be maintained from bounded state, because
  exact quartile fences move with every row; ``trip_top_stream`` appends each
  micro-batch to an accumulated table (idempotently, keyed by batch id) and
  runs the batch job over all rows seen at the end of the run.

Queries run with ``availableNow`` triggers: they consume what has arrived and
stop, which is how a scheduled incremental job runs. Before the first file has
arrived, every job returns an empty table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.numeric import bucket_index
from cabmeter.functions.time import utc_date, utc_month, utc_year
from cabmeter.operators.features import valid_trips
from cabmeter.operators.routes import trip_top
from cabmeter.schema import PARTITION_COLUMNS, PICKUP, ROUTE, TRIP_COLUMNS, TRIP_SCHEMA
from cabmeter.sources import feed as FD
from cabmeter.sources.files import months_open, read_if_written, scratch_dir

HEADER_TEXT = ",".join(TRIP_COLUMNS)
FILES_PER_TRIGGER = 1000


def trip_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Trip records from Parquet files arriving under ``path`` (a folder or glob)."""
    return spark.readStream.schema(TRIP_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _written(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a query has written so far; empty before its first batch."""
    return read_if_written(lambda: spark.read.schema(schema).parquet(path), spark.createDataFrame([], schema))


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_complete(agg: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Runs a streaming aggregate in complete mode; the latest full result is written to ``output``."""
    _run(agg.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(output)), checkpoint)
    return _written(agg.sparkSession, output, agg.schema)


# ------------------------------------------------------------------ appending ingest


def ingest_month_stream(
    trips: DataFrame, year: int, month: int, table: str, strays: str, checkpoint: str
) -> tuple[DataFrame, DataFrame]:
    """Appends rows of the service month to a year/month table, and all other rows to a stray table.

    Returns (table, strays) read back. NULL pickups are strays.
    """
    spark = trips.sparkSession
    dated = trips.withColumn("year", utc_year(PICKUP)).withColumn("month", utc_month(PICKUP))
    in_month = F.coalesce((F.col("year") == year) & (F.col("month") == month), F.lit(False))
    with months_open(dated.where(in_month)) as kept:
        _run(kept.writeStream.format("parquet").partitionBy(*PARTITION_COLUMNS).option("path", table), f"{checkpoint}/table")
    _run(dated.where(~in_month).writeStream.format("parquet").option("path", strays), f"{checkpoint}/strays")
    return _written(spark, table, dated.schema), _written(spark, strays, dated.schema)


def csv_line_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Lines of CSV files arriving under ``path``, with the file they came from as ``url``."""
    lines = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("lineSep", "\n")
        .text(path)
    )
    return lines.select(F.col("_metadata.file_path").alias("url"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))


def ingest_csv_stream(lines: DataFrame, table: str, quarantine: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Parses arriving CSV lines into a year/month table and a quarantine table, each exactly once.

    A streamed line carries no position, so header lines are recognised by
    their text (the 18 trip column names) and are left out of both outputs.
    """
    spark = lines.sparkSession
    parsed = FD.parse_lines(lines, header_text=HEADER_TEXT)
    rows = FD.records(parsed).withColumn("year", utc_year(PICKUP)).withColumn("month", utc_month(PICKUP))
    with months_open(rows.select(*TRIP_COLUMNS, *PARTITION_COLUMNS)) as trips:
        _run(trips.writeStream.format("parquet").partitionBy(*PARTITION_COLUMNS).option("path", table), f"{checkpoint}/table")
    _run(FD.quarantine(parsed).writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine")
    kept = rows.select(*TRIP_COLUMNS, *PARTITION_COLUMNS).schema
    return _written(spark, table, kept), _written(spark, quarantine, FD.quarantine(parsed).schema)


# ------------------------------------------------------------------ running aggregates


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Pickups per UTC clock hour (years kept apart); NULL pickups are not counted."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.window(PICKUP, "1 hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "count",
            (F.col("count") / F.lit(3600.0)).alias("events_per_sec"),
        )
    )


def route_max_valid(trips: DataFrame) -> DataFrame:
    """Per route of valid trips (fare required): max_total_amount and trips."""
    return (
        valid_trips(trips, require_fare=True)
        .groupBy(*ROUTE)
        .agg(F.max("total_amount").alias("max_total_amount"), F.count(F.lit(1)).alias("trips"))
    )


def running_nulls(trips: DataFrame) -> DataFrame:
    """rows, then ``<col>_nulls`` for every trip column."""
    return trips.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in TRIP_COLUMNS],
    )


def running_histogram(trips: DataFrame, column: str = "trip_distance") -> DataFrame:
    """Rows per distance bucket: split, count."""
    return trips.groupBy(bucket_index(column).alias("split")).agg(F.count(F.lit(1)).alias("count"))


def zone_spells(trips: DataFrame, quiet_minutes: int = 15) -> DataFrame:
    """Busy spells of each zone: pickups less than ``quiet_minutes`` apart, with their first and last time.

    State holds one row per spell. A late pickup may join two spells into one.
    """
    # Windows that only touch would merge, so they end a microsecond early.
    gap = f"{quiet_minutes - 1} minutes 59 seconds 999999 microseconds"
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(F.col("PULocationID").alias("zone"), F.session_window(PICKUP, gap))
        .agg(F.min(PICKUP).alias("spell_start"), F.max(PICKUP).alias("spell_end"), F.count(F.lit(1)).alias("pickups"))
        .drop("session_window")
    )


def unique_trips_stream(trips: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Passes on each distinct trip record once, however late a copy comes; returns all passed on so far.

    The table that the records go to is also the memory of what was seen, so
    nothing has to be kept in state or forgotten. Copies share their pickup, so a
    micro-batch is compared with the days that it touches alone. It is written
    under its own number; a batch that is repeated after a stop replaces itself.
    """
    spark = trips.sparkSession
    own, none = trips.columns, spark.createDataFrame([], trips.schema)
    schema = none.withColumns({"batch": F.lit(0).cast("long"), "day": utc_date(PICKUP)}).schema

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates().withColumn("day", utc_date(PICKUP))
        days = [r["day"] for r in new.select("day").distinct().collect()]
        seen = _written(spark, table, schema).where((F.col("batch") < batch_id) & (F.col("day").isin(days) | F.col("day").isNull()))
        seen = seen.select(*(F.col(c).alias(f"_{c}") for c in own))
        new = new.join(seen, reduce(and_, (new[c].eqNullSafe(seen[f"_{c}"]) for c in own)), "left_anti")
        new.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "day").parquet(table)

    _run(trips.writeStream.foreachBatch(pass_on), checkpoint)
    return _written(spark, table, schema).select(*own)


def trip_top_stream(trips: DataFrame, seen: str, output: str, checkpoint: str) -> DataFrame:
    """Keeps the cleaned route top 10 over all rows seen; returns the latest result.

    Each micro-batch is appended to ``seen`` under its own batch partition with
    dynamic overwrite (a replayed batch replaces itself). When the run has taken
    in what has arrived, the batch job computes fences and the top once over
    everything in ``seen``.
    """
    spark = trips.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(seen)
        )

    _run(trips.writeStream.foreachBatch(update), checkpoint)
    trip_top(_written(spark, seen, trips.schema)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


# ------------------------------------------------------------------ jobs over a data folder


def _trips_glob(base_dir: str) -> str:
    # A file stream source watches a folder or a glob; this one-file glob
    # matches the data folder's trip table.
    return f"{base_dir.rstrip('/')}/trips.parque[t]"


def stream_ingest_month(spark: SparkSession, base_dir: str, year: int = 2022, month: int = 5, root: str | None = None) -> DataFrame:
    root = root or scratch_dir(spark, "stream_ingest_month")
    table, _ = ingest_month_stream(
        trip_stream(spark, _trips_glob(base_dir)), year, month, f"{root}/trips", f"{root}/strays", f"{root}/checkpoint"
    )
    return table.select(*TRIP_COLUMNS, *[F.col(c).cast("int").alias(c) for c in PARTITION_COLUMNS])


def stream_event_rate_hourly(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_dir(spark, "stream_event_rate_hourly")
    return run_complete(hourly_pickups(trip_stream(spark, _trips_glob(base_dir))), f"{root}/result", f"{root}/checkpoint")


def stream_route_max_amount(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_dir(spark, "stream_route_max_amount")
    return run_complete(route_max_valid(trip_stream(spark, _trips_glob(base_dir))), f"{root}/result", f"{root}/checkpoint")


def stream_profile_nulls(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_dir(spark, "stream_profile_nulls")
    return run_complete(running_nulls(trip_stream(spark, _trips_glob(base_dir))), f"{root}/result", f"{root}/checkpoint")


def stream_distance_histogram(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_dir(spark, "stream_distance_histogram")
    return run_complete(running_histogram(trip_stream(spark, _trips_glob(base_dir))), f"{root}/result", f"{root}/checkpoint")


def stream_zone_spells(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_dir(spark, "stream_zone_spells")
    return run_complete(zone_spells(trip_stream(spark, _trips_glob(base_dir))), f"{root}/result", f"{root}/checkpoint")


def stream_unique_trips(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_dir(spark, "stream_unique_trips")
    return unique_trips_stream(trip_stream(spark, _trips_glob(base_dir)), f"{root}/trips", f"{root}/checkpoint")


def stream_trip_top(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_dir(spark, "stream_trip_top")
    return trip_top_stream(
        trip_stream(spark, _trips_glob(base_dir)), f"{root}/seen", f"{root}/result", f"{root}/checkpoint"
    )
