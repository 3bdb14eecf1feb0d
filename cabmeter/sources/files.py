"""Reading and writing trip tables in the supported file formats.

Reads rely on Spark's file sources: column pruning and filter pushdown reach
the Parquet and ORC readers, and ``year=Y/month=M`` folders are discovered as
partition columns, so filters on them prune whole folders. Writes validate
their format and mode before anything touches the target.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.schema import COORDINATE_COLUMNS, PARTITION_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA

# Spark ships Avro as a separate module that registers no short name unless the
# package is deployed; its file format class is addressed directly instead.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

READ_FORMATS = {"csv": "csv", "parquet": "parquet", "orc": "orc", "avro": AVRO_FORMAT}
WRITE_FORMATS = {"parquet": "parquet", "orc": "orc", "avro": AVRO_FORMAT}
WRITE_MODES = ("overwrite", "append")

# Months that one task of a write keeps a file open for; where it meets more, it sorts the rest of its rows.
OPEN_MONTHS = 200


def _format(name: str, allowed: dict) -> str:
    key = (name or "").strip().lower()
    if key not in allowed:
        raise ValueError(f"unsupported format {name!r}; expected one of {sorted(allowed)}")
    return allowed[key]


def check_write(fmt: str, mode: str) -> tuple[str, str]:
    """Validates an output format and save mode; raises ValueError before any write."""
    source = _format(fmt, WRITE_FORMATS)
    m = (mode or "").strip().lower()
    if m not in WRITE_MODES:
        raise ValueError(f"unsupported mode {mode!r}; expected one of {list(WRITE_MODES)}")
    return source, m


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, merge_schema: bool = False) -> DataFrame:
    """Reads a trip table.

    CSV uses a header and the explicit trip schema (or ``schema``), with
    malformed lines dropped; columnar formats read their own schema and discover
    ``year``/``month`` partition folders. ``merge_schema`` unions the columns of
    partitions written with different layouts, filling gaps with NULL.
    """
    source = _format(fmt, READ_FORMATS)
    if source == "csv":
        return read_csv(spark, path, schema or TRIP_SCHEMA)
    reader = spark.read.format(source)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def read_csv(spark: SparkSession, path, schema=TRIP_SCHEMA) -> DataFrame:
    """Reads comma-separated trip files with a header row into typed rows.

    Every line is checked as the feed parser checks it: one trailing carriage
    return removed, exactly 18 comma-separated fields, surrounding double quotes
    dropped, no trimming, empty fields NULL, timestamps ``yyyy-MM-dd HH:mm:ss``
    in UTC. The first line of each file is its header, whatever it says; blank
    lines, repeated headers and lines that do not convert yield no row. For another
    schema, Spark's CSV reader is used with that schema and malformed lines dropped.
    """
    if schema != TRIP_SCHEMA:
        return (
            spark.read.schema(schema)
            .option("header", "true")
            .option("mode", "DROPMALFORMED")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path)
        )
    from cabmeter.sources.feed import parse_lines, records

    # Read as CSV of one column, so that Spark leaves out each file's first line. No text holds this separator.
    whole_lines = {"header": "true", "enforceSchema": "true", "sep": "\u0001\u0002\u0003\u0002\u0001", "quote": "", "lineSep": "\n", "recursiveFileLookup": "true"}
    lines = spark.read.schema("line string").options(**whole_lines).csv(path).select(
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("long").alias("line_no"), "line"
    )
    return records(parse_lines(lines, header_text=",".join(TRIP_COLUMNS))).drop("url")


@contextmanager
def months_open(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for a write by year and month in which a task keeps one file open for each month.

    Spark would otherwise sort all rows of a task by month first, which takes memory
    for all of them. It knows this choice only as a setting of the session, so the
    rows are handed to a new session with the settings of the caller's, whose other
    writes stay as they are.
    """
    spark, view = df.sparkSession, f"months_{uuid.uuid4().hex}"
    own = spark.newSession()
    for key, value in (spark.conf.getAll | {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_MONTHS)}).items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    # Dropping a view also drops the cache of its very query; the condition makes it another one than the caller's.
    df.where(F.lit(True)).createGlobalTempView(view)
    try:
        yield own.table(f"global_temp.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by=None,
    dynamic_overwrite: bool = False,
) -> None:
    """Writes a table as ORC, Parquet or Avro; CSV and unknown formats or modes raise first.

    ``append`` adds files (a rerun duplicates rows); ``overwrite`` replaces the
    target, or with ``dynamic_overwrite`` only the partitions present in ``df``.
    """
    source, m = check_write(fmt, mode)
    by_month = list(partition_by or []) == list(PARTITION_COLUMNS)
    with months_open(df) if by_month else nullcontext(df) as rows:
        writer = rows.write.format(source).mode(m)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if dynamic_overwrite:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(path)


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", **kw) -> None:
    """Writes ``year=Y/month=M`` folders (NULL goes to Spark's default NULL partition)."""
    write_table(df, path, fmt, mode, partition_by=PARTITION_COLUMNS, **kw)


def read_partitioned(spark: SparkSession, path: str, fmt: str = "parquet", merge_schema: bool = False, schema=None) -> DataFrame:
    """Reads a year/month-partitioned table; ``year`` and ``month`` come from folder names as int.

    Spark writes no file for an empty partitioned table; with its ``schema`` it
    is read as empty, without one the read fails.
    """
    source = _format(fmt, READ_FORMATS)
    reader = spark.read.format(source).option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    df = reader.load(path)
    return df.withColumns({c: F.col(c).cast("int") for c in PARTITION_COLUMNS if c in df.columns})


def read_merged_trips(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a year/month table whose partitions hold both record layouts.

    Schemas are merged on read: the result has the 18 trip columns, the four
    coordinate columns of the older layout, then year and month; a column a
    file lacks is NULL. Column names match case-insensitively, so the older
    ``RateCodeID`` and ``RatecodeID`` are one column.
    """
    df = read_partitioned(spark, path, fmt, merge_schema=True)
    return df.select(*TRIP_COLUMNS, *COORDINATE_COLUMNS, *PARTITION_COLUMNS)


def partition_row_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """year, month, rows for every partition folder of a table."""
    df = read_partitioned(spark, path, fmt)
    return df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def file_row() -> Column:
    """Names a row of a stored Parquet table by its partition, its file and its position in it.

    Files of different partitions may share a name. The folders above the
    partitions do not count, so a copy of the table has the same names.
    """
    partition = F.array_join(F.regexp_extract_all("_metadata.file_path", F.lit("([^/=]+=[^/]*/)"), 1), "")
    return F.struct(F.concat(partition, "_metadata.file_name").alias("file_name"), "_metadata.row_index")


def read_if_written(read: Callable[[], DataFrame], none: DataFrame) -> DataFrame:
    """The table that ``read`` gives, or ``none`` where its folder does not exist yet; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return none


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint directory.

    Jobs that must materialise a table (to read it back, or to cut lineage) write
    here. The checkpoint directory is the cluster's shared folder; it is read
    from the session and never invented.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return f"{root.rstrip('/')}/cabmeter/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh scratch folder and reads it back.

    Every use then sees the same rows, and Spark knows their size when it plans joins.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: str | None = None) -> None:
    """Registers a partitioned folder as an external (unmanaged) table, partitioned by year and month."""
    source = _format(fmt, READ_FORMATS)
    if schema is None:
        spark.sql(f"CREATE TABLE {name} USING {source} OPTIONS (path '{path}')")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING {source} PARTITIONED BY (year, month) LOCATION '{path}'"
        )


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Makes partition folders written after registration visible in the table."""
    spark.catalog.recoverPartitions(name)
