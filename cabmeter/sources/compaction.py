"""Merging the small data files that repeated appends leave in a year/month-partitioned table.

The merged files are written to new folders beside the table. Only when all of
them are complete does the catalog point each month to its new folder, which is
one metadata change per month. A run that stops before, between or after these
changes leaves every month whole, in its old files or in its new ones; the next
run merges what is left. Old files are not deleted, so queries that started
earlier can finish; remove them when no reader needs them any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.schema import PARTITION_COLUMNS
from cabmeter.sources.files import WRITE_FORMATS, write_partitioned

TARGET_BYTES = 128 << 20
MONTH_FILES = "year int, month int, files long, bytes long, rows long"


def month_files(table: DataFrame) -> DataFrame:
    """year, month, files, bytes, rows of each month, from file metadata alone: no trip column is read."""
    file = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    each = table.select(*PARTITION_COLUMNS, *file).groupBy(*PARTITION_COLUMNS, "file", "size").agg(F.count(F.lit(1)).alias("rows"))
    return each.groupBy(*PARTITION_COLUMNS).agg(F.count("file").alias("files"), F.sum("size").alias("bytes"), F.sum("rows").alias("rows"))


def _table_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    """The folder and the file format of a catalog table."""
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    provider = about["Provider"].lower()
    return about["Location"].rstrip("/"), next((f for f, source in WRITE_FORMATS.items() if source.lower() == provider), provider)


def merge_small_files(spark: SparkSession, name: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merges the files of each month of catalog table ``name``; returns ``month_files`` as it was before.

    A month smaller than ``target_bytes`` ends in one file, a larger one in as
    many as its size needs. Months that have no more files than that are not
    touched, so a second run changes nothing. Rows without a year or month stay
    where they are. Other jobs must not write to the table meanwhile, and later
    ones write to it by its name, as months no longer all lie in its own folder.
    """
    if target_bytes <= 0:
        raise ValueError(f"target_bytes must be positive, not {target_bytes}")
    table = spark.table(name)
    # One row per month of the table, so this stays small however many trips there are.
    before = month_files(table).collect()
    spread, slots = [], 0
    for month in before:
        needed = -(-month["bytes"] // target_bytes)
        if None not in (month["year"], month["month"]) and month["files"] > needed:
            spread.append((month["year"], month["month"], slots, needed))
            slots += needed
    if spread:
        folder, fmt = _table_folder(spark, name)
        merged = f"{folder}_merged/{uuid.uuid4().hex}"
        plan = spark.createDataFrame(spread, "year int, month int, first int, needed int")
        chosen = (F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m, _, _ in spread])
        # Rows are dealt out in turn. One task writes each slot, so a slot is one file.
        rows = table.where(chosen).withColumn("_turn", F.monotonically_increasing_id()).join(F.broadcast(plan), PARTITION_COLUMNS)
        dealt = rows.repartitionById(slots, (F.col("first") + F.pmod("_turn", "needed")).cast("int"))
        write_partitioned(dealt.select(*table.columns), merged, fmt, "append")
        for year, month, _, _ in spread:
            spark.sql(f"ALTER TABLE {name} PARTITION (year={year}, month={month}) SET LOCATION '{merged}/year={year}/month={month}'")
    return spark.createDataFrame(before, MONTH_FILES)
