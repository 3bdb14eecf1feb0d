"""Locating the input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``trips`` (raw trip records of one service month), ``trips_legacy`` (the
older coordinate layout), ``feed_files`` (the download feed's listing) and
``feed_lines`` (the text of the listed files, one row per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trips")


def trips_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trips_legacy")


def feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_files")


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")
