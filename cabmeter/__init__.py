"""cabmeter: batch and streaming analytics for taxi trip records on Apache Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built on the
DataFrame API; planning, shuffles and execution are left to Spark.

Subpackages:

* ``functions``  -- column expressions (UTC calendar fields, durations, ratios,
  distance buckets, moment-based statistics).
* ``operators``  -- relational building blocks (validity filters, exact and
  approximate quartile fences, outlier flags, route aggregates, neighbourhood
  expansion, profiling, regression, sampling, dominant-month filters).
* ``sources``    -- reading and writing trip tables (CSV, Parquet, ORC, Avro,
  merged schemas, external tables) and the CSV download feed.
* ``plans``      -- end-to-end jobs (monthly ingest, metrics report, route
  tops, cleaned layer, backfill, partition replacement).
* ``streaming``  -- Structured Streaming versions of the ingest and profile jobs.
"""

from cabmeter.schema import TRIP_COLUMNS, TRIP_SCHEMA, LEGACY_SCHEMA, ROUTE

__all__ = ["TRIP_COLUMNS", "TRIP_SCHEMA", "LEGACY_SCHEMA", "ROUTE"]
