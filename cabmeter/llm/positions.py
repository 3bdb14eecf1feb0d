"""Places and running totals over a whole table, without any group passing through one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cabmeter.llm.batches import partitions, stored


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        size = batch.column("size").to_numpy()
        before = total + np.cumsum(size) - size
        total += int(size.sum())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before, pa.int64())], [*batch.schema.names, "before"])


def running_totals(rows: DataFrame, order: Sequence[Column], keys: Sequence[str] = (), size: Column | int = 1) -> DataFrame:
    """Adds ``size`` and ``before``: the sum of ``size`` over the earlier rows with the same ``keys``.

    With a size of one, ``before`` is a row's place, counted from 0. Rows are
    ordered by keys (NULL first), then by ``order``; rows that tie come in any
    order. Each task adds up one slice of the ordered table, and a small table of
    slice sums shifts the slices, so one key may hold any share of the rows.
    ``rows`` should be cheap to read, as its order is sampled first.
    """
    size = size if isinstance(size, Column) else F.lit(size)
    by = [*(F.col(k).asc_nulls_first() for k in keys), *order]
    sliced = rows.withColumn("size", F.coalesce(size.cast("long"), F.lit(0).cast("long"))).repartitionByRange(partitions(rows), *by)
    ordered = sliced.sortWithinPartitions(*by).withColumn("slice", F.spark_partition_id())
    summed = stored(ordered.mapInArrow(_running, StructType([*ordered.schema, StructField("before", LongType())])), "slices")

    names = {k: f"_{k}" for k in keys}
    sums = summed.groupBy("slice", *keys).agg(F.min("before").alias("first"), F.sum("size").alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("total").over(earlier), F.lit(0)) - F.col("first")
    shifts = stored(sums.select(F.col("slice").alias("_slice"), *(F.col(k).alias(n) for k, n in names.items()), shift.alias("_shift")), "slice_sums")
    match = [summed["slice"] == shifts["_slice"], *(summed[k].eqNullSafe(shifts[n]) for k, n in names.items())]
    return summed.join(shifts, reduce(and_, match)).select(*rows.columns, "size", (F.col("before") + F.col("_shift")).alias("before"))
