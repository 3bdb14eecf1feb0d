"""Helpers shared by the text operators: stored intermediates and Arrow batches cut by text size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.sources.files import scratch_dir

SLICE_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under the shared checkpoint folder and reads it back.

    The copy cuts lineage, survives lost executors and has a size that Spark
    knows when it plans the joins that follow.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES, field: str | None = None) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``limit`` bytes of text, and one row at least.

    The text is ``column``, or its ``field`` where that column holds whole rows.
    """
    for batch in batches:
        text = batch.column(column) if field is None else batch.column(column).field(field)
        size = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL is the empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def int_lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column from flat values and the number of values of each row."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which its owner sets to suit the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_key(id_col: str) -> Column:
    """A join key that is never NULL, so that one exchange serves a join and the grouping after it."""
    return F.coalesce(F.col(id_col).cast("string"), F.lit("null"))
