"""Arithmetic helpers and the fixed distance buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL (never an error) when the divisor is zero or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


# Bucket edges for distances and amounts: -inf, 0, 2.5, 5, 10, 20, 30, 40, 50,
# 100, 150, 250, +inf. Bucket i is [edge i, edge i+1).
BUCKET_EDGES = [float("-inf"), 0.0, 2.5, 5.0, 10.0, 20.0, 30.0, 40.0, 50.0, 100.0, 150.0, 250.0, float("inf")]

# The bucket labels, in bucket order, as reports print them.
BUCKET_LABELS = [
    "below 0",
    "between 0 and 2.5",
    "between 2.5 and 5",
    "between 5 and 10",
    "between 10 and 20",
    "between 20 and 30",
    "between 30 and 40",
    "between 40 and 50",
    "between 50 and 100",
    "between 100 and 150",
    "between 150 and 250",
    "over 250",
]


def bucket_index(c, edges=BUCKET_EDGES) -> Column:
    """Index of the left-closed bucket holding the value; NULL for NULL and NaN.

    A native ``CASE WHEN`` chain: the same edges as ``pyspark.ml.feature.Bucketizer``
    but visible to the optimizer and code generation.
    """
    x = _col(c)
    inner = edges[1:-1]
    expr = F.when(x.isNull() | F.isnan(x), F.lit(None).cast("int"))
    for i, edge in enumerate(inner):
        expr = expr.when(x < F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(inner)))


def bucket_label(index, labels=BUCKET_LABELS) -> Column:
    """Label of a bucket index; NULL for a NULL index."""
    i = _col(index)
    expr = F.when(i.isNull(), F.lit(None).cast("string"))
    for k, label in enumerate(labels):
        expr = expr.when(i == F.lit(k), F.lit(label))
    return expr
