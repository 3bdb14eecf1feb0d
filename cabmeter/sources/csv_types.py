"""Column names and types of CSV files that come without a schema.

Files are rows of (url, line_no, line). The first line of a file names its columns;
a column's type is the narrowest that fits every value it has. Each value is tested
where it lies and only the verdicts of a (file, column) are shuffled, so a file of
any length costs one row per task and column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.sources.feed import BLANK_PATTERN, DOUBLE_TEXT, INT_TEXT, TIMESTAMP_TEXT
from cabmeter.sources.files import stored

#: A comma and the field after it: quoted up to a closing quote that ends the field, else up to the next comma.
FIELD_PATTERN = r',("[^"]*"(?=,|\z)|[^,]*)'


def _fields(text: Column) -> Column:
    """The fields of a CSV line, without the double quotes around them."""
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(found, lambda f: F.regexp_replace(f, r'^"([^"]*)"\z', "$1"))


def _utc_timestamp(s: Column) -> Column:
    """Parses ``yyyy-MM-dd HH:mm:ss`` as UTC; NULL when the fields form no valid time."""

    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).cast("int")

    return F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substring(s, 18, 2).cast("decimal(8,6)"), F.lit("UTC"),
    )


def _conversions(value: Column) -> dict[str, Column]:
    """The value as each type, from the narrowest on; NULL where it does not fit."""
    whole = value.rlike(rf"^{INT_TEXT}\z")
    return {
        "int": F.when(whole, value.try_cast("int")),
        "bigint": F.when(whole, value.try_cast("bigint")),
        "double": F.when(value.rlike(rf"^{DOUBLE_TEXT}\z"), value.try_cast("double")),
        "timestamp": F.when(value.rlike(rf"^{TIMESTAMP_TEXT}\z"), _utc_timestamp(value)),
        "boolean": F.when(F.lower(value).isin("true", "false"), F.lower(value) == "true"),
    }


def _split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers (url, header, names) and the lines that count as data (url, line_no, fields)."""
    text = lines.where(F.col("line").isNotNull()).select("url", "line_no", F.regexp_replace("line", r"\r\z", "").alias("text"))
    first = text.groupBy("url").agg(F.min_by("text", "line_no").alias("header"), F.min("line_no").alias("first"))
    headers = stored(first.withColumn("names", _fields(F.col("header"))), "csv_headers")
    data = text.join(headers, "url").where(
        (F.col("line_no") != F.col("first")) & (F.col("text") != F.col("header")) & ~F.col("text").rlike(BLANK_PATTERN)
    )
    return headers, data.select("url", "line_no", _fields(F.col("text")).alias("fields"))


def infer_types(lines: DataFrame) -> DataFrame:
    """One row per file and column: url, position (from 1), column_name, data_type.

    Types, narrowest first: int, bigint, double, timestamp (yyyy-MM-dd HH:mm:ss),
    boolean, string. Empty fields fit any type; a column without values is string.
    Blank lines, repeated headers and fields beyond the header are left out, so the
    order of the lines after the first does not matter.
    """
    headers, data = _split_lines(lines)
    names = headers.select("url", F.posexplode("names").alias("position", "column_name"))
    values = data.select("url", F.posexplode("fields").alias("position", "value")).where(F.col("value") != "")
    fits = values.groupBy("url", "position").agg(
        *[F.bool_and(typed.isNotNull()).alias(name) for name, typed in _conversions(F.col("value")).items()]
    )
    data_type = F.coalesce(*[F.when(F.col(name), name) for name in _conversions(F.col("value"))], F.lit("string"))
    return names.join(fits, ["url", "position"], "left").select(
        "url", (F.col("position") + 1).alias("position"), "column_name", data_type.alias("data_type")
    )


def read_typed(lines: DataFrame, types: DataFrame, url: str) -> DataFrame:
    """The records of one file, with the column names and types that ``infer_types`` found.

    Only the file's column list comes to the driver. Columns of equal name keep it.
    """
    columns = types.where(F.col("url") == url).orderBy("position").collect()
    data = _split_lines(lines.where(F.col("url") == url))[1]

    def column(position: int, data_type: str) -> Column:
        value = F.nullif(F.try_element_at("fields", F.lit(position)), F.lit(""))
        return _conversions(value).get(data_type, value)

    return data.select(*[column(c["position"], c["data_type"]).alias(c["column_name"]) for c in columns])
