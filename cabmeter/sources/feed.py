"""The monthly CSV download feed: fetching listed files and parsing their lines.

A feed lists file URLs (``feed_files``); a file's text arrives as rows of
(url, line_no, line). Parsing is pure Spark SQL over those rows -- regular
expressions and Spark's own CSV conversion -- so it runs on every executor and
no file is ever held whole by one process:

* ``parse_lines`` gives every line after the header either a typed trip record
  or a quarantine reason (``blank``, ``header``, ``field_count``,
  ``bad_value``), checked in that order.
* ``fetch_urls_from_store`` reads the text of each distinct URL from a
  line table; ``fetch_urls_remote`` streams each URL's text on the executors
  (one task per group of URLs, lines emitted in bounded batches) for feeds
  served over ``http(s)://`` or ``file://``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmeter.schema import PICKUP, TRIP_FIELDS
from cabmeter.sources.files import stored

LINE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType(), False),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# Accepted text of a field, per target type (fields are never trimmed).
INT_TEXT = r"[+-]?[0-9]+"
DOUBLE_TEXT = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
TIMESTAMP_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
FIELD_TEXT = {"int": INT_TEXT, "double": DOUBLE_TEXT, "timestamp": TIMESTAMP_TEXT, "string": "[^,]*"}
# A whole record whose fields are empty or of accepted text.
RECORD_PATTERN = "^" + ",".join(f"(?:{FIELD_TEXT[dtype.simpleString()]})?" for _, dtype in TRIP_FIELDS) + r"\z"
QUOTED_PATTERN = r'(?<![^,])"([^,]*)"(?![^,])'
BLANK_PATTERN = r"^\s*\z"
FIELD_COUNT = len(TRIP_FIELDS)
# Fields come without their quotes; what does not convert marks the record.
MARK = "_unconverted"
CSV_OPTIONS = {"quote": "", "timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC", "columnNameOfCorruptRecord": MARK}
CSV_SCHEMA = ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in TRIP_FIELDS) + f", {MARK} string"


def parse_lines(lines: DataFrame, header_line: int = 1, header_text: str | None = None) -> DataFrame:
    """Parses feed lines into trip records or quarantine reasons.

    Write the result once (as the ingest jobs do) before joining or aggregating
    it more than once, so that each line is parsed once.

    Input columns: url, line_no, line. Output: url, line_no, line (as stored),
    reason (NULL for a record), then the 18 typed trip columns (NULL unless a
    record). Line ``header_line`` of each URL is its header and gets reason
    ``header_row`` so callers can drop it from both outputs. For lines without
    positions (streamed text), pass ``header_text``: lines equal to it are
    headers.
    """
    lines = lines.where(F.col("line").isNotNull())
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    base = lines.select("url", "line_no", "line", text.alias("_text"))
    if header_text is None:
        # One short row for each file; stored, so that Spark sees its size and need not shuffle the text.
        headers = stored(
            lines.where(F.col("line_no") == header_line).select(
                F.col("url").alias("_hurl"), F.regexp_replace("line", r"\r\z", "").alias("_header")
            ),
            "feed_headers",
        )
        joined = base.join(headers, base["url"].eqNullSafe(headers["_hurl"]), "left").drop("_hurl")
    else:
        joined = base.withColumn("_header", F.lit(header_text))

    # One expression converts all fields, so the plan stays small enough to compile wherever filters move it.
    plain = F.regexp_replace("_text", QUOTED_PATTERN, "$1")
    typed = joined.withColumn("_plain", plain).withColumn("_record", F.from_csv("_plain", CSV_SCHEMA, CSV_OPTIONS))
    is_header = F.col("line_no") == header_line
    if header_text is not None:
        is_header = F.col("_text") == F.lit(header_text)
    reason = (
        F.when(is_header, F.lit("header_row"))
        .when(F.col("_text").rlike(BLANK_PATTERN), F.lit("blank"))
        .when(F.col("_text") == F.col("_header"), F.lit("header"))
        .when(F.size(F.split("_text", ",", -1)) != FIELD_COUNT, F.lit("field_count"))
        .when(~F.col("_plain").rlike(RECORD_PATTERN) | F.col(f"_record.{MARK}").isNotNull(), F.lit("bad_value"))
    )
    with_reason = typed.withColumn("reason", reason)
    record = F.when(F.col("reason").isNull(), F.col("_record"))
    return with_reason.withColumn("_record", record).select(
        "url", "line_no", "line", "reason", *[F.col(f"_record.{name}").alias(name) for name, _ in TRIP_FIELDS]
    )


def records(parsed: DataFrame) -> DataFrame:
    """Typed trip records of parsed lines, with their url."""
    return parsed.where(F.col("reason").isNull()).select("url", *[n for n, _ in TRIP_FIELDS])


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that cannot become records (headers excluded): url, line_no, line, reason."""
    return parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "header_row")).select(
        "url", "line_no", "line", "reason"
    )


def listed_urls(files: DataFrame, file_format: str | None = None) -> DataFrame:
    """Distinct URLs of a feed listing, optionally of one format in any letter case."""
    f = files
    if file_format is not None:
        f = f.where(F.lower(F.col("file_format")) == file_format.lower())
    return f.select("url").distinct()


def fetch_urls_from_store(urls: DataFrame, store: DataFrame) -> DataFrame:
    """The text of each URL from a line table (url, line_no, line); a URL absent from it fetches nothing."""
    return store.join(urls, on="url", how="left_semi").select("url", "line_no", "line")


def complete(fetched: DataFrame) -> DataFrame:
    """The fetched lines of URLs whose fetch reported no error.

    The URLs that broke off are stored first: Spark then knows how few they are and leaves the text where it is.
    """
    if "error" not in fetched.columns:
        return fetched
    broken = stored(fetched.where(F.col("error").isNotNull()).select("url").distinct(), "broken_fetches")
    return fetched.join(broken, "url", "left_anti").select("url", "line_no", "line")


def fetch_report(urls: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per listed URL: url, lines (fetched), status.

    A URL is 'failed' when nothing came back or when its fetch broke off, however
    many lines had arrived; these lines do not count.
    """
    counts = complete(fetched).groupBy("url").agg(F.count("line").alias("lines"))
    return (
        urls.join(counts, on="url", how="left")
        .select("url", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
        .withColumn("status", F.when(F.col("lines") > 0, F.lit("ok")).otherwise(F.lit("failed")))
    )


def _stream_url(url: str, batch_lines: int, timeout: float) -> Iterator[pd.DataFrame]:
    """Reads one URL line by line (split on newline only) in batches of rows."""
    import urllib.request

    columns = ["url", "line_no", "line", "error"]
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            rows, n, size = [], 0, 0
            told = resp.headers.get("Content-Length")
            for raw in resp:
                n += 1
                size += len(raw)
                text = raw.decode("utf-8", errors="replace")
                rows.append((url, n, text[:-1] if text.endswith("\n") else text, None))
                if len(rows) >= batch_lines:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            if n == 0:
                rows.append((url, None, None, "empty"))
            elif told is not None and int(told) != size:
                rows.append((url, None, None, f"{size} of {told} bytes"))
            if rows:
                yield pd.DataFrame(rows, columns=columns)
    except Exception as exc:
        # A failed fetch is reported as a row, never fatal to the job.
        yield pd.DataFrame([(url, None, None, f"{type(exc).__name__}: {exc}")], columns=columns)


def fetch_urls_remote(urls: DataFrame, batch_lines: int = 10_000, timeout: float = 60.0, parallelism: int | None = None) -> DataFrame:
    """Streams the text of each URL on the executors.

    URLs are spread over tasks (``repartition``); each task reads its URLs line
    by line and emits Arrow batches of at most ``batch_lines`` rows, so neither
    the driver nor a task holds a whole file. Output: url, line_no, line, error
    (a failed or empty fetch gives one row with NULL line and the error).
    """
    n = parallelism or urls.sparkSession.sparkContext.defaultParallelism

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["url"]:
                yield from _stream_url(url, batch_lines, timeout)

    return urls.select("url").repartition(n, "url").mapInPandas(fetch, LINE_SCHEMA)


# ------------------------------------------------------------------ per-file dominant month


def _file_months(counts: DataFrame, key: str) -> DataFrame:
    """Each file's most frequent year and, chosen apart, month: key, _top_year, _top_month.

    ``counts`` has one row (key, year, month, _n) per file and month. Ties go to the
    smaller value, NULL being the smallest.
    """

    def winner(col: str) -> DataFrame:
        per = counts.groupBy(key, col).agg(F.sum("_n").alias("_c"))
        order = F.struct(F.col("_c"), F.when(F.col(col).isNull(), 1).otherwise(0), -F.col(col))
        return per.groupBy(key).agg(F.max_by(F.col(col), order).alias(f"_top_{col}"))

    return winner("year").join(winner("month"), on=key)


def month_check(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Compares the service month that each listed file claims with the one its records show.

    Columns: file_id, url, service_month (the claim), found_month (YYYY-MM), records,
    stray_records (those outside the found month) and status: 'empty' without a
    record, 'unclaimed' without a claim, else 'match' or 'mismatch'. A URL listed
    twice gives two rows, each with its own claim.
    """
    from cabmeter.operators.profile import year_month_counts

    counts = stored(year_month_counts(rows, keys=["url"]), "file_month_counts")
    months = _file_months(counts, "url")
    in_month = F.coalesce((F.col("year") == F.col("_top_year")) & (F.col("month") == F.col("_top_month")), F.lit(False))
    found = (
        counts.join(months, "url")
        .groupBy("url", "_top_year", "_top_month")
        .agg(F.sum("_n").alias("records"), F.sum(F.when(in_month, 0).otherwise(F.col("_n"))).alias("stray_records"))
        .withColumn(
            "found_month",
            F.when(
                F.col("_top_year").isNotNull() & F.col("_top_month").isNotNull(),
                F.format_string("%04d-%02d", "_top_year", "_top_month"),
            ),
        )
    )
    status = (
        F.when(F.col("records") == 0, "empty")
        .when(F.col("service_month").isNull(), "unclaimed")
        .when(F.col("service_month") == F.col("found_month"), "match")
        .otherwise("mismatch")
    )
    return (
        files.select("file_id", "url", "service_month")
        .join(found, "url", "left")
        .withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in ("records", "stray_records")})
        .select("file_id", "url", "service_month", "found_month", "records", "stray_records", status.alias("status"))
    )


def dominant_month_per_file(rows: DataFrame, key: str = "url", ts: str = PICKUP) -> DataFrame:
    """Keeps each file's rows in its dominant year and dominant month (chosen independently).

    Ties go to the smaller value; NULL pickups are candidates but never match.
    The winners are computed from a (file, year, month) count table -- one row
    per file and month -- and joined back on the file key.
    """
    from cabmeter.operators.features import with_year_month
    from cabmeter.operators.profile import year_month_counts

    dated = with_year_month(rows, ts)
    winners = stored(_file_months(year_month_counts(rows, ts, keys=[key]), key), "file_months")
    kept = dated.join(winners, on=key).where(
        (F.col("year") == F.col("_top_year")) & (F.col("month") == F.col("_top_month"))
    )
    return kept.drop("_top_year", "_top_month")
