"""CSV feed parsing, quarantine reasons, fetching and per-file dominant months."""

import os
import tempfile

from pyspark.sql import functions as F

from cabmeter.schema import TRIP_COLUMNS
from cabmeter.sources import feed as FD

HEADER = ",".join(TRIP_COLUMNS)
GOOD = "1,2022-05-01 00:01:28,2022-05-01 00:18:04,1,4.73,1,N,142,239,1,18.5,0.5,0.5,1.92,0,0.3,24.22,2.5"


def lines_df(spark, url, texts):
    return spark.createDataFrame([(url, i + 1, t) for i, t in enumerate(texts)], "url string, line_no long, line string")


def test_reasons_in_order(spark):
    # Made-up feed lines for the test, one per kind of damage.
    texts = [
        HEADER,
        GOOD,
        GOOD + "\r",
        "",
        "   ",
        HEADER,
        GOOD.rsplit(",", 3)[0],
        GOOD.replace("18.5", "N/A"),
        GOOD.replace("18.5", "12,50"),
        "|" + GOOD,
        GOOD.replace(",N,", ',"N",'),
        GOOD.replace(",4.73,", ", 4.73,"),
        "#" + "x" * 3000,
        GOOD.replace("2022-05-01 00:01:28", "2022-13-01 00:01:28"),
        GOOD.replace(",2.5", ","),
    ]
    parsed = FD.parse_lines(lines_df(spark, "u1", texts))
    q = {r["line_no"]: r["reason"] for r in FD.quarantine(parsed).collect()}
    assert q == {
        4: "blank",
        5: "blank",
        6: "header",
        7: "field_count",
        8: "bad_value",
        9: "field_count",
        10: "bad_value",
        12: "bad_value",
        13: "field_count",
        14: "bad_value",
    }
    recs = FD.records(parsed).collect()
    assert len(recs) == 4
    flags = sorted(r["store_and_fwd_flag"] for r in recs)
    assert flags == ["N", "N", "N", "N"]
    assert sum(r["congestion_surcharge"] is None for r in recs) == 1
    r = recs[0]
    assert r["VendorID"] == 1 and r["fare_amount"] == 18.5 and r["PULocationID"] == 142
    assert str(r["tpep_pickup_datetime"]) == "2022-05-01 00:01:28"


def test_values_that_do_not_convert(spark):
    # Made-up values for the test: what a CSV reader might let through, and what it must.
    bad = [("4.73", x) for x in ("NaN", "Infinity", "4.73d", "0x1p3", ".", "1e", '"4.73', '""4.73""')]
    bad += [("142", x) for x in ("2147483648", "142.0", "1 42", "\u0661")]
    bad += [("2022-05-01 00:01:28", x) for x in ("2022-02-30 00:01:28", "2022-05-01 24:00:00", "2022-05-01", "2022-05-01T00:01:28")]
    good = [("4.73", x) for x in ("4.", ".73", "+4e0", '"4.73"', '""', "")]
    good += [("142", "-2147483648"), ("142", "0142"), (",N,", ',"N",'), (",N,", ",a \\ 'b,"), (",N,", ',a"b,')]
    texts = [HEADER, *(GOOD.replace(old, new, 1) for old, new in bad + good)]
    parsed = FD.parse_lines(lines_df(spark, "u1", texts))
    assert {(r["line_no"], r["reason"]) for r in FD.quarantine(parsed).collect()} == {(i + 2, "bad_value") for i in range(len(bad))}
    rows = [r for r in parsed.orderBy("line_no").collect() if r["reason"] is None]
    assert [r["trip_distance"] for r in rows[:6]] == [4.0, 0.73, 4.0, 4.73, None, None]
    assert [r["PULocationID"] for r in rows[6:8]] == [-2147483648, 142]
    assert [r["store_and_fwd_flag"] for r in rows[8:]] == ["N", "a \\ 'b", 'a"b']


def test_header_text_mode_for_streams(spark):
    df = spark.createDataFrame([("f", None, HEADER), ("f", None, GOOD), ("f", None, "bad")], "url string, line_no long, line string")
    parsed = FD.parse_lines(df, header_text=HEADER)
    assert FD.records(parsed).count() == 1
    assert [r["reason"] for r in FD.quarantine(parsed).collect()] == ["field_count"]


def test_fetch_from_store_and_report(spark):
    store = lines_df(spark, "a", [HEADER, GOOD]).unionByName(lines_df(spark, "b", [HEADER]))
    urls = spark.createDataFrame([("a",), ("a",), ("c",)], "url string").distinct()
    fetched = FD.fetch_urls_from_store(urls, store)
    assert fetched.count() == 2
    report = {r["url"]: (r["lines"], r["status"]) for r in FD.fetch_report(urls, fetched).collect()}
    assert report == {"a": (2, "ok"), "c": (0, "failed")}


def test_remote_fetch_streams_file_urls(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "month.csv")
    with open(path, "w", newline="") as fh:
        fh.write(HEADER + "\n" + GOOD + "\r\n" + GOOD + "\n")
    urls = spark.createDataFrame([("file://" + path,), ("file://" + path + ".missing",)], "url string")
    fetched = FD.fetch_urls_remote(urls, batch_lines=1)
    rows = fetched.where(F.col("line").isNotNull()).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2, 3]
    assert rows[1]["line"].endswith("\r")
    assert fetched.where(F.col("error").isNotNull()).count() == 1
    assert FD.records(FD.parse_lines(fetched)).count() == 2


def test_dominant_month_per_file(spark, workdir):
    may = GOOD
    april = GOOD.replace("2022-05-01", "2022-04-30")
    store = lines_df(spark, "a", [HEADER, may, may, april]).unionByName(lines_df(spark, "b", [HEADER, april, april, may]))
    # As in the ingest jobs, the parse is written once before it is joined.
    FD.parse_lines(store).write.parquet(f"{workdir}/parsed")
    kept = FD.dominant_month_per_file(FD.records(spark.read.parquet(f"{workdir}/parsed")))
    got = sorted((r["url"], r["month"]) for r in kept.collect())
    assert got == [("a", 5), ("a", 5), ("b", 4), ("b", 4)]
