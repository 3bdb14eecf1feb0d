"""Values of the jobs whose result no single SQL statement fixes."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabmeter.operators import outliers as O
from cabmeter.operators.price_model import price_late_trips
from cabmeter.plans import cleaning, reports, tables
from cabmeter.schema import ROUTE, TRIP_COLUMNS
from cabmeter.sources import csv_types
from conftest import trip, trips_df


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def same(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def test_metrics_report_repeats_every_profile(spark, folder):
    report = reports.metrics_report(spark, folder)
    found = {(r["section"], r["subject"], r["metric"]): r["value"] for r in report.collect()}

    wanted = {}
    for section, job in {
        "distinct": reports.profile_distinct,
        "nulls": reports.profile_nulls,
        "correlations": reports.feature_correlations,
        "event_rate": reports.event_rate_summary,
    }.items():
        wanted |= {(section, "", k): v for k, v in job(spark, folder).collect()[0].asDict().items()}
    for section in ("describe_dimensions", "describe_billing", "describe_trip_features"):
        for row in getattr(reports, section)(spark, folder).collect():
            wanted |= {(section, row["column"], k): v for k, v in row.asDict().items() if k != "column"}
    for section in ("top_routes_by_avg", "top_routes_by_max"):
        for row in getattr(reports, section)(spark, folder).collect():
            route = ",".join("NULL" if row[k] is None else str(row[k]) for k in ROUTE)
            wanted |= {(section, route, k): v for k, v in row.asDict().items() if k not in ROUTE}
    for row in reports.distance_histogram(spark, folder).collect():
        wanted |= {("distance_histogram", f"{row['split']},{row['trip_distance']}", k): row[k] for k in ("count", "percent")}

    assert found.keys() == wanted.keys()
    assert [k for k in wanted if not same(found[k], wanted[k])] == []


def test_approximate_quartiles_stay_within_the_allowed_error(spark, folder):
    valid = O.cleaning_features(tables.trips(spark, folder)).select(*TRIP_COLUMNS)
    exact = cleaning.remove_outliers(spark, folder).count()
    approx = cleaning.remove_outliers_approx(spark, folder)
    assert approx.columns == TRIP_COLUMNS
    rows = Counter(map(tuple, approx.collect()))
    assert not rows - Counter(map(tuple, valid.collect()))
    assert abs(rows.total() - exact) <= 0.005 * valid.count()


def test_coarse_top_holds_real_totals_in_order(spark, folder):
    top = cleaning.trip_top_coarse_quartiles(spark, folder).collect()
    totals = [r["total_amount"] for r in top]
    assert len(top) == 10 and totals == sorted(totals, reverse=True)
    valid = O.cleaning_features(tables.trips(spark, folder)).select(*ROUTE, "total_amount").distinct()
    assert set(map(tuple, top)) <= set(map(tuple, valid.collect()))


def test_learned_prices_beat_the_distance_line(spark, folder):
    priced = cleaning.price_model(spark, folder).cache()
    late = cleaning.remove_outliers(spark, folder).where(F.dayofmonth("tpep_pickup_datetime") >= 25)
    assert priced.count() == late.count()
    assert priced.where(F.col("price").isNull()).count() == 0

    def error(column):
        return F.sqrt(F.avg((F.col(column) - F.col("total_amount")) ** 2))

    model, line = priced.agg(error("price"), error("line_price")).collect()[0]
    assert model <= 0.8 * line


def test_prices_with_little_to_learn_from(spark):
    early = trip()
    late = trip(
        tpep_pickup_datetime=early[1].replace(day=28),
        tpep_dropoff_datetime=early[2].replace(day=28),
        RatecodeID=None,
        payment_type=None,
        PULocationID=None,
    )
    alone = price_late_trips(trips_df(spark, [late])).collect()
    assert [(r["line_price"], r["price"]) for r in alone] == [(None, None)]
    both = price_late_trips(trips_df(spark, [early, late, late])).collect()
    assert len(both) == 2 and all(r["line_price"] is None and r["price"] is not None for r in both)
    assert price_late_trips(trips_df(spark, [])).count() == 0


# Made-up CSV text for the test.
CSV = [
    'id,"big",ratio,at,"a, b",flag,none,id\r',
    '1,5000000000,1,2022-05-01 00:00:01,"x, y",TRUE,,7',
    "",
    '-2,"3",.5e3,2022-05-02 00:00:00,z,false,"",2022-13-01 00:00:00,more',
    'id,"big",ratio,at,"a, b",flag,none,id',
    "3",
]


def csv_lines(spark, files):
    rows = [(url, i + 1, line) for url, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "url string, line_no long, line string")


def test_column_types_of_csv_text(spark):
    lines = csv_lines(spark, {"a": CSV, "b": CSV[:1], "c": [CSV[0], *reversed(CSV[1:])]})
    types = csv_types.infer_types(lines)
    found = {}
    for r in types.orderBy("url", "position").collect():
        found.setdefault(r["url"], []).append((r["position"], r["column_name"], r["data_type"]))
    names = ["id", "big", "ratio", "at", "a, b", "flag", "none", "id"]
    kinds = ["int", "bigint", "double", "timestamp", "string", "boolean", "string", "string"]
    assert found["a"] == list(zip(range(1, 9), names, kinds))
    assert found["c"] == found["a"]
    assert found["b"] == [(i + 1, name, "string") for i, name in enumerate(names)]

    records = csv_types.read_typed(lines, types, "a")
    assert [t for _, t in records.dtypes] == kinds
    rows = sorted((tuple(r) for r in records.collect()), key=lambda r: r[0])
    assert [r[:3] for r in rows] == [(-2, 3, 500.0), (1, 5_000_000_000, 1.0), (3, None, None)]
    assert [r[4:7] for r in rows] == [("z", False, None), ("x, y", True, None), (None, None, None)]
    assert csv_types.infer_types(lines.limit(0)).count() == 0
