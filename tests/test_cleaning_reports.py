"""Cleaning and delay reports on small hand-built flights with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators import cleaning, reports

SCHEMA = (
    "Month int, DayOfWeek int, DepTime int, CRSDepTime int, CRSArrTime int, UniqueCarrier string, "
    "TailNum string, CRSElapsedTime int, ArrDelay int, DepDelay int, Origin string, Dest string, "
    "Distance int, TaxiOut int"
)
# Invented edge rows: exactly on the severe threshold (2), just under it (3), early
# departure but late arrival (4), punctuation in a code (5), a cancelled leg (6), and
# one non-ASCII letter in each code column (7-10).
EDGE_ROWS = [
    (1, 1, 855, 900, 1100, "AA", "N1", 120, -7, -5, "JFK", "ORD", 740, 12),
    (1, 1, 1000, 900, 1100, "AA", "N2", 120, 60, 60, "JFK", "ORD", 740, 20),
    (1, 2, 1000, 900, 1100, "AA", "N3", 120, 59, 60, "JFK", "LAX", 2475, 15),
    (2, 3, 857, 900, 1100, "UA", "N4", 120, 1, -3, "ORD", "JFK", 740, 25),
    (2, 3, 930, 900, 1100, "UA", "N-5#", 120, 0, 30, "ORD", "JFK", 740, 10),
    (2, 7, None, 900, 1100, "UA", None, 120, None, None, "ORD", "LAX", 1745, None),
    (3, 4, 910, 900, 1100, "Dé", "N7", 120, 10, 10, "ATL", "JFK", 760, 14),
    (3, 4, 910, 900, 1100, "DL", "Nä8", 120, 10, 10, "ATL", "JFK", 760, 14),
    (3, 5, 910, 900, 1100, "DL", "N9", 120, 10, 10, "AöL", "JFK", 760, 14),
    (3, 6, 910, 900, 1100, "DL", "N10", 120, 10, 10, "ATL", "JüK", 760, 14),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def cleaned(edge):
    return cleaning.clean_records(edge).cache()


def test_clean_records_keeps_ascii_rows_and_fills(cleaned):
    rows = cleaned.collect()
    assert len(rows) == 6
    cancelled = [r for r in rows if r.DayOfWeek == 7][0]
    assert cancelled.TailNum == "0" and cancelled.ArrDelay == 0 and cancelled.DepTime == 0
    assert all(v is not None for r in rows for v in r)


def test_cleaning_is_idempotent(cleaned):
    again = cleaning.clean_records(cleaned)
    assert sorted(again.collect()) == sorted(cleaned.collect())


def test_clean_tail_numbers_keeps_nulls(edge):
    rows = cleaning.clean_tail_numbers(edge).collect()
    assert len(rows) == 9
    assert "Nä8" not in {r.TailNum for r in rows}
    assert None in {r.TailNum for r in rows}


def test_fill_columns_only_touches_chosen(edge):
    rows = cleaning.fill_columns(edge).collect()
    cancelled = [r for r in rows if r.DayOfWeek == 7][0]
    assert cancelled.ArrDelay == 0 and cancelled.DepDelay is None and cancelled.TailNum is None


def test_filters(cleaned, edge):
    assert sorted(r.TailNum for r in cleaning.filter_delayed(cleaned).collect()) == ["N2", "N3", "N4"]
    assert [r.TailNum for r in cleaning.filter_severe(cleaned).collect()] == ["N2"]
    assert cleaning.filter_delayed(edge).filter(F.col("ArrDelay").isNull()).count() == 0


def test_top_departure_delays(cleaned):
    got = [tuple(r) for r in reports.top_departure_delays(cleaned, 3).collect()]
    assert got == [(1, "AA", 60), (2, "AA", 60), (3, "UA", 30)]


def test_avg_delay_by_carrier(cleaned):
    got = [(r[0], round(r[1], 6), round(r[2], 6)) for r in reports.avg_delay_by_carrier(cleaned).collect()]
    assert got == [("AA", 38.333333, 37.333333), ("UA", 9.0, 0.333333)]


def test_counts_reports(cleaned):
    assert [tuple(r) for r in reports.severe_by_carrier(cleaned).collect()] == [("AA", 1, 1)]
    weekday = reports.delayed_counts(cleaned, ["DayOfWeek"], by_key=True).collect()
    assert [tuple(r) for r in weekday] == [(1, 1), (2, 1), (3, 1)]
    assert [tuple(r) for r in reports.delayed_counts(cleaned, ["Origin"]).collect()] == [("JFK", 2), ("ORD", 1)]
    assert [tuple(r) for r in reports.delayed_counts(cleaned, ["Dest"]).collect()] == [
        ("JFK", 1), ("LAX", 1), ("ORD", 1)]
    assert [tuple(r) for r in reports.delayed_counts(cleaned, ["Origin", "Dest"]).collect()] == [
        ("JFK", "LAX", 1), ("JFK", "ORD", 1), ("ORD", "JFK", 1)]


def test_delayed_share(cleaned):
    got = [(r[0], round(r[1], 6)) for r in reports.delayed_share(cleaned).collect()]
    assert got == [("JFK", 0.666667), ("ORD", 0.333333)]


def test_route_counts_sum_to_origin_counts(edge):
    routes = reports.delayed_counts(edge, ["Origin", "Dest"]).groupBy("Origin").agg(F.sum("n_delayed").alias("n"))
    origins = reports.delayed_counts(edge, ["Origin"])
    assert sorted(tuple(r) for r in routes.collect()) == sorted(tuple(r) for r in origins.collect())


def test_sort_report_positions(edge):
    rows = reports.sort_report(edge).collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.n_delayed, r.Origin, r.Dest) for r in rows]
    assert keys == sorted(keys)


def test_describe_columns(edge):
    rows = {r.col_name: r for r in reports.describe_columns(edge, ["ArrDelay", "TaxiOut"]).collect()}
    vals = [-7, 60, 59, 1, 0, 10, 10, 10, 10]
    mean = sum(vals) / len(vals)
    sd = (sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) ** 0.5
    assert rows["ArrDelay"].n == 9 and rows["ArrDelay"].mean == pytest.approx(mean)
    assert rows["ArrDelay"].stddev == pytest.approx(sd)
    assert (rows["ArrDelay"].min, rows["ArrDelay"].max) == (-7, 60)


def test_dedupe_and_latest_per_leg(spark):
    rows = [
        (1, "2025-01-01", "AA", 10, "JFK", "2025-01-02 00:00:00", 5),
        (1, "2025-01-01", "AA", 10, "JFK", "2025-01-02 00:00:00", 5),
        (2, "2025-01-01", "AA", 10, "JFK", "2025-01-03 00:00:00", 7),
        (3, "2025-01-01", "AA", 10, "JFK", "2025-01-03 00:00:00", 9),
        (4, "2025-01-01", "aa", 10, "JFK", "2025-01-01 00:00:00", 1),
    ]
    df = spark.createDataFrame(rows, "record_id long, d string, UniqueCarrier string, FlightNum int, "
                                     "Origin string, t string, ArrDelay int").select(
        "record_id", F.to_date("d").alias("FlightDate"), "UniqueCarrier", "FlightNum", "Origin",
        F.to_timestamp("t").alias("loaded_at"), "ArrDelay")
    assert cleaning.dedupe_records(df).count() == 4
    latest = {r.UniqueCarrier: r.record_id for r in cleaning.latest_per_leg(df).collect()}
    assert latest == {"AA": 3, "aa": 4}
