"""Airports and aircraft on small made-up legs and against plain computations."""

from __future__ import annotations

import datetime
from collections import defaultdict

import numpy as np
import pytest

from tarmac.plans import airports, tails
from tarmac.sources.tables import read_flights
from tarmac.operators.cleaning import latest_per_leg

LEG = "record_id long, FlightDate date, UniqueCarrier string, FlightNum int, Origin string, Dest string, TailNum string, CRSDepTime int, CRSElapsedTime int, ActualElapsedTime int, DepDelay int, ArrDelay int, Cancelled int, LateAircraftDelay int, loaded_at timestamp"


def legs_of(spark, *rows):
    """Rows of (day of March 2025, Origin, Dest, TailNum, CRSDepTime, minutes, DepDelay, ArrDelay, Cancelled), numbered from 1."""
    made = [
        (k + 1, datetime.date(2025, 3, day), "AA", k, origin, dest, tail, time, minutes, minutes, dep, arr, cancelled, arr, datetime.datetime(2025, 4, 1))
        for k, (day, origin, dest, tail, time, minutes, dep, arr, cancelled) in enumerate(rows)
    ]
    return spark.createDataFrame(made, LEG)


def test_aircraft_stand_from_arrival_to_departure(spark):
    flights = legs_of(
        spark,
        (1, "A", "B", "N1", 2300, 60, 0, 0, 0),  # arrives at midnight
        (2, "B", "A", "N2", 0, 60, 0, 0, 0),  # leaves at that minute: N1 stands there
        (2, "B", "C", " n1 ", 100, 60, 0, 0, 0),
        (2, "B", "C", "N3", 100, None, 0, None, 0),  # N1 leaves at the same minute
        (3, "C", "A", "N4", 2400, 60, None, 0, 0),
        (4, "C", "A", "N5", 5, 60, 0, 0, 0),  # N3 never arrived
        (4, "C", "A", "N/A", 5, 60, 0, 0, 0),
    )
    assert sorted(map(tuple, airports.aircraft_on_ground(flights).collect())) == [(1, "A", 0), (2, "B", 1), (3, "B", 0), (4, "B", 0), (6, "C", 1)]


def shuffle_keys(found):
    """First keys of all shuffles that a finished query wrote; one that was read again counts once."""
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [part.split("#")[0] for part in plan.split("- Exchange hashpartitioning(")[1:]]


def test_aircraft_stand_over_several_days_beside_incomplete_legs(spark):
    flights = legs_of(
        spark,
        (1, "A", "B", "N1", 900, 60, 0, 0, 0), (1, "B", "A", "N1", 1100, 60, 0, 0, 0), (1, "A", "B", "N1", 1300, 60, 0, 0, 0),  # then stands at B until the 6th
        (1, "C", "B", "N2", 900, 60, 0, 0, 0),
        (1, "C", "B", "N2", 900, 60, 0, 0, 0),  # leaves at the same minute: only this leg leads to B
        (2, "C", None, "N3", 900, 60, 0, 0, 0),
        (3, None, "B", "N3", 900, 60, 0, 0, 0),  # no airport to ask for, but it arrives
        (4, "C", "B", "N4", None, 60, 0, 0, 0),
        (4, "C", "B", None, 900, 60, 0, 0, 0),
        (5, "B", "C", "N5", 900, 60, 0, 0, 0),  # N1, N2 and N3 stand there
        (6, "B", "C", "N1", 900, 60, 0, 0, 0),
        (7, "B", "C", "N5", 900, 60, 0, 0, 0),
    )
    counts = {1: 0, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 10: 3, 11: 2, 12: 2}
    found = airports.aircraft_on_ground(flights.union(flights))
    assert sorted((r.record_id, r.n_on_ground) for r in found.collect()) == sorted(counts.items())


def test_aircraft_on_ground_merges_and_links_legs_once(spark):
    keys = shuffle_keys(airports.aircraft_on_ground(legs_of(spark, (1, "A", "B", "N1", 2200, 60, 0, 10, 0), (1, "B", "C", "N1", 2345, 60, 0, 0, 0))))
    assert (keys.count("FlightDate"), keys.count("aircraft")) == (1, 2)


def test_connections_at_the_limits(spark):
    flights = legs_of(
        spark,
        (1, "A", "B", "N1", 2200, 60, 0, 10, 0),
        (1, "B", "C", "N2", 2345, 60, 0, 0, 0),  # 45 minutes after: planned, but missed by 10 minutes
        (1, "B", "C", "N3", 2355, 60, 0, 0, 0),  # kept
        (2, "B", "D", "N4", 300, 60, 0, 0, 0),  # 240 minutes after
        (2, "B", "D", "N5", 301, 60, 0, 0, 0),
        (1, "B", "A", "N6", 2400, 60, 0, 0, 0),  # leads back
        (2, "B", "D", "N7", 100, 60, 0, 0, 1),  # cancelled
        (1, "A", "B", "N8", 2200, 60, 0, 500, 0),
        (1, "A", "B", "N9", 2200, None, 0, 0, 0),
    )
    found = {r.record_id: (r.n_trips, r.n_kept) for r in airports.feasible_connections(flights).collect()}
    assert (found[1], found[8]) == ((4, 2), (4, 0)) and 9 not in found


def test_connections_of_late_and_incomplete_legs_over_midnight(spark):
    flights = legs_of(
        spark,
        *((1, "A", "B", "N1", 2200, 60, 0, late, 0) for late in (-20, 0, 1, 195, 196, None)),  # records 1 to 6 arrive at 23:00
        (1, "A", "B", "N1", 2200, 60, 0, 0, 1),
        (1, "A", "B", "N1", None, 60, 0, 0, 0),
        (1, "A", None, "N1", 2200, 60, 0, 0, 0),
        (1, "B", "C", "N2", 2345, 60, 0, 0, 0), (2, "B", "C", "N2", 300, 60, 0, 0, 0),  # after 45 and 240 minutes
        (2, "B", None, "N2", 100, 60, 0, 0, 0), (2, "B", "C", "N2", None, 60, 0, 0, 0),
    )
    found = {r.record_id: (r.n_trips, r.n_kept) for r in airports.feasible_connections(flights.union(flights)).collect()}
    assert {k: v for k, v in found.items() if k < 8} == {1: (3, 3), 2: (3, 3), 3: (3, 2), 4: (3, 1), 5: (3, 0), 6: (3, 0), 7: (3, 0)}
    assert 8 not in found and found[9] == (0, 0)


def test_connections_merge_legs_once(spark):
    found = airports.feasible_connections(legs_of(spark, (1, "A", "B", "N1", 2200, 60, 0, 0, 0), (1, "B", "C", "N2", 2345, 60, 0, 0, 0)))
    assert shuffle_keys(found).count("FlightDate") == 1


@pytest.mark.parametrize("counted", [airports.feasible_connections, airports.delays_before_departure])
def test_legs_are_shuffled_once_to_be_merged_and_once_to_be_counted(spark, counted):
    found = counted(legs_of(spark, (1, "A", "B", "N1", 2200, 60, 0, 10, 0), (1, "B", "C", "N2", 2345, 60, 0, 0, 0)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    keys = [part.split("#")[0] for part in plan.split("Exchange hashpartitioning(")[1:]]
    assert keys.count("place") == 1 and set(keys) == {"FlightDate", "place"}


def test_scores_solve_their_equation(spark, medium_dir):
    flights = read_flights(spark, medium_dir)
    passed = defaultdict(int)
    names = set()
    for r in latest_per_leg(flights).select("Origin", "Dest", "LateAircraftDelay").collect():
        names |= {r.Origin, r.Dest}
        passed[r.Origin, r.Dest] += max(r.LateAircraftDelay or 0, 0)
    names = sorted(names)
    m = np.array([[passed[a, b] for b in names] for a in names], float)
    into = m.sum(0)
    expected = np.linalg.solve(np.eye(len(names)) - 0.85 * m / np.where(into > 0, into, 1), np.full(len(names), 0.15))
    found = {r.airport: r for r in airports.delay_spread(flights).collect()}
    assert sorted(found) == names
    assert [found[a].score for a in names] == pytest.approx(expected.tolist(), rel=1e-9)
    assert [(found[a].minutes_in, found[a].minutes_out) for a in names] == list(zip(into, m.sum(1)))


def test_scores_write_no_more_rows_than_routes_and_airports(spark, monkeypatch):
    n = 40
    routes = [(a, (a * k + k) % n) for a in range(n) for k in (1, 3, 7)]
    flights = legs_of(spark, *((1, f"A{a}", f"A{b}", "N1", 900, 60, 0, 5 + a % 4, 0) for a, b in routes))
    written, checkpoint = [], type(flights).checkpoint

    def counted(rows, *args):
        written.append((kept := checkpoint(rows, *args)).count())
        return kept

    monkeypatch.setattr(type(flights), "checkpoint", counted)
    found = {r.airport: r.score for r in airports.delay_spread(flights).collect()}
    m = np.zeros((n, n))
    for a, b in routes:
        m[a, b] += 5 + a % 4
    into = m.sum(0)
    expected = np.linalg.solve(np.eye(n) - 0.85 * m / np.where(into > 0, into, 1), np.full(n, 0.15))
    assert [found[f"A{a}"] for a in range(n)] == pytest.approx(expected.tolist(), rel=1e-9)
    assert max(written) <= len(set(routes)) + n


def test_runs_cross_days_and_end_with_a_leg_in_time(spark):
    flights = legs_of(
        spark,
        (1, "A", "B", "N1", 900, 60, 0, 5, 0), (1, "B", "A", "N1", 1200, 60, 0, 7, 0), (3, "A", "B", "n1", 900, 60, 0, 1, 0), (3, "B", "A", "N1", 1000, 60, 0, None, 0),
        (4, "A", "B", "N1", 900, 60, 0, 2, 0), (4, "A", "B", "N1", 1900, 60, 0, 2, 1), (4, "A", "B", "0", 900, 60, 0, 2, 0), (5, "A", "B", "N2", 900, 60, 0, 0, 0),
    )
    assert sorted(map(tuple, tails.delay_runs(flights).collect())) == [(1, 3, 3, 13, True), (5, 5, 1, 2, False)]


def test_runs_join_late_days_and_skip_incomplete_legs(spark):
    flights = legs_of(
        spark,
        (1, "A", "B", "N1", 900, 60, 0, 0, 0), (1, "B", "A", "N1", 1100, 60, 0, 1, 0), (1, "A", "B", "N1", 1300, 60, 0, 0, 0), (1, "B", "A", "N1", 1500, 60, 0, 2, 0),
        (2, "A", "B", "N1", 900, 60, 0, 3, 0), (2, "B", "A", "N1", 1100, 60, 0, 4, 0),  # late all day
        (4, "A", "B", "N1", None, 60, 0, 5, 0),  # without a time it comes first
        (4, "B", "A", "N1", 0, 60, 0, -5, 0), (4, "A", "B", "N1", 5, 60, 0, None, 0),
        (5, "A", "B", "N1", 900, 60, 0, 6, 0), (5, "A", "B", None, 900, 60, 0, 7, 0), (6, "B", "A", "N1", 900, 60, 0, 8, 0),
    )
    assert sorted(map(tuple, tails.delay_runs(flights.union(flights)).collect())) == [(2, 2, 1, 1, True), (4, 7, 4, 14, True), (10, 12, 2, 14, False)]


def test_runs_merge_legs_once_and_never_join_them(spark):
    keys = shuffle_keys(tails.delay_runs(legs_of(spark, (1, "A", "B", "N1", 2200, 60, 0, 10, 0), (1, "B", "C", "N1", 2345, 60, 0, 0, 0))))
    assert sorted(keys) == ["FlightDate", "aircraft", "aircraft"]


def test_similar_tails_by_every_kind_of_edit(spark):
    often = [(1, "A", "B", "N77É", 900, 60, 0, 0, 0)] * 20
    once = [(1, "A", "B", tail, 900, 60, 0, 0, 0) for tail in ("n7É", "N77ÉX", "M77É", "N77", " n77É", "N7É7", "", None, "N777")]
    found = {r.tail: tuple(r) for r in tails.similar_tail_numbers(legs_of(spark, *often, *once)).collect()}
    assert set(found) == {"N7É", "N77ÉX", "M77É", "N77", "N777"}
    assert found["N7É"] == ("AA", "N7É", 1, "N77É", 21)


def test_distinct_aircraft_of_all_spans(spark, medium_dir, scratch):
    flights = read_flights(spark, medium_dir)
    flown = defaultdict(lambda: defaultdict(set))
    for r in flights.where("Cancelled = 0 and TailNum is not null").select("UniqueCarrier", "FlightDate", "TailNum").collect():
        if (tail := r.TailNum.strip(" ").upper()) not in tails.PLACEHOLDER_TAILS:
            flown[r.UniqueCarrier][r.FlightDate.replace(day=1)].add(tail)
    expected = {(c, a, b): len(set().union(*(own[m] for m in own if a <= m <= b))) for c, own in flown.items() for a in own for b in own if a <= b}
    found = {tuple(r)[:3]: r.n_aircraft for r in tails.run_distinct_aircraft_by_period(spark, medium_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in expected.items())
