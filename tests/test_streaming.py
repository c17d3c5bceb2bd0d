"""Stream jobs equal their batch results for any batch split, and resume after a stop."""

from __future__ import annotations

import os
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tarmac.operators import cleaning, reports
from tarmac.sources.tables import read_export_lines, read_flights
from tarmac.streaming import dashboard, jobs, turnarounds
from tarmac.plans import exports
from tarmac.plans.delay_reports import delay_dashboard


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def flights(spark, small_dir):
    return read_flights(spark, small_dir)


@pytest.fixture(scope="module")
def split_files(flights, tmp_path_factory):
    """The store table written as four files, delivered one per micro-batch."""
    root = str(tmp_path_factory.mktemp("records"))
    for k in range(4):
        part = flights.filter(F.abs(F.hash("record_id", "loaded_at")) % 4 == k)
        part.coalesce(1).write.parquet(f"{root}/part{k}")
    return root


def _stream(spark, flights, path):
    return jobs.read_record_stream(spark, f"{path}/*/*.parquet", flights.schema, max_files_per_trigger=1)


def test_stream_clean_equals_batch(spark, flights, split_files, scratch):
    jobs.stream_clean_flights(_stream(spark, flights, split_files), f"{scratch}/out", f"{scratch}/ck")
    assert _multiset(spark.read.parquet(f"{scratch}/out")) == _multiset(cleaning.clean_records(flights))


def _in_two_runs(spark, flights, split_files, scratch, job):
    """Run ``job`` on half of the files, stop, and run it again after the others have arrived."""
    landed = f"{scratch}/landed"
    os.makedirs(landed)
    for half in ((0, 1), (2, 3)):
        for k in half:
            os.symlink(f"{split_files}/part{k}", f"{landed}/part{k}")
        job(_stream(spark, flights, landed))


def test_stream_dedupe_resumes_without_repeats(spark, flights, split_files, scratch):
    _in_two_runs(spark, flights, split_files, scratch, lambda s: jobs.stream_dedupe_flight_records(s, f"{scratch}/out", f"{scratch}/ck"))
    assert _multiset(spark.read.parquet(f"{scratch}/out")) == _multiset(cleaning.dedupe_records(flights))


def test_stream_clean_resumes(spark, flights, split_files, scratch):
    _in_two_runs(spark, flights, split_files, scratch, lambda s: jobs.stream_clean_flights(s, f"{scratch}/out", f"{scratch}/ck"))
    assert _multiset(spark.read.parquet(f"{scratch}/out")) == _multiset(cleaning.clean_records(flights))


def test_stream_share_resumes(spark, flights, split_files, scratch):
    _in_two_runs(spark, flights, split_files, scratch, lambda s: jobs.stream_delayed_share_by_origin(s, f"{scratch}/out", f"{scratch}/ck"))
    assert spark.read.parquet(f"{scratch}/out").agg(F.sum("n_flights")).first()[0] == flights.count()


def test_stream_daily_counts_resume(spark, flights, split_files, scratch):
    _in_two_runs(spark, flights, split_files, scratch,
                 lambda s: jobs.stream_daily_delays_late_cutoff(s, f"{scratch}/out", f"{scratch}/late", f"{scratch}/ck"))
    totals = spark.read.parquet(f"{scratch}/out").agg(F.sum(F.col("n_flights") + F.col("n_late")), F.sum("n_late")).first()
    assert tuple(totals) == (flights.count(), spark.read.parquet(f"{scratch}/late").count())


def test_stream_upsert_resumes(spark, flights, split_files, scratch):
    _in_two_runs(spark, flights, split_files, scratch, lambda s: jobs.stream_upsert_flights(s, f"{scratch}/legs", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/legs").select(*flights.columns)
    assert _multiset(got) == _multiset(cleaning.latest_per_leg(flights))


def test_stream_share_equals_batch(spark, flights, split_files, scratch):
    jobs.stream_delayed_share_by_origin(_stream(spark, flights, split_files), f"{scratch}/out", f"{scratch}/ck")
    got = {r.Origin: round(r.pct_delayed, 12) for r in spark.read.parquet(f"{scratch}/out").collect()}
    want = {r.Origin: round(r.pct_delayed, 12) for r in reports.delayed_share(flights).collect()}
    assert got == want


def test_stream_daily_counts(spark, flights, split_files, scratch):
    jobs.stream_daily_delays_late_cutoff(
        _stream(spark, flights, split_files), f"{scratch}/out", f"{scratch}/late", f"{scratch}/ck",
        closed_path=f"{scratch}/closed")
    days = spark.read.parquet(f"{scratch}/out")
    closed = spark.read.parquet(f"{scratch}/closed")
    clock = flights.agg(F.max("loaded_at")).first()[0]
    assert closed.count() == days.filter(jobs.day_cutoff() <= F.lit(clock)).count()
    assert closed.exceptAll(days).count() == 0
    late = spark.read.parquet(f"{scratch}/late")
    per_day = flights.groupBy("FlightDate").count()
    joined = days.join(per_day, "FlightDate")
    assert joined.filter(F.col("n_flights") + F.col("n_late") != F.col("count")).count() == 0
    assert days.count() == per_day.count()
    assert late.count() == days.agg(F.sum("n_late")).first()[0]


def test_stream_upsert_equals_batch(spark, flights, split_files, scratch):
    jobs.stream_upsert_flights(_stream(spark, flights, split_files), f"{scratch}/legs", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/legs").select(*flights.columns)
    assert _multiset(got) == _multiset(cleaning.latest_per_leg(flights))


def test_stream_csv_resumes_and_equals_batch_clean(spark, small_dir, scratch):
    lines = read_export_lines(spark, small_dir)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    out, names = f"{scratch}/out", sorted(by_file)
    for landed in (names[::2], names[1::2]):
        for name in landed:
            with open(f"{landing}/{name}", "w", encoding="utf-8", newline="") as f:
                f.write("\n".join(by_file[name]) + "\n")
        jobs.stream_clean_flights_csv(spark, landing, out, f"{scratch}/ck", max_files_per_trigger=1)
    got = spark.read.parquet(out)
    assert _multiset(got) == _multiset(exports.clean_export_rows(lines))


def _rounded(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_stream_dashboard_resumes_and_equals_batch(spark, flights, split_files, scratch):
    _in_two_runs(spark, flights, split_files, scratch,
                 lambda s: dashboard.stream_delay_dashboard(s, f"{scratch}/out", f"{scratch}/state", f"{scratch}/ck"))
    assert _rounded(spark.read.parquet(f"{scratch}/out")) == _rounded(delay_dashboard(cleaning.latest_per_leg(flights)))


def _deliver(spark, flights, scratch, *batches):
    """Write each batch of (record_id, hour loaded, Month, arrival delay) of one leg as a file and run the stream on it."""
    for batch in batches:
        rows = [(record, datetime(2025, 1, 2, hour), date(2025, 1, 1), month, "AA", 7, "XXA", delay) for record, hour, month, delay in batch]
        part = spark.createDataFrame(rows, "record_id long, loaded_at timestamp_ntz, FlightDate date, Month int, UniqueCarrier string, FlightNum int, Origin string, ArrDelay int")
        full = part.select(*[F.col(f.name) if f.name in part.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in flights.schema])
        full.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        dashboard.stream_delay_dashboard(
            jobs.read_record_stream(spark, f"{scratch}/in", flights.schema), f"{scratch}/out", f"{scratch}/state", f"{scratch}/ck")
    return {(r.Month, r.UniqueCarrier, r.Origin): (r.n_flights, r.n_delayed, r.avg_arr_delay) for r in spark.read.parquet(f"{scratch}/out").collect()}


def test_stream_dashboard_takes_replaced_versions_out(spark, flights, scratch):
    got = _deliver(spark, flights, scratch, [(1, 5, 1, 30)], [(2, 9, 2, -4), (1, 5, 1, 30)], [(3, 7, 1, 50)])
    assert set(got.values()) == {(1, 0, -4.0)}
    assert {month for month, _, _ in got} == {2, None} and len(got) == 8


def test_stream_dashboard_finishes_a_stopped_batch(spark, flights, scratch, monkeypatch):
    append = dashboard.append_partitions

    def stop(*args):
        raise RuntimeError("stopped")

    _deliver(spark, flights, scratch, [(1, 5, 1, 30)])
    monkeypatch.setattr(dashboard, "append_partitions", stop)
    with pytest.raises(Exception, match="stopped"):
        _deliver(spark, flights, scratch, [(2, 9, 1, 10)])
    monkeypatch.setattr(dashboard, "append_partitions", append)
    got = _deliver(spark, flights, scratch, [(3, 11, 1, 20)])
    assert set(got.values()) == {(1, 1, 20.0)}


def test_stream_dashboard_of_no_records(spark, flights, scratch):
    assert _deliver(spark, flights, scratch, []) == {}


def test_missed_turnarounds_are_reported_once_across_a_stop(spark, scratch):
    """Made-up legs of three aircraft, a fifth of them delivered twice, in two runs of two files each."""
    rng = random.Random(4)
    legs = [
        (k, date(2025, 3, rng.randint(1, 4)), rng.choice("AB"), rng.choice("ABC"), rng.choice(["N1", " n1", "N2", "N/A", None]), rng.randint(0, 23) * 100 + rng.randint(0, 59),
         rng.choice([60, 200, None]), rng.choice([-5, 20, 90, 400, None]), int(rng.random() < 0.1))
        for k in range(400)
    ]
    schema = "record_id long, FlightDate date, Origin string, Dest string, TailNum string, CRSDepTime int, CRSElapsedTime int, ArrDelay int, Cancelled int"
    expected = set()
    minute = lambda leg: leg[1].toordinal() * 1440 + leg[5] // 100 * 60 + leg[5] % 100
    tail = lambda leg: (leg[4] or "N/A").strip().upper()
    for a in legs:
        for b in legs:
            if a[0] != b[0] and a[3] == b[2] and tail(a) == tail(b) != "N/A" and not a[8] and not b[8] and a[6] is not None and (a[7] or 0) > 0:
                arrives = minute(a) + a[6]
                if arrives <= minute(b) <= arrives + 360 and arrives + a[7] + 30 > minute(b):
                    expected.add((a[0], b[0], tail(a), b[2], b[1], b[5], arrives + a[7] + 30 - minute(b)))
    for run in (0, 2):
        for part in (run, run + 1):
            rows = [leg for leg in legs if leg[0] % 4 == part or leg[0] % 5 == 0 and leg[0] % 4 == (part + 1) % 4]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/landed/part{part}")
        stream = jobs.read_record_stream(spark, f"{scratch}/landed/*/*.parquet", spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        turnarounds.stream_missed_turnarounds(stream, f"{scratch}/out", f"{scratch}/ck")
    found = [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert len(expected) > 20 and len(found) == len(expected) and set(found) == expected


def test_missed_turnarounds_compare_legs_of_the_same_days_only(spark):
    """The day is part of the join's key, or each new leg would be compared with the aircraft's whole history at the airport."""
    schema = "record_id long, FlightDate date, Origin string, Dest string, TailNum string, CRSDepTime int, CRSElapsedTime int, ArrDelay int, Cancelled int"
    legs = [(1, date(2025, 3, 1), "A", "B", "N1", 2200, 90, 60, 0), (2, date(2025, 3, 2), "B", "A", "N1", 30, 90, -5, 0)]
    missed = turnarounds.missed_turnarounds(spark.createDataFrame(legs, schema))
    assert [(r.record_id, r.next_record_id, r.minutes_short) for r in missed.collect()] == [(1, 2, 30)]
    plan = missed._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"Join \[aircraft#\d+, airport#\d+, day#\d+L\]", plan)
