"""Sinks and keyed stores: round trips, save modes, idempotent merges."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tarmac.operators import cleaning
from tarmac.plans import exports, store
from tarmac.sources.csv_files import read_csv, write_csv
from tarmac.sources.tables import (
    read_export_lines, read_flights, read_table, save_table, write_table,
)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Invented values: separators, quotes, blanks and a line break inside text.
    rows = [(1, "a,b", ' "q" ', "  lead"), (2, None, "x\ny", "trail  "), (3, "", "NA ", None)]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string")
    back = store.csv_round_trip(df, f"{scratch}/csv")
    assert _multiset(back) == _multiset(df)
    with pytest.raises(AnalysisException):
        write_csv(df, f"{scratch}/csv")


def test_csv_round_trip_of_store(spark, small_dir, scratch):
    flights = read_flights(spark, small_dir)
    back = store.csv_round_trip(flights, f"{scratch}/flights_csv")
    assert back.schema == flights.schema
    assert back.exceptAll(flights).count() == 0 and flights.exceptAll(back).count() == 0


def test_write_table_modes(spark, small_dir, scratch):
    flights = read_flights(spark, small_dir)
    target = f"{scratch}/loaded"
    write_table(flights, "parquet", "append", path=target)
    write_table(flights, "parquet", "append", path=target)
    assert read_table(spark, "parquet", path=target).count() == 2 * flights.count()
    with pytest.raises(AnalysisException):
        write_table(flights, "parquet", "error", path=target)
    write_table(flights, "parquet", "overwrite", path=target)
    assert read_table(spark, "parquet", path=target).count() == flights.count()


def test_save_table_fails_when_taken_and_keeps_rows(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS save_test")
    flagged = cleaning.with_delayed(read_flights(spark, small_dir))
    save_table(flagged, "save_test.flightsoriginal")
    with pytest.raises(AnalysisException):
        save_table(flagged.limit(1), "save_test.flightsoriginal")
    assert spark.table("save_test.flightsoriginal").count() == flagged.count()
    spark.sql("DROP DATABASE save_test CASCADE")


def test_upsert_is_order_free_and_idempotent(spark, small_dir, scratch):
    flights = read_flights(spark, small_dir)
    parts = [flights.filter(F.abs(F.hash("record_id")) % 3 == k) for k in range(3)]
    expected = _multiset(cleaning.latest_per_leg(flights))
    forward, backward = f"{scratch}/fwd", f"{scratch}/bwd"
    for p in parts:
        store.merge_latest_legs(p, forward)
    store.merge_latest_legs(parts[0], forward)
    for p in reversed(parts):
        store.merge_latest_legs(p, backward)
    cols = flights.columns
    assert _multiset(spark.read.parquet(forward).select(*cols)) == expected
    assert _multiset(spark.read.parquet(backward).select(*cols)) == expected


def test_load_flights_store_rerun_is_stable(spark, small_dir, scratch):
    lines = read_export_lines(spark, small_dir)
    path = f"{scratch}/store"
    first = _multiset(exports.load_flights_store(lines, path))
    second = _multiset(exports.load_flights_store(lines, path))
    assert first == second
    assert first == _multiset(exports.clean_export_rows(lines))


def test_clean_flights_job_writes_and_reads_back(spark, small_dir, scratch):
    lines = read_export_lines(spark, small_dir)
    out = exports.clean_flights_job(lines, f"{scratch}/clean")
    assert _multiset(out) == _multiset(exports.clean_export_rows(lines))
    assert out.filter(" OR ".join(f"{c} IS NULL" for c in out.columns)).count() == 0
    again = cleaning.clean_records(out)
    assert _multiset(again) == _multiset(out)


def test_replace_in_files(spark, scratch):
    # Invented lines and rules, including rules that can never finish.
    lines = spark.createDataFrame(
        [("flights_a.csv", 1, "h,h"), ("flights_a.csv", 2, "1,,,2\r"), ("flights_b.csv", 1, "abaaba")],
        "file_name string, line_no int, line string")
    rules = spark.createDataFrame(
        [(1, ",,", ",0,"), (2, "aba", "ab"), (3, "", "x"), (4, "a", None), (5, "a", "aa"), (6, "\r", "")],
        "rule_id int, old_text string, new_text string")
    result = exports.replace_in_files(lines, rules, f"{scratch}/replaced")
    got = {(r.rule_id, r.file_name, r.line_no): r.line for r in result.lines.collect()}
    assert got[(1, "flights_a.csv", 2)] == "1,0,0,2\r"
    assert got[(2, "flights_b.csv", 1)] == "abba"
    assert got[(6, "flights_a.csv", 2)] == "1,,,2"
    assert got[(1, "flights_a.csv", 1)] == "h,h"
    assert len(got) == 9
    assert sorted(r.rule_id for r in result.unrunnable.collect()) == [3, 4, 5]


def test_replace_in_files_splits_large_files_into_ordered_chunks(spark, scratch):
    # Invented lines: one file long enough to span several chunks, one short file.
    rows = [("big.csv", i, f"{i},a b") for i in range(1, 26)] + [("small.csv", 1, "x y")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    rules = spark.createDataFrame([(7, " ", "")], "rule_id int, old_text string, new_text string")
    out = f"{scratch}/chunked"
    result = exports.replace_in_files(lines, rules, out, chunk_lines=10)
    want = {(7, f, n): line.replace(" ", "") for f, n, line in rows}
    assert {(r.rule_id, r.file_name, r.line_no): r.line for r in result.lines.collect()} == want
    chunks = sorted(p.name for p in (Path(out) / "files" / "rule_id=7" / "file_name=big.csv").iterdir())
    assert chunks == ["chunk=0", "chunk=1", "chunk=2"]
    back = exports.read_replaced_files(spark, out, chunk_lines=10)
    assert {(r.rule_id, r.file_name, r.line_no): r.line for r in back.collect()} == want


def test_merge_reads_only_touched_partitions(spark, scratch):
    from tarmac.sources.store import touched_partitions

    # Invented rows over three days; the batch touches one of them.
    rows = [(i, f"2025-01-0{d}") for i, d in enumerate([1, 1, 2, 3, 3, 3])]
    df = spark.createDataFrame(rows, "record_id long, d string").select(
        "record_id", F.to_date("d").alias("FlightDate"))
    path = f"{scratch}/days"
    df.write.partitionBy("FlightDate").parquet(path)
    stored = spark.read.parquet(path)
    batch = df.filter(F.col("record_id") == 2)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = touched_partitions(stored, batch, "FlightDate")
        plan = current._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "2025-01-02" in partition_filters
    assert "Join" not in plan
    assert sorted(r.record_id for r in current.collect()) == [2]


def test_load_flights_store_buckets_files_and_reloads_one_file(spark, small_dir, scratch):
    lines = read_export_lines(spark, small_dir)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    path = f"{scratch}/bucketed"
    # Two buckets, so files share partitions and a reload must keep the neighbours.
    exports.load_flights_store(lines, path, buckets=2)
    again = exports.load_flights_store(lines.filter(F.col("file_name") == files[0]), path, buckets=2)
    assert _multiset(again) == _multiset(exports.clean_export_rows(lines))
    folders = {p.name for p in Path(path).iterdir() if p.is_dir()}
    assert folders <= {"file_bucket=0", "file_bucket=1"}


def test_load_flights_store_appends_new_files_and_replaces_known_ones(spark, small_dir, scratch):
    lines = read_export_lines(spark, small_dir)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    path = f"{scratch}/appended"
    exports.load_flights_store(lines.filter(F.col("file_name") != files[-1]), path, buckets=2)
    loaded = exports.load_flights_store(lines, path, buckets=2)
    want = _multiset(exports.clean_export_rows(lines))
    assert _multiset(loaded) == want
    assert loaded.count() == loaded.select("file_name", "line_no").distinct().count()
    assert _multiset(exports.load_flights_store(lines, path, buckets=2)) == want


def test_csv_without_line_breaks_is_read_in_pieces(spark, scratch):
    texts = ["a\rb", "a\r", 'x,"y"', " pad ", "\\", '"', None, "", "é\u0085"]
    rows = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(5000)], "i int, t string").coalesce(1)
    write_csv(rows, f"{scratch}/rows")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        found = read_csv(spark, f"{scratch}/rows", rows.schema, line_breaks=False)
        assert found.select(F.spark_partition_id()).distinct().count() > 3
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
