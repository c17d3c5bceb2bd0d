"""Cases that once stopped a job or gave a wrong figure: odd line ends in numbers, equal delays, sibling tables, stopped merges."""

from __future__ import annotations

import math
import os

import pytest

from tarmac.operators import model, stats
from tarmac.plans import exports
from tarmac.sources import export_lines, store
from tarmac.streaming import queries

HEADER = "Month,DayOfWeek,DepTime,CRSDepTime,CRSArrTime,UniqueCarrier,TailNum,CRSElapsedTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiOut"
GOOD = "1,2,900,900,1000,AA,N1,60,5,5,AAA,BBB,100,12"


def export(spark, *lines, name="flights_a.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate((HEADER, *lines))]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


@pytest.mark.parametrize("end", ["\u0085", " ", "\r\r"])
def test_line_terminators_in_a_number_are_quarantined(spark, end):
    parsed = export_lines.parse_export_lines(export(spark, GOOD + end, GOOD, HEADER))
    assert {r.line_no: r.reason for r in parsed.collect()} == {2: "bad_number", 3: None, 4: "header"}


def test_counts_include_files_with_only_a_header(spark):
    lines = export(spark, GOOD, "x").union(export(spark, name="flights_b.csv"))
    counts = exports.count_outcomes(lines, export_lines.parse_export_lines(lines))
    assert sorted(map(tuple, counts.collect())) == [("flights_a.csv", 1, 1), ("flights_b.csv", 0, 0)]


def test_more_than_a_thousand_rules(spark, scratch):
    rules = spark.createDataFrame([(i, f"<{i}>", "") for i in range(1200)], "rule_id int, old_text string, new_text string")
    replaced = exports.replace_in_files(export(spark, "a<1100>b").filter("line_no = 2"), rules, scratch).lines
    assert replaced.count() == 1200
    assert replaced.filter("rule_id = 1100").first().line == "ab"


def test_density_of_equal_delays(spark):
    rows = spark.createDataFrame([(6, 6)] * 3, "DepDelay int, ArrDelay int")
    bandwidth = 0.9 * math.log(6) * 3 ** -0.2
    assert stats.kernel_density(rows).first().density == pytest.approx(1 / (bandwidth * math.sqrt(2 * math.pi)))


def test_metrics_of_a_constant_label(spark):
    scored = spark.createDataFrame([(1.0, 1.5), (1.0, 0.5)], f"{model.MODEL_LABEL} double, prediction double")
    row = model.holdout_metrics(scored).first()
    assert row.r2 is None and row.rmse == 0.5


def test_stream_reads_no_sibling_table(spark, scratch):
    for name in ("flights.parquet", "flights.parquet.old"):
        spark.range(5).write.parquet(f"{scratch}/{name}")
    assert spark.read.parquet(queries.record_files(scratch)).count() == 5


def test_a_merge_stopped_in_the_swap_is_finished_by_the_next(spark, scratch):
    path = os.path.join(scratch, "store")
    rows = lambda *values: spark.createDataFrame(list(values), "day int, id int, v string")
    store.upsert_by_key(rows((1, 1, "a"), (2, 2, "b")), path, ("day", "id"), "day")
    # As a stop would leave it: day 1 staged in full, its old folder already gone.
    rows((1, 1, "a"), (1, 3, "c")).write.parquet(f"{path}.staging-stopped")
    os.rename(f"{path}/day=1", f"{scratch}/gone")
    for _ in range(2):
        store.upsert_by_key(rows((2, 4, "d")), path, ("day", "id"), "day")
        assert sorted(tuple(r) for r in spark.read.parquet(path).select("day", "id", "v").collect()) == [(1, 1, "a"), (1, 3, "c"), (2, 2, "b"), (2, 4, "d")]


def test_a_file_loaded_after_a_stopped_reload_is_kept(spark, scratch, monkeypatch):
    path = f"{scratch}/store"
    first, second = export(spark, GOOD), export(spark, GOOD, GOOD, name="flights_b.csv")
    exports.load_flights_store(first, path, buckets=1)
    with monkeypatch.context() as stop:
        # Stops the reload between staging and swap.
        stop.setattr(store, "_write_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            exports.load_flights_store(first, path, buckets=1)
    exports.load_flights_store(second, path, buckets=1)
    loaded = exports.load_flights_store(first, path, buckets=1)
    assert sorted((r.file_name, r.line_no) for r in loaded.collect()) == [("flights_a.csv", 2), ("flights_b.csv", 2), ("flights_b.csv", 3)]


def test_only_a_missing_store_is_empty(spark, scratch):
    assert store.read_store(spark, f"{scratch}/none") is None
    with open(f"{scratch}/text.parquet", "w") as file:
        file.write("no parquet")
    with pytest.raises(Exception):
        store.read_store(spark, f"{scratch}/text.parquet")
