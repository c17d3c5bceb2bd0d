"""Whole jobs: what they publish beside the rows they return."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tarmac.columns import CHI_SQUARE_COLUMNS, TAU_COLUMNS
from tarmac.operators import model, stats
from tarmac.plans import audits, delay_reports, exports, statistics
from tarmac.sources.export_lines import parse_export_lines, rejected_lines, typed_rows
from tarmac.sources.tables import read_export_lines, read_flights


def test_report_application_returns_every_report(spark, small_dir):
    lines = delay_reports.run_delay_report_job(spark, small_dir).collect()
    assert len({r.report for r in lines}) == 10
    counted = next(json.loads(r.row) for r in lines if r.report == "row_count")
    assert list(counted.values()) == [read_flights(spark, small_dir).count()]


def test_association_report_holds_both_measures(spark, small_dir):
    report = {(r.x, r.y): r for r in statistics.run_association_report(spark, small_dir).collect()}
    assert {pair for pair, r in report.items() if r.dof is not None} == {(c, "ArrDelay") for c in CHI_SQUARE_COLUMNS}
    assert {(a, b) for a in TAU_COLUMNS for b in TAU_COLUMNS} <= set(report)
    for r in statistics.run_gk_tau_matrix(spark, small_dir).collect():
        assert report[r.x, r.y].tau == pytest.approx(r.tau)


def test_distributions_equal_the_single_statistics(spark, small_dir):
    both = statistics.run_delay_distributions(spark, small_dir)
    bins = statistics.run_histogram(spark, small_dir).select("col_name", F.col("bin").alias("i"), F.col("n").cast("double").alias("value"))
    assert sorted(both.filter("kind = 'histogram'").select("col_name", "i", "value").collect()) == sorted(bins.collect())
    density = {(r.col_name, r.i): r.density for r in stats.kernel_density(read_flights(spark, small_dir)).collect()}
    assert {(r.col_name, r.i): r.value for r in both.filter("kind = 'log_density'").collect()} == pytest.approx(density)


def test_audit_keeps_every_record_in_one_table(spark, small_dir, scratch):
    flights = read_flights(spark, small_dir)
    audited = audits.audit_records(flights, f"{scratch}/audited")
    assert audited.checked.columns == flights.columns
    assert audited.checked.count() + audited.quarantined.count() == flights.distinct().count()
    assert audited.checked.filter("CRSElapsedTime <= 0").count() == 0 < audited.quarantined.count()


def test_validation_keeps_typed_rows_and_rejected_text(spark, medium_dir, scratch):
    lines = read_export_lines(spark, medium_dir)
    result = exports.validate_exports(lines, f"{scratch}/validated")
    parsed = parse_export_lines(lines)
    for found, expected in ((result.accepted, typed_rows(parsed)), (result.rejected, rejected_lines(parsed))):
        assert sorted(found.collect(), key=repr) == sorted(expected.collect(), key=repr)
    assert result.rejected.count() > 0
    sums = result.counts.agg(F.sum("accepted"), F.sum("rejected")).first()
    assert tuple(sums) == (result.accepted.count(), result.rejected.count())
    assert spark.read.parquet(f"{scratch}/validated/parsed").filter("outcome = 'accepted' and text is not null").count() == 0
