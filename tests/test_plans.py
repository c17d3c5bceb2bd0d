"""Physical plans: built-in expressions only, pushed-down filters, pruned scans, top-k."""

from __future__ import annotations

from tarmac.plans import delay_reports, records, statistics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_on_the_jvm(spark, small_dir):
    for job in (delay_reports.run_delayed_by_route, delay_reports.run_flagship_delayed_share,
                statistics.run_chi_square, records.run_feature_table):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_late_arrival_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(delay_reports.run_delayed_by_origin(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ArrDelay), GreaterThan(ArrDelay,0)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<ArrDelay:int,DepDelay:int,Origin:string>"


def test_grouped_reports_aggregate_before_the_shuffle(spark, small_dir):
    plan = _plan(delay_reports.run_delayed_by_route(spark, small_dir))
    assert "partial_count" in plan


def test_top_k_is_not_a_full_sort(spark, small_dir):
    plan = _plan(delay_reports.run_top_departure_delays(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_text_replacement_of_blanks_needs_no_python(spark, small_dir):
    plan = _plan(records.run_text_replace(spark, small_dir))
    assert "EvalPython" not in plan
