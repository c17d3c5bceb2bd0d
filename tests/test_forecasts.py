"""Backtest, schedule forecast and fit history against NumPy."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tarmac.operators import model as m
from tarmac.plans import forecasts
from tarmac.sources.tables import read_flights


def signed_log(v):
    return np.sign(v) * np.log1p(np.abs(v))


def test_backtest_equals_a_fit_for_each_month(spark, medium_dir):
    flights = read_flights(spark, medium_dir)
    rows = flights.dropna(subset=list(forecasts.BACKTEST_INPUTS)).select("FlightDate", "loaded_at", *forecasts.BACKTEST_INPUTS).toPandas()
    y = signed_log(rows.ArrDelay.to_numpy(float))
    x = np.column_stack([
        np.ones(len(rows)), rows.DayOfWeek, rows.Distance, rows.CRSElapsedTime.abs(), rows.TaxiOut.abs(), rows.DepDelay.abs(),
        signed_log(rows.DepDelay.to_numpy(float)),
    ]).astype(float)
    found = {r.month: r for r in forecasts.backtest_delay_model(flights).collect()}
    assert len(found) == 12
    for month, r in found.items():
        train = ((rows.FlightDate < month) & (rows.loaded_at.dt.date < month)).to_numpy()
        test = np.array([d.replace(day=1) == month for d in rows.FlightDate])
        assert (r.n_train, r.n_test) == (train.sum(), test.sum())
        if month == datetime.date(2025, 1, 1):
            assert r.n_train == 0 and r.rmse is None and r.r2 is None
            continue
        error = y[test] - x[test] @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        assert r.rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-8)
        assert r.r2 == pytest.approx(1 - (error**2).sum() / ((y[test] - y[test].mean()) ** 2).sum(), rel=1e-8)


def test_backtest_leaves_out_records_without_date(spark, small_dir):
    flights = read_flights(spark, small_dir)
    undated = flights.limit(5).withColumn("FlightDate", F.lit(None).cast("date"))
    months = lambda rows: [(r.month, r.n_train) for r in forecasts.backtest_delay_model(rows).orderBy("month").collect()]
    assert months(flights.unionByName(undated)) == months(flights)


def test_fit_needs_every_coefficient_determined():
    x = np.column_stack([np.ones(20), np.arange(20), np.arange(20) * 2 + 1, np.arange(20) ** 2 % 7]).astype(float)
    assert forecasts.solve_least_squares(x.T @ x) is None
    assert forecasts.solve_least_squares(x[:, [0, 0, 1]].T @ x[:, [0, 0, 1]]) is None
    assert forecasts.solve_least_squares(x[:, [0, 1, 2]].T @ x[:, [0, 1, 2]]) == pytest.approx([1, 2])


def test_schedule_forecast_equals_penalised_least_squares(spark, small_dir, scratch):
    flights = read_flights(spark, small_dir)
    found = forecasts.forecast_from_schedule(flights, f"{scratch}/model")
    rows = flights.filter("ArrDelay is not null").withColumn("train", m.split_label() == "train").toPandas()
    values = np.column_stack([rows.Month, rows.DayOfWeek, rows.CRSDepTime // 100, rows.UniqueCarrier, rows.Origin, rows.Dest]).astype(object)
    train, y = rows.train.to_numpy(), signed_log(rows.ArrDelay.to_numpy(float))
    x = np.column_stack([values[:, k] == v for k in range(6) for v in sorted(set(values[train, k]))]).astype(float)
    mean_x, mean_y = x[train].mean(0), y[train].mean()
    centred = x[train] - mean_x
    effects = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y[train] - mean_y))
    expected = dict(zip(rows.record_id[~train], (mean_y + (x - mean_x) @ effects)[~train]))
    got = found.collect()
    assert len(got) == (~train).sum()
    assert max(abs(r.prediction - expected[r.record_id]) for r in got) < 1e-4
    unmet = flights.limit(1).select("*", F.lit(0.0).alias("ArrDelayT")).withColumns({"Origin": F.lit(""), "Dest": F.lit("nowhere")})
    assert PipelineModel.load(f"{scratch}/model").transform(unmet).first().prediction is not None


def test_no_inference_without_spare_rows(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    assert [t.std_error for t in m.coefficient_tests(m.fit_linear(rows, ["x"], "y"), ["x"])] == [None, None]
    same = spark.createDataFrame([(float(i), 2.0 * i, float(i % 3)) for i in range(9)], "x double, z double, y double")
    assert [t.p_value for t in m.coefficient_tests(m.fit_linear(same, ["x", "z"], "y"), ["x", "z"])] == [None] * 3
