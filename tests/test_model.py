"""Delay model: least squares, inference, holdout metrics and the hash split."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import model as m
from tarmac.sources.tables import read_flights


@pytest.fixture(scope="module")
def small_fit(spark):
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in
                                enumerate(zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))], "id long, x double, y double")
    return df, m.fit_linear(df, ["x"], "y")


def test_fit_and_summary(small_fit):
    _, fit = small_fit
    coefs = dict(m.coefficients(fit, ["x"]))
    assert coefs["x"] == pytest.approx(0.6) and coefs["intercept"] == pytest.approx(2.2)
    summary = dict(m.training_summary(fit))
    assert summary["n"] == 5 and summary["r2"] == pytest.approx(0.6)
    assert summary["rmse"] == pytest.approx(0.692820, abs=1e-6)


def test_residuals(small_fit):
    df, fit = small_fit
    got = [r.residual for r in m.residuals(fit, df, ["x"], ["id"], "y").orderBy("id").collect()]
    assert got == pytest.approx([-0.8, 0.6, 1.0, -0.6, -0.2])


def test_coefficient_tests(small_fit):
    _, fit = small_fit
    tests = m.coefficient_tests(fit, ["x"])
    assert [t.term for t in tests] == ["x", "intercept"]
    assert [t.std_error for t in tests] == pytest.approx([0.282843, 0.938083], abs=1e-6)
    assert [t.t_value for t in tests] == pytest.approx([2.121320, 2.345208], abs=1e-6)
    assert [t.p_value for t in tests] == pytest.approx([0.124027, 0.100743], abs=1e-6)


def test_holdout_metrics(spark, small_fit):
    _, fit = small_fit
    test = spark.createDataFrame([(0, 0.0, 2.0), (1, 6.0, 7.0)], "id long, x double, y double")
    scored = m.predict(fit, test, ["x"], ["id"], "y")
    row = m.holdout_metrics(scored, "y").first()
    assert row.n == 2
    assert row.r2 == pytest.approx(0.8816)
    assert row.rmse == pytest.approx(0.860233, abs=1e-6)
    assert row.mse == pytest.approx(0.74)
    assert row.explained_variance == pytest.approx(3.49)


def test_split_is_stable_and_complete(spark, small_dir):
    rows = m.model_rows(read_flights(spark, small_dir))
    train, test = m.train_test_split(rows)
    assert train.count() + test.count() == rows.count()
    assert train.join(test, "record_id", "left_semi").count() == 0
    again, _ = m.train_test_split(rows.repartition(7))
    assert sorted(r[0] for r in train.select("record_id").collect()) == sorted(
        r[0] for r in again.select("record_id").collect())


def test_delay_model_matches_numpy(spark, medium_dir):
    rows = m.model_rows(read_flights(spark, medium_dir))
    train, _ = m.train_test_split(rows)
    fit = m.fit_linear(train)
    data = np.array(train.select(*m.MODEL_PREDICTORS, m.MODEL_LABEL).collect(), dtype=float)
    X = np.column_stack([data[:, :-1], np.ones(len(data))])
    beta, *_ = np.linalg.lstsq(X, data[:, -1], rcond=None)
    got = [e for _, e in m.coefficients(fit)]
    assert np.allclose(got, beta, rtol=1e-7, atol=1e-9)
    resid = data[:, -1] - X @ beta
    dof = len(data) - X.shape[1]
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * (resid @ resid) / dof)
    assert np.allclose([t.std_error for t in m.coefficient_tests(fit)], se, rtol=1e-6)


def test_features_vector_order(spark):
    df = spark.createDataFrame([(1, 3, 4, 500, -120, -9, 7, -3)],
                               "record_id long, DayOfWeek int, Month int, Distance int, "
                               "CRSElapsedTime int, TaxiOut int, DepDelay int, ArrDelay int")
    rows = m.model_rows(df)
    arr = m.assemble_features(rows).select(m.features_as_array(m.assemble_features(rows)).alias("f")).first().f
    assert arr[:7] == [3.0, 4.0, 500.0, 120.0, 9.0, 7.0, 3.0]
    assert arr[7] == pytest.approx(np.log1p(7))
    label = rows.select(F.col("ArrDelayT")).first()[0]
    assert label == pytest.approx(-np.log1p(3))
