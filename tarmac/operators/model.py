"""Linear model of signed-log arrival delay with MLlib.

Features are built with column expressions, packed by ``VectorAssembler`` and
fitted by ``LinearRegression`` with the normal-equation solver: one pass over
the training rows accumulates the (features + 1)^2 cross-product sums, and
only that small matrix is solved on the driver. Rows are split into training
and holdout by a hash of ``record_id``, so the split is reproducible and does
not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.columns import MODEL_INPUTS, MODEL_LABEL, MODEL_PREDICTORS
from tarmac.functions.scalar import hash_bucket, magnitude, signed_log
from tarmac.sources.tables import spread

TRAIN_PERCENT = 70
SPLIT_SALT = "42"


def feature_table(df: DataFrame, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Model columns of each record: signed logs of both delays and absolute
    values of taxi-out, both delays and scheduled time. NULL in gives NULL out."""
    return df.select(
        *keep,
        "DayOfWeek", "Month", "Distance",
        magnitude("CRSElapsedTime").alias("CRSE_lapsedTime"),
        magnitude("TaxiOut").alias("Taxi_Out"),
        magnitude("DepDelay").alias("DepartureDelay"),
        magnitude("ArrDelay").alias("ArrivalDelay"),
        signed_log("DepDelay").alias("DepDelayT"),
        signed_log("ArrDelay").alias(MODEL_LABEL),
    )


def usable_rows(df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Records whose model inputs are all present."""
    cond = None
    for c in inputs:
        ok = F.col(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def model_rows(df: DataFrame, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Usable records turned into model columns."""
    return feature_table(usable_rows(df), keep)


def split_label(key: str = "record_id", train_percent: int = TRAIN_PERCENT, salt: str = SPLIT_SALT) -> Column:
    """'train' or 'test' from a hash of ``key``; repeats of a record share a side."""
    return F.when(hash_bucket(key, salt) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    rows: DataFrame, key: str = "record_id", train_percent: int = TRAIN_PERCENT, salt: str = SPLIT_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (train, test) by the hash of ``key``."""
    bucket = hash_bucket(key, salt)
    return rows.filter(bucket < train_percent), rows.filter(bucket >= train_percent)


def assemble_features(
    rows: DataFrame, predictors: Sequence[str] = MODEL_PREDICTORS, output: str = "features",
    handle_invalid: str = "error",
) -> DataFrame:
    """Pack predictors, in order, into one vector column; no scaling or encoding."""
    assembler = VectorAssembler(inputCols=list(predictors), outputCol=output, handleInvalid=handle_invalid)
    return assembler.transform(rows)


def features_as_array(assembled: DataFrame, output: str = "features") -> Column:
    """The assembled vector as ARRAY<DOUBLE>."""
    return vector_to_array(F.col(output))


def fit_linear(train: DataFrame, predictors: Sequence[str] = MODEL_PREDICTORS, label: str = MODEL_LABEL) -> LinearRegressionModel:
    """Unregularised least squares with an intercept (normal equations)."""
    assembled = assemble_features(train.select(*predictors, label), predictors)
    lr = LinearRegression(
        featuresCol="features", labelCol=label, solver="normal",
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
    )
    return lr.fit(assembled)


def objective_history(train: DataFrame, predictors: Sequence[str] = MODEL_PREDICTORS, label: str = MODEL_LABEL) -> list[float]:
    """Half the mean squared residual at the start and after each iteration of an iterative least-squares fit.

    The start has the label's mean as intercept and no slopes.
    """
    rows = spread(train.select(*predictors, label))
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="l-bfgs", regParam=0.0, tol=1e-9, maxIter=500)
    history = list(lr.fit(assemble_features(rows, predictors)).summary.objectiveHistory)
    # The solver works on a standardised label.
    start = rows.agg(F.var_pop(label)).first()[0] / 2
    return [start * value / history[0] for value in history] if history[0] else [start]


def coefficients(model: LinearRegressionModel, predictors: Sequence[str] = MODEL_PREDICTORS) -> list[tuple[str, float]]:
    """(term, estimate) pairs, intercept last."""
    coefs = [float(v) for v in model.coefficients.toArray()]
    return list(zip(list(predictors) + ["intercept"], coefs + [float(model.intercept)]))


@dataclass
class CoefficientTest:
    pos: int
    term: str
    estimate: float
    std_error: float | None
    t_value: float | None
    p_value: float | None


def coefficient_tests(model: LinearRegressionModel, predictors: Sequence[str] = MODEL_PREDICTORS) -> list[CoefficientTest]:
    """Standard errors, t values and two-sided p values, intercept last.

    They are NULL when the normal equations were singular and no inference is
    available, or when there are no more rows than coefficients.
    """
    summary = model.summary
    errors = t_values = p_values = [None] * (len(predictors) + 1)
    if summary.numInstances > len(errors):
        try:
            errors, t_values, p_values = summary.coefficientStandardErrors, summary.tValues, summary.pValues
        except Exception as error:
            if "available for this LinearRegressionModel" not in str(error):
                raise
    out = []
    for i, (term, est) in enumerate(coefficients(model, predictors)):
        se, t, p = errors[i], t_values[i], p_values[i]
        out.append(CoefficientTest(
            i + 1, term, est,
            _finite(se), _finite(t), _finite(p),
        ))
    return out


def _finite(v: float | None) -> float | None:
    if v is None:
        return None
    v = float(v)
    return v if math.isfinite(v) else None


def training_summary(model: LinearRegressionModel) -> list[tuple[str, float]]:
    """Training row count, RMSE and R-squared from the model summary."""
    s = model.summary
    return [("n", float(s.numInstances)), ("rmse", float(s.rootMeanSquaredError)), ("r2", float(s.r2))]


def predict(model: LinearRegressionModel, rows: DataFrame, predictors: Sequence[str] = MODEL_PREDICTORS,
            keep: Sequence[str] = ("record_id",), label: str = MODEL_LABEL) -> DataFrame:
    """Score rows; predictions stay on the signed-log scale."""
    scored = model.transform(assemble_features(rows, predictors))
    return scored.select(*keep, F.col("prediction").cast("double").alias("prediction"),
                         F.col(label).cast("double").alias(label))


def residuals(model: LinearRegressionModel, rows: DataFrame, predictors: Sequence[str] = MODEL_PREDICTORS,
              keep: Sequence[str] = ("record_id",), label: str = MODEL_LABEL) -> DataFrame:
    """Label minus fitted value for each row, with its keys."""
    scored = predict(model, rows, predictors, keep, label)
    return scored.select(*keep, (F.col(label) - F.col("prediction")).alias("residual"))


def holdout_metrics(scored: DataFrame, label: str = MODEL_LABEL, prediction: str = "prediction") -> DataFrame:
    """R-squared, RMSE, MSE and explained variance of scored rows, in one pass.

    explained_variance = mean((p - mean y)^2), in squared label units; it equals
    var_pop(p) + (mean p - mean y)^2, which the stable built-in moments give
    without a second pass.
    """
    y, p = F.col(label), F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.var_pop(y).alias("var_y"),
        F.var_pop(p).alias("var_p"),
        F.avg(y).alias("mean_y"),
        F.avg(p).alias("mean_p"),
    )
    n = F.col("n")
    mse = F.col("sse") / n
    return agg.select(
        n.cast("long").alias("n"),
        (1 - F.try_divide(F.col("sse"), F.col("var_y") * n)).alias("r2"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        (F.col("var_p") + (F.col("mean_p") - F.col("mean_y")) ** 2).alias("explained_variance"),
    )
