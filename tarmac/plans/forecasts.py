"""Delay forecasts: a monthly backtest of the delay model, and a model of the schedule alone."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.columns import MODEL_LABEL
from tarmac.functions.scalar import signed_log
from tarmac.operators import model as m
from tarmac.sources.tables import read_flights, spread
from tarmac.workspace import fresh_dir

BACKTEST_INPUTS = ("DayOfWeek", "Distance", "CRSElapsedTime", "TaxiOut", "DepDelay", "ArrDelay")
BACKTEST_PREDICTORS = ("DayOfWeek", "Distance", "CRSE_lapsedTime", "Taxi_Out", "DepartureDelay", "DepDelayT")
# A column counts as determined by the others below this share of its own variance.
RANK_TOLERANCE = 1e-10

# What is known of a flight before departure; text is marked so that an empty code stays a value.
SCHEDULE_COLUMNS = {
    "month_": "string(Month)", "weekday_": "string(DayOfWeek)", "hour_": "string(floor(CRSDepTime / 100))",
    "carrier_": "concat('=', UniqueCarrier)", "origin_": "concat('=', Origin)", "dest_": "concat('=', Dest)",
}


def solve_least_squares(products: np.ndarray) -> list[float] | None:
    """Coefficients, intercept first, from the sums of products of the columns (1, predictors, label).

    None if the rows don't determine every coefficient.
    """
    n = products[0, 0]
    if n == 0:
        return None
    means = products[0] / n
    covariance = products / n - np.outer(means, means)
    spread_of = np.diag(covariance)[1:-1]
    if (spread_of <= RANK_TOLERANCE * np.diag(products)[1:-1] / n).any():
        return None
    scale = np.sqrt(spread_of)
    correlation = covariance[1:-1, 1:-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] <= RANK_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, covariance[1:-1, -1] / scale) / scale
    return [float(means[-1] - slopes @ means[1:-1]), *map(float, slopes)]


def backtest_delay_model(flights: DataFrame, predictors: Sequence[str] = BACKTEST_PREDICTORS) -> DataFrame:
    """Error of the delay model in each month, fitted on what the store held when the month began.

    One pass sums the products of the model's columns by month and by the first
    month that may train on a row; each month's fit adds up those small
    matrices. A second pass scores every row with its month's coefficients.
    Records without FlightDate belong to no month and are left out.
    """
    spark = flights.sparkSession
    flights = flights.where("FlightDate is not null")
    month = F.trunc("FlightDate", "month")
    known = F.when(F.col("loaded_at").isNotNull(), F.greatest(month, F.trunc(F.to_date("loaded_at"), "month")))
    rows = m.feature_table(spread(m.usable_rows(flights, BACKTEST_INPUTS).select(
        *BACKTEST_INPUTS, "Month", month.alias("month_"), F.add_months(known, 1).alias("trains_from")
    )), keep=("month_", "trains_from"))
    terms = [F.lit(1.0), *(F.col(c).cast("double") for c in predictors), F.col(MODEL_LABEL)]
    size = len(terms)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy("month_", "trains_from").agg(*[F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect()

    fits = []
    for first_day in sorted({r["month_"] for r in sums}):
        products = np.zeros((size, size))
        for r in sums:
            if r["trains_from"] is not None and r["trains_from"] <= first_day:
                for (i, j), value in zip(pairs, r[2:]):
                    products[i, j] += value
        products = np.triu(products) + np.triu(products, 1).T
        fits.append((first_day, int(products[0, 0]), solve_least_squares(products)))
    months = spark.createDataFrame(fits, "month_ date, n_train long, fit array<double>")

    y = F.col(MODEL_LABEL)
    predicted = sum((F.get("fit", F.lit(i)) * terms[i] for i in range(1, size - 1)), F.get("fit", F.lit(0)))
    scored = rows.join(F.broadcast(months), "month_").select("month_", "n_train", y, (y - predicted).alias("error"))
    tested = scored.groupBy("month_", "n_train").agg(
        F.count("*").alias("n_test"), F.sum(F.col("error") * F.col("error")).alias("sse"),
        F.when(F.min(y) < F.max(y), F.var_pop(y)).alias("variance"),
    )
    return tested.select(
        F.col("month_").alias("month"), "n_train", "n_test", F.sqrt(F.col("sse") / F.col("n_test")).alias("rmse"),
        (1 - F.col("sse") / (F.col("variance") * F.col("n_test"))).alias("r2"),
    )


def fit_schedule_model(train: DataFrame) -> PipelineModel:
    """Ridge regression of the signed-log arrival delay with one effect for each month, weekday, hour, carrier and airport.

    Minimises the squared errors plus the squared effects; the intercept is
    free. The fitted pipeline scores raw flight records, gives values it has not
    met an effect of 0, and can be saved and loaded.
    """
    label = train.agg(F.count(MODEL_LABEL).alias("n"), F.stddev_pop(MODEL_LABEL).alias("deviation")).first()
    names = list(SCHEDULE_COLUMNS)
    # The solver averages the squared errors and divides the penalty by the label's deviation.
    penalty = (label.deviation or 1.0) / max(label.n, 1)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(f'{e} AS {n}' for n, e in SCHEDULE_COLUMNS.items())} FROM __THIS__"),
        StringIndexer(inputCols=names, outputCols=[f"{n}index" for n in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{n}index" for n in names], outputCols=[f"{n}effect" for n in names]),
        VectorAssembler(inputCols=[f"{n}effect" for n in names], outputCol="features"),
        LinearRegression(labelCol=MODEL_LABEL, regParam=penalty, standardization=False, tol=1e-10, maxIter=500),
    ]).fit(train)


def forecast_from_schedule(flights: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training side, save the model under ``model_path`` and score the holdout with the saved model."""
    rows = flights.filter("ArrDelay IS NOT NULL").select(
        "record_id", "Month", "DayOfWeek", "CRSDepTime", "UniqueCarrier", "Origin", "Dest", signed_log("ArrDelay").alias(MODEL_LABEL)
    )
    train, holdout = m.train_test_split(rows)
    fit_schedule_model(spread(train)).write().save(model_path)
    return PipelineModel.load(model_path).transform(holdout).select("record_id", "prediction", MODEL_LABEL)


def run_backtest_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly error of the delay model when refitted at the start of each month."""
    return backtest_delay_model(read_flights(spark, folder))


def run_schedule_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays of the holdout forecast from the schedule alone; the model is saved for later flights."""
    return forecast_from_schedule(read_flights(spark, folder), fresh_dir(spark, "schedule_model"))
