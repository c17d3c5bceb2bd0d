"""Record-level jobs over the flight-record store.

Each job takes a Spark session and the folder holding the store's tables and
returns a lazy DataFrame; nothing is collected. Where a job's answer can be
written as plain SQL over the ``flights`` table, the SQL sits beside it as a
constant so tests can compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.columns import FLIGHT_COLUMNS
from tarmac.functions.scalar import log_delay, magnitude, signed_log, square
from tarmac.functions.text import replace_to_fixed_point
from tarmac.operators import cleaning, model, reports
from tarmac.sources.tables import read_flights, read_table, table_path

_INT_COLUMNS = (
    "record_id", "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "FlightNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "Distance", "TaxiIn", "TaxiOut", "Cancelled", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
)
_TEXT_COLUMNS = ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")


def _filled_select_list() -> str:
    parts = []
    for c in FLIGHT_COLUMNS:
        if c in _INT_COLUMNS:
            parts.append(f"coalesce({c}, 0) AS {c}")
        elif c in _TEXT_COLUMNS:
            parts.append(f"coalesce({c}, '0') AS {c}")
        else:
            parts.append(c)
    return ", ".join(parts)


# Every NULL integer becomes 0 and every NULL text '0'.
FILLED_FLIGHTS_SQL = f"SELECT {_filled_select_list()} FROM flights"

# Rows whose four code columns hold only U+0001..U+007F (NULL passes).
ASCII_CODES_SQL = """
SELECT * FROM flights
WHERE NOT coalesce(regexp_matches(UniqueCarrier, '[^\\x01-\\x7F]'), false)
  AND NOT coalesce(regexp_matches(TailNum, '[^\\x01-\\x7F]'), false)
  AND NOT coalesce(regexp_matches(Origin, '[^\\x01-\\x7F]'), false)
  AND NOT coalesce(regexp_matches(Dest, '[^\\x01-\\x7F]'), false)
"""

# Zero-filled rows without non-ASCII codes: the input of every cleaned-data job.
CLEANED_FLIGHTS_SQL = ASCII_CODES_SQL.replace("FROM flights", f"FROM ({FILLED_FLIGHTS_SQL}) AS filled")

FILL_ARRIVAL_DELAY_SQL = "SELECT * REPLACE (coalesce(ArrDelay, 0) AS ArrDelay) FROM flights"
DELAYED_FLAG_SQL = "SELECT record_id, ArrDelay, ArrDelay > 0 AS delayed FROM flights"
LATE_ARRIVALS_SQL = "SELECT * FROM flights WHERE ArrDelay > 0"
SEVERE_DELAYS_SQL = "SELECT * FROM flights WHERE DepDelay >= 60 AND ArrDelay >= 60"
DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM flights"
ASSOCIATION_COLUMNS_SQL = (
    "SELECT DepTime, CRSDepTime, CRSArrTime, CRSElapsedTime, DepDelay, ArrDelay, Distance FROM flights"
)
DELAYS_AS_DOUBLE_SQL = (
    "SELECT record_id, CAST(ArrDelay AS DOUBLE) AS ArrDelay, CAST(DepDelay AS DOUBLE) AS DepDelay FROM flights"
)
LOG_DELAYS_SQL = """
SELECT record_id,
       CASE WHEN DepDelay > 0 THEN ln(DepDelay) END AS dep_log,
       CASE WHEN ArrDelay > 0 THEN ln(ArrDelay) END AS arr_log
FROM flights
"""
SIGNED_LOG_DELAYS_SQL = """
SELECT record_id,
       sign(DepDelay) * ln(1 + abs(DepDelay)) AS DepDelayT,
       sign(ArrDelay) * ln(1 + abs(ArrDelay)) AS ArrDelayT
FROM flights
"""
MAGNITUDES_SQL = """
SELECT record_id, abs(TaxiOut) AS Taxi_Out, abs(DepDelay) AS DepartureDelay,
       abs(ArrDelay) AS ArrivalDelay, abs(CRSElapsedTime) AS CRSE_lapsedTime
FROM flights
"""
SQUARED_DELAYS_SQL = """
SELECT record_id, CAST(DepDelay AS BIGINT) * DepDelay AS dep_delay_sq,
       CAST(ArrDelay AS BIGINT) * ArrDelay AS arr_delay_sq
FROM flights
"""
MODEL_COLUMNS_SQL = """
SELECT record_id, DayOfWeek, Month, Distance,
       abs(CRSElapsedTime) AS CRSE_lapsedTime, abs(TaxiOut) AS Taxi_Out,
       abs(DepDelay) AS DepartureDelay, abs(ArrDelay) AS ArrivalDelay,
       sign(DepDelay) * ln(1 + abs(DepDelay)) AS DepDelayT,
       sign(ArrDelay) * ln(1 + abs(ArrDelay)) AS ArrDelayT
FROM flights
"""
TAIL_NUMBERS_WITHOUT_BLANKS_SQL = "SELECT record_id, replace(TailNum, ' ', '') AS TailNum FROM flights"
ROW_COUNT_SQL = "SELECT count(*) AS n FROM flights"
ALL_RECORDS_SQL = "SELECT * FROM flights"
FIRST_RECORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS pos, *
FROM flights ORDER BY record_id LIMIT 20
"""


def run_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole store table through a connector chosen by format and options."""
    return read_table(spark, "parquet", path=table_path(folder, "flights"))


def run_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of records in the store, repeats counted."""
    return reports.row_count(read_flights(spark, folder))


def run_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 records by record_id, with positions."""
    return reports.preview(read_flights(spark, folder), 20, ("record_id",))


def run_fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with missing integers set to 0 and missing text to '0'."""
    return cleaning.fill_nulls(read_flights(spark, folder))


def run_fill_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with only a missing ArrDelay filled with 0."""
    return cleaning.fill_columns(read_flights(spark, folder), {"ArrDelay": 0})


def run_ascii_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose carrier, tail number and airport codes are all plain ASCII (or missing)."""
    return cleaning.ascii_filter(read_flights(spark, folder))


def run_delayed_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's arrival delay and whether it arrived late."""
    return cleaning.with_delayed(read_flights(spark, folder).select("record_id", "ArrDelay"))


def run_filter_delayed(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived late."""
    return cleaning.filter_delayed(read_flights(spark, folder))


def run_filter_severe(spark: SparkSession, folder: str) -> DataFrame:
    """Records at least an hour late at both departure and arrival."""
    return cleaning.filter_severe(read_flights(spark, folder), 60)


def run_select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The seven time, delay and distance columns used by the association tests."""
    cols = ["DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "ArrDelay", "Distance"]
    return read_flights(spark, folder).select(*cols)


def run_cast_double(spark: SparkSession, folder: str) -> DataFrame:
    """Both delays of each record as doubles."""
    df = read_flights(spark, folder)
    return df.select("record_id", *[F.col(c).cast("double").alias(c) for c in ("ArrDelay", "DepDelay")])


def run_log_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Natural log of both delays of each record, NULL where not positive."""
    df = read_flights(spark, folder)
    return df.select("record_id", log_delay("DepDelay").alias("dep_log"), log_delay("ArrDelay").alias("arr_log"))


def run_signed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Signed log of both delays of each record."""
    df = read_flights(spark, folder)
    return df.select("record_id", signed_log("DepDelay").alias("DepDelayT"), signed_log("ArrDelay").alias("ArrDelayT"))


def run_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute taxi-out time, delays and scheduled time of each record."""
    df = read_flights(spark, folder)
    return df.select(
        "record_id",
        magnitude("TaxiOut").alias("Taxi_Out"),
        magnitude("DepDelay").alias("DepartureDelay"),
        magnitude("ArrDelay").alias("ArrivalDelay"),
        magnitude("CRSElapsedTime").alias("CRSE_lapsedTime"),
    )


def run_square(spark: SparkSession, folder: str) -> DataFrame:
    """Both delays of each record squared, as BIGINT."""
    df = read_flights(spark, folder)
    return df.select("record_id", square("DepDelay").alias("dep_delay_sq"), square("ArrDelay").alias("arr_delay_sq"))


def run_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The model columns derived from each record."""
    return model.feature_table(read_flights(spark, folder))


def run_text_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every blank from tail numbers, replacing to a fixed point."""
    df = read_flights(spark, folder)
    return df.select("record_id", replace_to_fixed_point("TailNum", " ", "").alias("TailNum"))
