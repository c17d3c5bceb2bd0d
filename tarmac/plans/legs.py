"""What happened to a flight leg: its versions over time, and the leg its aircraft flew before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.columns import LEG_KEY
from tarmac.operators import cleaning
from tarmac.plans.store import LATEST_PER_LEG_SQL
from tarmac.sources.tables import read_flights, write_table
from tarmac.workspace import fresh_dir

# Tail numbers that name no aircraft.
PLACEHOLDER_TAILS = ("", "0", "000000", "UNKNOW", "N/A", "-")

AIRCRAFT_LEG_CHAIN_SQL = f"""
SELECT record_id, TailNum, DepDelay,
       lag(record_id) OVER w AS prev_record_id, lag(ArrDelay) OVER w AS prev_arr_delay,
       lag(Dest) OVER w = Origin AS connects
FROM ({LATEST_PER_LEG_SQL})
WHERE Cancelled <> 1 AND upper(trim(TailNum)) NOT IN {PLACEHOLDER_TAILS}
WINDOW w AS (PARTITION BY upper(trim(TailNum)) ORDER BY FlightDate, CRSDepTime, record_id)
"""

LEG_VERSIONS_SQL = """
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM (SELECT DISTINCT * FROM flights)
WINDOW w AS (PARTITION BY FlightDate, UniqueCarrier, FlightNum, Origin ORDER BY loaded_at, record_id)
"""


def aircraft_leg_chain(flights: DataFrame) -> DataFrame:
    """Each flown leg with the leg its aircraft flew before and whether the two connect.

    Only a leg's latest delivery counts; cancelled legs and placeholder tail
    numbers are left out. A day's first leg follows the last one of the
    aircraft's day before, so no task ever orders more than one aircraft's day.
    """
    columns = [*LEG_KEY, "record_id", "loaded_at", "TailNum", "Cancelled", "CRSDepTime", "DepDelay", "ArrDelay", "Dest"]
    aircraft = F.upper(F.trim("TailNum"))
    flown = (
        cleaning.latest_per_leg(flights.select(*columns))
        .filter((F.col("Cancelled") != 1) & ~aircraft.isin(*PLACEHOLDER_TAILS))
        .select("record_id", "TailNum", "DepDelay", "Origin", "FlightDate", aircraft.alias("aircraft"),
                F.struct("CRSDepTime", "record_id", "ArrDelay", "Dest").alias("leg"))
    )
    days = flown.groupBy("aircraft", "FlightDate").agg(F.max("leg").alias("last"))
    by_day = Window.partitionBy("aircraft").orderBy("FlightDate")
    carried = days.select("aircraft", "FlightDate", F.lag("last").over(by_day).alias("carried"))
    in_day = Window.partitionBy("aircraft", "FlightDate").orderBy("leg")
    before = F.coalesce(F.lag("leg").over(in_day), F.col("carried"))
    return flown.join(carried, ["aircraft", "FlightDate"]).withColumn("before", before).select(
        "record_id", "TailNum", "DepDelay",
        F.col("before.record_id").alias("prev_record_id"),
        F.col("before.ArrDelay").alias("prev_arr_delay"),
        (F.col("before.Dest") == F.col("Origin")).alias("connects"),
    )


def leg_versions(flights: DataFrame) -> DataFrame:
    """Every delivered record once, numbered within its leg, with the time span in which it was current.

    Rows are dealt out by leg once; removing exact repeats and ordering the
    versions both work on that layout.
    """
    versions = Window.partitionBy(*LEG_KEY).orderBy("loaded_at", "record_id")
    return cleaning.dedupe_records(flights.repartition(*LEG_KEY)).select(
        *flights.columns,
        F.row_number().over(versions).alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(versions).alias("valid_to"),
    )


def run_aircraft_leg_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Delay of each flown leg beside the arrival delay of the leg its aircraft flew before."""
    return aircraft_leg_chain(read_flights(spark, folder))


def run_leg_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write all versions of every leg with their time spans as a table and return it."""
    path = fresh_dir(spark, "leg_versions")
    history = leg_versions(read_flights(spark, folder))
    write_table(history, "parquet", "error", path=path)
    return spark.read.schema(history.schema).parquet(path)
