"""Warnings about aircraft that land too late for their next planned departure.

Arrivals and departures of an aircraft at an airport are two streams, joined by
time. Spark keeps each side until nothing that could match it may still arrive,
so what is kept does not grow with the history of the flights. It compares a new
row with all that are kept under its key, so the day is part of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.timeline import scheduled_departure
from tarmac.plans.airports import SCHEDULED_SQL
from tarmac.plans.legs import PLACEHOLDER_TAILS
from tarmac.streaming.jobs import run_once, use_rocksdb_state

# Minutes that an aircraft needs on the ground, and hours within which a departure counts as its next one.
TURN_MINUTES, NEXT_HOURS = 30, 6
# Records may reach the store months after their flight.
LATENESS = "130 days"

MISSED_TURNAROUNDS_SQL = f"""
WITH legs AS (
  SELECT *, {SCHEDULED_SQL} AS departs, upper(trim(TailNum)) AS aircraft FROM flights
  WHERE Cancelled = 0 AND upper(trim(TailNum)) NOT IN {PLACEHOLDER_TAILS}
), landed AS (SELECT *, departs + CRSElapsedTime AS arrives FROM legs WHERE ArrDelay > 0)
SELECT DISTINCT a.record_id, b.record_id AS next_record_id, a.aircraft, b.Origin, b.FlightDate, b.CRSDepTime,
       a.arrives + a.ArrDelay + {TURN_MINUTES} - b.departs AS minutes_short
FROM landed a JOIN legs b ON a.aircraft = b.aircraft AND a.Dest = b.Origin AND a.record_id <> b.record_id
  AND b.departs BETWEEN a.arrives AND a.arrives + {60 * NEXT_HOURS}
WHERE a.arrives + a.ArrDelay + {TURN_MINUTES} > b.departs
"""


def missed_turnarounds(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Late arrivals that leave too little time before a departure planned for the same aircraft.

    Returns record_id (the arriving leg), next_record_id, aircraft, and Origin,
    FlightDate and CRSDepTime of the departure, with the minutes that are
    missing. A departure counts if it was planned within six hours after the
    planned arrival at its airport. Each pair of records is reported once,
    however often they are delivered; a corrected record warns anew under its
    own id. Cancelled legs, those without planned duration or actual arrival,
    and tail numbers that name no aircraft are left out.

    `records` may be a stream or a table. A stream drops what reaches it more
    than `lateness` behind the latest planned time seen.
    """
    moment = lambda minute: F.timestamp_seconds(minute * 60)
    aircraft = F.upper(F.trim("TailNum"))
    flown = records.where((F.col("Cancelled") == 0) & ~aircraft.isin(*PLACEHOLDER_TAILS)).withColumn("aircraft", aircraft)
    planned = scheduled_departure()
    arrival = planned + F.col("CRSElapsedTime")
    day = lambda minute: F.floor(minute / 1440)
    # The days on which a departure can be missed: mostly one, two for arrivals around midnight.
    days = F.sequence(day(arrival), day(arrival + F.least(F.lit(60 * NEXT_HOURS), F.col("ArrDelay") + TURN_MINUTES)))
    arrivals = flown.where("ArrDelay > 0 and CRSElapsedTime is not null").select(
        "record_id", "aircraft", F.col("Dest").alias("airport"), moment(arrival).alias("arrives"),
        (arrival + F.col("ArrDelay") + TURN_MINUTES).alias("ready"), F.explode(days).alias("day"),
    ).withWatermark("arrives", lateness)
    departures = flown.select(
        F.col("record_id").alias("next_record_id"), F.col("aircraft").alias("next_aircraft"), "Origin", "FlightDate", "CRSDepTime",
        moment(planned).alias("departs"), planned.alias("minute"), day(planned).alias("next_day"),
    ).withWatermark("departs", lateness)
    missed = arrivals.join(departures, F.expr(
        "aircraft = next_aircraft and airport = Origin and day = next_day and record_id <> next_record_id and ready > minute"
        f" and departs >= arrives and departs <= arrives + interval {NEXT_HOURS} hours"
    ))
    found = missed.select("record_id", "next_record_id", "aircraft", "Origin", "FlightDate", "CRSDepTime", (F.col("ready") - F.col("minute")).alias("minutes_short"), "departs")
    return found.dropDuplicates(["record_id", "next_record_id", "departs"]).drop("departs")


def stream_missed_turnarounds(records: DataFrame, out_path: str, checkpoint: str, lateness: str = LATENESS) -> StreamingQuery:
    """Append a warning to the table at `out_path` as soon as both legs of a missed turnaround are known."""
    use_rocksdb_state(records.sparkSession)
    # Both sides of the join share one state store for each partition instead of four.
    records.sparkSession.conf.set("spark.sql.streaming.join.stateFormatVersion", "3")
    warnings = missed_turnarounds(records, lateness)
    return run_once(warnings.writeStream.format("parquet").outputMode("append").option("path", out_path).option("checkpointLocation", checkpoint))
