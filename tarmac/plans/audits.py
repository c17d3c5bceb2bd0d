"""Consistency checks of flight records before reports and models use them."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning
from tarmac.sources.tables import read_flights
from tarmac.workspace import fresh_dir

DELAY_CAUSES = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")

# Rule name, the columns that must all be present for it to apply, and what must then hold.
RECORD_RULES = (
    ("date_parts", ("FlightDate", "Year", "Month", "DayofMonth", "DayOfWeek"),
     "Year = year(FlightDate) AND Month = month(FlightDate) AND DayofMonth = day(FlightDate) AND DayOfWeek = weekday(FlightDate) + 1"),
    ("scheduled_time", ("CRSElapsedTime",), "CRSElapsedTime > 0"),
    ("elapsed_sum", ("ActualElapsedTime", "AirTime", "TaxiOut", "TaxiIn"),
     "ActualElapsedTime = CAST(AirTime AS BIGINT) + TaxiOut + TaxiIn"),
    ("delay_balance", ("ArrDelay", "DepDelay", "ActualElapsedTime", "CRSElapsedTime"),
     "CAST(ArrDelay AS BIGINT) - DepDelay = CAST(ActualElapsedTime AS BIGINT) - CRSElapsedTime"),
    ("cause_sum", (*DELAY_CAUSES, "ArrDelay"), f"CAST({' AS BIGINT) + CAST('.join(DELAY_CAUSES)} AS BIGINT) = ArrDelay"),
    ("cancelled_leg", ("ArrDelay", "Cancelled"), "Cancelled = 0"),
)

BROKEN_RULES_SQL = "\nUNION ALL\n".join(
    f"SELECT record_id, '{name}' AS rule FROM (SELECT DISTINCT * FROM flights) "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in columns)} AND NOT ({holds.replace('weekday(FlightDate) + 1', 'isodow(FlightDate)')})"
    for name, columns, holds in RECORD_RULES
)


class AuditedRecords(NamedTuple):
    quarantined: DataFrame
    checked: DataFrame


def broken_rules() -> Column:
    """Names of the rules that a record breaks."""
    found = [
        F.when(reduce(and_, [F.col(c).isNotNull() for c in columns]) & ~F.expr(holds), F.lit(name))
        for name, columns, holds in RECORD_RULES
    ]
    return F.array_compact(F.array(*found))


def audit_records(flights: DataFrame, path: str) -> AuditedRecords:
    """Write each delivered record once, to the table of records that break a rule or to the table of all others.

    Both tables lie under ``path`` and come from one pass. Quarantined records
    keep the names of the rules they break in the column rules.
    """
    audited = cleaning.dedupe_records(flights).withColumn("rules", broken_rules())
    part = F.when(F.size("rules") > 0, "quarantined").otherwise("checked")
    audited.withColumn("part", part).write.partitionBy("part").parquet(path)
    read = flights.sparkSession.read.schema(audited.schema)
    parts = read.option("basePath", path).parquet(path)
    return AuditedRecords(
        parts.filter("part = 'quarantined'").drop("part"), parts.filter("part = 'checked'").drop("part", "rules")
    )


def run_audit_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Separate contradictory records from sound ones and return each broken rule of each record."""
    audited = audit_records(read_flights(spark, folder), fresh_dir(spark, "audited"))
    return audited.quarantined.select("record_id", F.explode("rules").alias("rule"))
