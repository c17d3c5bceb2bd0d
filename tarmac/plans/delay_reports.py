"""Delay reports over the flight-record store, and the application that runs
them together.

Reports read the store as stored (no cleaning), except the flagship late
share, which first cleans the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning, reports
from tarmac.plans.records import CLEANED_FLIGHTS_SQL
from tarmac.sources.tables import read_flights, register_view, save_table
from tarmac.workspace import fresh_database

PROFILE_SQL = """
SELECT col_name, n, mean, stddev, min, max FROM (
  SELECT 1 AS k, 'Distance' AS col_name, count(Distance) AS n, avg(Distance) AS mean,
         stddev_samp(Distance) AS stddev, min(Distance) AS min, max(Distance) AS max FROM flights
  UNION ALL SELECT 2, 'CRSElapsedTime', count(CRSElapsedTime), avg(CRSElapsedTime),
         stddev_samp(CRSElapsedTime), min(CRSElapsedTime), max(CRSElapsedTime) FROM flights
  UNION ALL SELECT 3, 'TaxiOut', count(TaxiOut), avg(TaxiOut), stddev_samp(TaxiOut),
         min(TaxiOut), max(TaxiOut) FROM flights
  UNION ALL SELECT 4, 'DepDelay', count(DepDelay), avg(DepDelay), stddev_samp(DepDelay),
         min(DepDelay), max(DepDelay) FROM flights
  UNION ALL SELECT 5, 'ArrDelay', count(ArrDelay), avg(ArrDelay), stddev_samp(ArrDelay),
         min(ArrDelay), max(ArrDelay) FROM flights
) ORDER BY k
"""

# Minutes of delay by cause, as the dashboard names them.
DASHBOARD_CAUSES = {
    "carrier_min": "CarrierDelay", "weather_min": "WeatherDelay", "nas_min": "NASDelay",
    "security_min": "SecurityDelay", "late_aircraft_min": "LateAircraftDelay",
}

DELAY_DASHBOARD_SQL = f"""
SELECT Month, UniqueCarrier, Origin, count(*) AS n_flights, count(*) FILTER (WHERE ArrDelay > 0) AS n_delayed,
       count(*) FILTER (WHERE Cancelled = 1) AS n_cancelled, avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay,
       {', '.join(f'CAST(coalesce(sum({c}), 0) AS BIGINT) AS {n}' for n, c in DASHBOARD_CAUSES.items())}
FROM flights GROUP BY CUBE (Month, UniqueCarrier, Origin)
"""

AVG_DELAY_BY_CARRIER_SQL = """
SELECT UniqueCarrier, avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay
FROM flights GROUP BY UniqueCarrier
ORDER BY avg_dep_delay DESC NULLS LAST, UniqueCarrier
"""

SEVERE_BY_CARRIER_SQL = """
SELECT UniqueCarrier, count(DepDelay) AS n_dep, count(ArrDelay) AS n_arr
FROM flights WHERE DepDelay >= 60 AND ArrDelay >= 60
GROUP BY UniqueCarrier ORDER BY n_dep DESC, UniqueCarrier
"""

DELAYED_BY_WEEKDAY_SQL = """
SELECT DayOfWeek, count(DepDelay) AS n_delayed FROM flights WHERE ArrDelay > 0
GROUP BY DayOfWeek ORDER BY DayOfWeek
"""

DELAYED_BY_ORIGIN_SQL = """
SELECT Origin, count(DepDelay) AS n_delayed FROM flights WHERE ArrDelay > 0
GROUP BY Origin ORDER BY n_delayed DESC, Origin
"""

DELAYED_BY_DEST_SQL = """
SELECT Dest, count(DepDelay) AS n_delayed FROM flights WHERE ArrDelay > 0
GROUP BY Dest ORDER BY n_delayed DESC, Dest
"""

DELAYED_BY_ROUTE_SQL = """
SELECT Origin, Dest, count(DepDelay) AS n_delayed FROM flights WHERE ArrDelay > 0
GROUP BY Origin, Dest ORDER BY n_delayed DESC, Origin, Dest
"""

DELAYED_SHARE_BY_ORIGIN_SQL = """
SELECT Origin, sum(CASE WHEN ArrDelay > 0 THEN 1 ELSE 0 END) / count(*) AS pct_delayed
FROM flights GROUP BY Origin ORDER BY pct_delayed DESC, Origin
"""

CLEANED_DELAYED_SHARE_BY_ORIGIN_SQL = f"""
SELECT Origin, sum(CASE WHEN ArrDelay > 0 THEN 1 ELSE 0 END) / count(*) AS pct_delayed
FROM ({CLEANED_FLIGHTS_SQL}) AS cleaned GROUP BY Origin ORDER BY pct_delayed DESC, Origin
"""

TOP_DEPARTURE_DELAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY DepDelay DESC, UniqueCarrier) AS INTEGER) AS rank,
       UniqueCarrier, DepDelay
FROM flights WHERE DepDelay IS NOT NULL
ORDER BY DepDelay DESC, UniqueCarrier LIMIT 10
"""

ROUTES_IN_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_delayed DESC, Origin, Dest) AS INTEGER) AS pos,
       Origin, Dest, n_delayed
FROM (SELECT Origin, Dest, count(DepDelay) AS n_delayed FROM flights WHERE ArrDelay > 0
      GROUP BY Origin, Dest)
ORDER BY pos
"""

# The statement answered over the registered view.
ROUTE_VIEW_STATEMENT = (
    "select Origin, Dest, count(*) as n_flights, "
    "sum(case when delayed then 1 else 0 end) as n_delayed "
    "from flight_view group by Origin, Dest"
)
ROUTE_FLIGHTS_SQL = """
SELECT Origin, Dest, count(*) AS n_flights,
       sum(CASE WHEN ArrDelay > 0 THEN 1 ELSE 0 END) AS n_delayed
FROM flights GROUP BY Origin, Dest
"""


def run_describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the profiled numeric columns."""
    return reports.describe_columns(read_flights(spark, folder))


def run_avg_delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure and arrival delay per carrier, highest departure delay first."""
    return reports.avg_delay_by_carrier(read_flights(spark, folder))


def run_severe_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Flights at least an hour late at both ends, per carrier, most first."""
    return reports.severe_by_carrier(read_flights(spark, folder), 60)


def run_delayed_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per day of the week, Monday first."""
    return reports.delayed_counts(read_flights(spark, folder), ["DayOfWeek"], by_key=True)


def run_delayed_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per origin airport, busiest first."""
    return reports.delayed_counts(read_flights(spark, folder), ["Origin"])


def run_delayed_by_dest(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per destination airport, busiest first."""
    return reports.delayed_counts(read_flights(spark, folder), ["Dest"])


def run_delayed_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per directed origin-destination route, busiest first."""
    return reports.delayed_counts(read_flights(spark, folder), ["Origin", "Dest"])


def run_delayed_share_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each origin airport's flights that arrived late, highest first."""
    return reports.delayed_share(read_flights(spark, folder), ["Origin"])


def run_flagship_delayed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the records, flag late arrivals and report each origin's late share."""
    cleaned = cleaning.clean_records(read_flights(spark, folder))
    return reports.delayed_share(cleaning.with_delayed(cleaned), ["Origin"])


def run_top_departure_delays(spark: SparkSession, folder: str) -> DataFrame:
    """The ten longest departure delays with their carriers, ranked."""
    return reports.top_departure_delays(read_flights(spark, folder), 10)


def run_sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per route with explicit positions, busiest first."""
    return reports.sort_report(read_flights(spark, folder))


def run_sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the flagged records as ``flight_view`` and answer SQL over it."""
    flagged = cleaning.with_delayed(read_flights(spark, folder))
    register_view(flagged, "flight_view")
    return spark.sql(ROUTE_VIEW_STATEMENT)


DASHBOARD_KEYS = ("Month", "UniqueCarrier", "Origin")


def dashboard_sums(flights: DataFrame) -> DataFrame:
    """Counts and totals by month, carrier and origin, from which every figure of the dashboard follows."""
    total = lambda c: F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")))
    sums = {
        "n_flights": F.count("*"), "n_delayed": F.count_if(F.col("ArrDelay") > 0), "n_cancelled": F.count_if(F.col("Cancelled") == 1),
        "n_dep": F.count("DepDelay"), "dep": total("DepDelay"), "n_arr": F.count("ArrDelay"), "arr": total("ArrDelay"),
    } | {name: total(column) for name, column in DASHBOARD_CAUSES.items()}
    return flights.groupBy(*DASHBOARD_KEYS).agg(*[e.alias(n) for n, e in sums.items()])


def dashboard_from_sums(sums: DataFrame) -> DataFrame:
    """The dashboard with all subtotals, from the rows of `dashboard_sums`."""
    cube = sums.cube(*DASHBOARD_KEYS).agg(*[F.sum(n).alias(n) for n in sums.columns if n not in DASHBOARD_KEYS])
    return cube.select(
        *DASHBOARD_KEYS, "n_flights", "n_delayed", "n_cancelled",
        F.try_divide("dep", "n_dep").alias("avg_dep_delay"), F.try_divide("arr", "n_arr").alias("avg_arr_delay"), *DASHBOARD_CAUSES,
    )


def delay_dashboard(flights: DataFrame) -> DataFrame:
    """Flights, lateness, cancellations and delay causes by month, carrier and origin, with all subtotals.

    Records are added up by all three keys first, so the eight groupings only
    read those sums.
    """
    return dashboard_from_sums(dashboard_sums(flights))


def run_delay_dashboard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard summary as a catalog table and return it."""
    table = f"{fresh_database(spark, 'dashboard')}.delay_dashboard"
    save_table(delay_dashboard(read_flights(spark, folder)), table, "error")
    return spark.table(table)


@dataclass
class DelayReports:
    """Everything the delay-report application produces."""

    table: str
    row_count: DataFrame
    profile: DataFrame
    top_departure_delays: DataFrame
    avg_delay_by_carrier: DataFrame
    severe_by_carrier: DataFrame
    delayed_by_weekday: DataFrame
    delayed_by_origin: DataFrame
    delayed_by_dest: DataFrame
    delayed_by_route: DataFrame
    delayed_share_by_origin: DataFrame

    def all(self) -> dict[str, DataFrame]:
        return {k: v for k, v in self.__dict__.items() if isinstance(v, DataFrame)}


def delay_report_job(flights: DataFrame, table: str = "flightsoriginal", view: str = "flight_view",
                     mode: str = "error") -> DelayReports:
    """Profile the store, flag delays, publish the flagged table, then run the
    eight reports against the published table.

    Publishing writes the flagged rows once; every report then scans the
    columnar catalog table instead of re-reading the source.
    """
    flagged = cleaning.with_delayed(flights)
    save_table(flagged, table, mode)
    published = flights.sparkSession.table(table)
    register_view(published, view)
    return DelayReports(
        table=table,
        row_count=reports.row_count(published),
        profile=reports.describe_columns(published),
        top_departure_delays=reports.top_departure_delays(published, 10),
        avg_delay_by_carrier=reports.avg_delay_by_carrier(published),
        severe_by_carrier=reports.severe_by_carrier(published, 60),
        delayed_by_weekday=reports.delayed_counts(published, ["DayOfWeek"], by_key=True),
        delayed_by_origin=reports.delayed_counts(published, ["Origin"]),
        delayed_by_dest=reports.delayed_counts(published, ["Dest"]),
        delayed_by_route=reports.delayed_counts(published, ["Origin", "Dest"]),
        delayed_share_by_origin=reports.delayed_share(published, ["Origin"]),
    )


def run_delay_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report application into a fresh database; return every report as
    (report, row) lines of JSON so one DataFrame carries them all."""
    db = fresh_database(spark, "delay_reports")
    result = delay_report_job(read_flights(spark, folder), f"{db}.flightsoriginal")
    out = None
    for name, df in result.all().items():
        part = df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
