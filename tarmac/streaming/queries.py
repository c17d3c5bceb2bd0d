"""Stream jobs run over a folder of store tables until all input is processed.

Each function streams the folder's flight records (or landed export files),
lets the job write to fresh output and checkpoint folders under the shared
work root, and returns the final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.delay_reports import DELAY_DASHBOARD_SQL
from tarmac.plans.store import LATEST_PER_LEG_SQL
from tarmac.sources.tables import read_flights
from tarmac.streaming import dashboard, jobs, turnarounds
from tarmac.workspace import fresh_dir


def record_files(folder: str) -> str:
    """Pattern that matches the flights table in ``folder`` and nothing beside
    it; the table may be one file or a folder of files."""
    return f"{folder.rstrip('/')}/flights.parque[t]"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    schema = read_flights(spark, folder).schema
    return jobs.read_record_stream(spark, record_files(folder), schema)


def run_stream_clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records through cleaning into a fresh table and return it."""
    out, ck = fresh_dir(spark, "stream_clean"), fresh_dir(spark, "stream_clean_ck")
    jobs.stream_clean_flights(_records(spark, folder), out, ck)
    return spark.read.parquet(out)


def run_stream_dedupe_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records through de-duplication into a fresh table and return it."""
    out, ck = fresh_dir(spark, "stream_dedupe"), fresh_dir(spark, "stream_dedupe_ck")
    jobs.stream_dedupe_flight_records(_records(spark, folder), out, ck)
    return spark.read.parquet(out)


def run_stream_delayed_share_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records into running per-origin counts and return the final table."""
    out, ck = fresh_dir(spark, "stream_share"), fresh_dir(spark, "stream_share_ck")
    jobs.stream_delayed_share_by_origin(_records(spark, folder), out, ck)
    return spark.read.parquet(out)


def run_stream_daily_delays_late_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records into daily counts with the arrival cutoff and return the table of all days."""
    out, late = fresh_dir(spark, "stream_daily"), fresh_dir(spark, "stream_daily_late")
    ck, closed = fresh_dir(spark, "stream_daily_ck"), fresh_dir(spark, "stream_daily_closed")
    jobs.stream_daily_delays_late_cutoff(_records(spark, folder), out, late, ck, closed_path=closed)
    return spark.read.parquet(out).select("FlightDate", "n_flights", "n_delayed", "n_late")


def run_stream_upsert_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records into a fresh leg table, batch by batch, and return it."""
    store, ck = fresh_dir(spark, "stream_legs"), fresh_dir(spark, "stream_legs_ck")
    records = _records(spark, folder)
    jobs.stream_upsert_flights(records, store, ck)
    return spark.read.schema(records.schema).parquet(store).select(*records.columns)


def run_stream_delay_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records into the dashboard of latest legs, batch by batch, and return it."""
    out, state, ck = (fresh_dir(spark, f"stream_dashboard{part}") for part in ("", "_state", "_ck"))
    dashboard.stream_delay_dashboard(_records(spark, folder), out, state, ck)
    return spark.read.parquet(out)


def run_stream_missed_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the records into warnings about missed turnarounds and return them."""
    out, ck = fresh_dir(spark, "stream_turnarounds"), fresh_dir(spark, "stream_turnarounds_ck")
    turnarounds.stream_missed_turnarounds(_records(spark, folder), out, ck)
    return spark.read.parquet(out)


# Final tables the stream jobs converge to, as SQL over the store.
STREAM_DELAYED_SHARE_SQL = """
SELECT Origin, count(*) AS n_flights, count(*) FILTER (WHERE ArrDelay > 0) AS n_delayed,
       count(*) FILTER (WHERE ArrDelay > 0) / count(*) AS pct_delayed
FROM flights GROUP BY Origin
"""

DAILY_COUNTS_WITH_CUTOFF_SQL = """
SELECT FlightDate,
       count(*) FILTER (WHERE loaded_at < CAST(FlightDate AS TIMESTAMP) + INTERVAL 96 HOUR) AS n_flights,
       count(*) FILTER (WHERE loaded_at < CAST(FlightDate AS TIMESTAMP) + INTERVAL 96 HOUR
                          AND ArrDelay > 0) AS n_delayed,
       count(*) FILTER (WHERE NOT (loaded_at < CAST(FlightDate AS TIMESTAMP) + INTERVAL 96 HOUR)) AS n_late
FROM flights GROUP BY FlightDate
"""

LATEST_LEGS_DASHBOARD_SQL = f"""
WITH latest AS ({LATEST_PER_LEG_SQL})
{DELAY_DASHBOARD_SQL.replace("FROM flights", "FROM latest")}
"""
