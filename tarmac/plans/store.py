"""Jobs that write to the flight-record store, catalog tables and CSV files.

Each job writes under a folder or catalog database it is given and returns
the rows read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.columns import LEG_KEY
from tarmac.operators import cleaning
from tarmac.sources.csv_files import read_csv, write_csv
from tarmac.sources.store import upsert_by_key
from tarmac.sources.tables import read_flights, read_table, register_view, save_table, write_table
from tarmac.workspace import fresh_database, fresh_dir

# The latest delivery of each leg, ties by the larger record_id.
LATEST_PER_LEG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY FlightDate, UniqueCarrier, FlightNum, Origin
    ORDER BY loaded_at DESC, record_id DESC) AS rn
  FROM flights
) WHERE rn = 1
"""

FLAGGED_FLIGHTS_SQL = "SELECT *, ArrDelay > 0 AS delayed FROM flights"


def run_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-append every record into a new store table and read it back."""
    target = fresh_dir(spark, "table_load")
    write_table(read_flights(spark, folder), "parquet", "append", path=target)
    return read_table(spark, "parquet", path=target)


def csv_round_trip(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write rows as headed CSV (NA for missing) and read them back with the same schema."""
    write_csv(df, path, mode)
    return read_csv(df.sparkSession, path, df.schema)


def run_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write every record as headed CSV under a fresh folder and return the rows read back."""
    return csv_round_trip(read_flights(spark, folder), fresh_dir(spark, "csv_sink"))


def run_save_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save the flagged records as catalog table flightsoriginal and read it back."""
    db = fresh_database(spark, "published")
    name = f"{db}.flightsoriginal"
    save_table(cleaning.with_delayed(read_flights(spark, folder)), name, "error")
    return spark.table(name)


def publish_flagged_flights(flights: DataFrame, table: str = "flightsoriginal",
                            view: str = "flight_view", mode: str = "error") -> DataFrame:
    """Add the arrival-delay flag, save the rows as a catalog table and register
    them as a SQL view; returns the published table."""
    save_table(cleaning.with_delayed(flights), table, mode)
    published = flights.sparkSession.table(table)
    register_view(published, view)
    return published


def run_publish_flagged_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flag late arrivals, publish the records as table flightsoriginal and view flight_view, and return the table."""
    db = fresh_database(spark, "published")
    return publish_flagged_flights(read_flights(spark, folder), f"{db}.flightsoriginal")


def dedupe_flight_records(flights: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Remove exact re-deliveries and write the distinct records as a table."""
    write_table(cleaning.dedupe_records(flights), "parquet", mode, path=path)
    return read_table(flights.sparkSession, "parquet", path=path)


def run_dedupe_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records without exact re-deliveries as a table and return it."""
    return dedupe_flight_records(read_flights(spark, folder), fresh_dir(spark, "deduped"))


def merge_latest_legs(batch: DataFrame, store_path: str) -> None:
    """Merge delivered records into the current-state leg table: new legs are
    inserted, older versions replaced; re-applying a batch changes nothing."""
    upsert_by_key(batch, store_path, key=LEG_KEY, partition_by="FlightDate",
                  resolve=cleaning.latest_per_leg)


def run_upsert_flights_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every record into a fresh leg table (latest delivery wins) and return it."""
    store = fresh_dir(spark, "legs")
    flights = read_flights(spark, folder)
    merge_latest_legs(flights, store)
    return spark.read.schema(flights.schema).parquet(store).select(*flights.columns)
