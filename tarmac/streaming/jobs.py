"""Structured Streaming jobs that keep the store's derived tables current.

Every job reads new input as it lands, keeps its progress in a checkpoint
folder, and writes through an exactly-once sink: the file sink's commit log,
or a ``foreachBatch`` write that is idempotent for a given batch, so a restart
after a stop neither loses nor repeats rows. ``run_once`` drains what is
available and stops, which is how scheduled (rather than always-on)
deployments run these jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarmac.columns import EXPORT_FIELDS
from tarmac.functions.scalar import delayed
from tarmac.operators import cleaning
from tarmac.plans.store import merge_latest_legs
from tarmac.sources.export_lines import file_lines, file_name_of, is_plain_file, parse_export_lines, typed_rows

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A row counts for its day when it reaches the store within this many hours of the day's start.
DAY_CUTOFF_HOURS = 96


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) unless the
    session already chose a state store; large key sets then do not live on
    the JVM heap. The choice is fixed per checkpoint once a query has run."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_record_stream(spark: SparkSession, path: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight records as a stream of new Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_once(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many batches as the source
    limits allow, then stop; blocks until done and raises on failure."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------------ cleaning

def stream_clean_flights(records: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Zero-fill and ASCII-filter records as they arrive; append to a Parquet table."""
    cleaned = cleaning.clean_records(records)
    writer = (
        cleaned.writeStream.format("parquet").outputMode("append")
        .option("path", out_path).option("checkpointLocation", checkpoint)
    )
    return run_once(writer)


def stream_clean_flights_csv(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean plain CSV exports as files land in ``landing``; append cleaned rows.

    Each file is read whole (one row per file), so every line is numbered and
    carries its file's header without a join; the file source's log means a
    restart skips files that were already committed.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing).select(
        file_name_of(F.input_file_name()).alias("file_name"), "value"
    )
    lines = file_lines(files.filter(is_plain_file()))
    cleaned = cleaning.clean_records(typed_rows(parse_export_lines(lines)))
    writer = (
        cleaned.select("file_name", "line_no", *EXPORT_FIELDS)
        .writeStream.format("parquet").outputMode("append")
        .option("path", out_path).option("checkpointLocation", checkpoint)
    )
    return run_once(writer)


# ----------------------------------------------------------- de-duplication

def stream_dedupe_flight_records(records: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Pass each delivered record on once, however far apart its copies arrive.

    The set of seen ``record_id`` values is kept in the state store with no
    expiry, as re-deliveries have no time limit.
    """
    use_rocksdb_state(records.sparkSession)
    unique = records.dropDuplicates(["record_id"])
    writer = (
        unique.writeStream.format("parquet").outputMode("append")
        .option("path", out_path).option("checkpointLocation", checkpoint)
    )
    return run_once(writer)


# ------------------------------------------------------ running aggregates

def _overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_delayed_share_by_origin(records: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Running count, late count and late share per origin airport.

    Counts live in the state store; after each batch the whole result (one row
    per airport) replaces the output table, which is idempotent on replay.
    """
    use_rocksdb_state(records.sparkSession)
    counts = records.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(delayed("ArrDelay")).alias("n_delayed"),
    ).select("Origin", "n_flights", "n_delayed", (F.col("n_delayed") / F.col("n_flights")).alias("pct_delayed"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(out_path))
        .option("checkpointLocation", checkpoint)
    )
    return run_once(writer)


def day_cutoff(hours: int = DAY_CUTOFF_HOURS):
    """The moment a day's counts close: its start plus ``hours``."""
    return F.col("FlightDate").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hours))


def on_time_for_day(hours: int = DAY_CUTOFF_HOURS):
    """True when the record reached the store before its day's cutoff."""
    return F.col("loaded_at") < day_cutoff(hours)


@dataclass
class DailyCounts:
    counts: StreamingQuery
    late_rows: StreamingQuery


def stream_daily_delays_late_cutoff(records: DataFrame, out_path: str, late_path: str,
                                    checkpoint: str, hours: int = DAY_CUTOFF_HOURS,
                                    closed_path: str | None = None) -> DailyCounts:
    """Daily flight and late-arrival counts of records that reached the store in
    time; records past their day's cutoff go to a side table instead.

    Whether a record is in time depends only on its own FlightDate and
    loaded_at, so the counts do not depend on arrival order or batch sizes.
    The per-day state is one row per date. After each batch the table of all
    days is rewritten, and, when ``closed_path`` is given, so is the table of
    days whose cutoff the stream's clock (the latest ``loaded_at`` seen) has
    passed: those are the days a downstream reader can treat as complete.
    """
    use_rocksdb_state(records.sparkSession)
    tagged = records.withColumn("_on_time", on_time_for_day(hours))
    counts = tagged.groupBy("FlightDate").agg(
        F.count_if(F.col("_on_time")).alias("n_flights"),
        F.count_if(F.col("_on_time") & delayed("ArrDelay")).alias("n_delayed"),
        F.count_if(~F.col("_on_time")).alias("n_late"),
        F.max("loaded_at").alias("_seen"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        days = batch.select("FlightDate", "n_flights", "n_delayed", "n_late")
        days.write.mode("overwrite").parquet(out_path)
        if closed_path:
            clock = batch.agg(F.max("_seen")).first()[0]
            closed = days.filter(day_cutoff(hours) <= F.lit(clock)) if clock else days.limit(0)
            closed.write.mode("overwrite").parquet(closed_path)

    count_query = run_once(
        counts.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/counts")
    )
    late_query = run_once(
        tagged.filter(~F.col("_on_time")).drop("_on_time")
        .writeStream.format("parquet").outputMode("append")
        .option("path", late_path).option("checkpointLocation", f"{checkpoint}/late")
    )
    return DailyCounts(count_query, late_query)


# --------------------------------------------------------------- upserts

def stream_upsert_flights(records: DataFrame, store_path: str, checkpoint: str) -> StreamingQuery:
    """Merge each batch of delivered records into the current-state leg table.

    The merge keeps, per leg, the latest ``loaded_at`` (ties by the larger
    ``record_id``), so a record that arrives after a newer version of its leg
    changes nothing and replaying a batch is harmless.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest_legs(batch, store_path)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run_once(writer)
