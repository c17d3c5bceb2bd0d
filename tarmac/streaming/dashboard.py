"""The delay dashboard kept current from changed legs only.

A leg counts once, by its latest version. When a newer version arrives, the
values of the one it replaces are taken out of the sums and its own are added,
so a batch costs what its own days hold and never a recount of all flights.

Two things are kept between batches: the versions that were ever the latest,
in folders by day to which each batch appends, and the sums after each batch.
A batch writes its sums from those of the batch before and appends its versions
afterwards. A batch that stops in between is run again by Spark: it finds its
sums complete and appends the versions that are still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.cleaning import LEG_KEY
from tarmac.plans.delay_reports import DASHBOARD_CAUSES, DASHBOARD_KEYS, dashboard_from_sums, dashboard_sums
from tarmac.sources.store import append_partitions, read_store, touched_partitions
from tarmac.streaming.jobs import run_once
from tarmac.workspace import remove_own_folder, work_root

DAY = "FlightDate"
VALUES = ("loaded_at", "record_id", "Month", "ArrDelay", "DepDelay", "Cancelled", *DASHBOARD_CAUSES.values())


def changed_legs(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The legs whose latest version comes from `batch`: their key, `after` and `before` (null for a new leg).

    The latest `loaded_at` wins, then the larger `record_id`, then the larger
    values, so the outcome does not depend on the order of rows or batches.
    """
    version = F.struct(*VALUES)
    rows = batch.select(*LEG_KEY, version.alias("version"), F.lit(False).alias("stored"))
    if stored is not None:
        rows = rows.union(touched_partitions(stored, batch, DAY).select(*LEG_KEY, version, F.lit(True)))
    latest = rows.groupBy(*LEG_KEY).agg(F.max("version").alias("after"), F.max(F.when(F.col("stored"), F.col("version"))).alias("before"))
    return latest.where(~F.col("after").eqNullSafe(F.col("before")))


def updated_sums(changed: DataFrame, sums: DataFrame | None) -> DataFrame:
    """`sums` with the replaced versions taken out and the new ones added; groups without a leg are left out."""
    added = dashboard_sums(changed.select("Origin", "UniqueCarrier", "after.*"))
    figures = [c for c in added.columns if c not in DASHBOARD_KEYS]
    gone = dashboard_sums(changed.where("before is not null").select("Origin", "UniqueCarrier", "before.*"))
    parts = added.union(gone.select(*DASHBOARD_KEYS, *[-F.col(c) for c in figures]))
    if sums is not None:
        parts = parts.unionByName(sums)
    return parts.groupBy(*DASHBOARD_KEYS).agg(*[F.sum(c).alias(c) for c in figures]).where("n_flights <> 0")


def finished_sums(spark: SparkSession, state_path: str) -> dict[int, str]:
    """Folders of sums that were written to their end, by batch."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_path}/sums-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [str(done.getPath().getParent().toString()) for done in fs.globStatus(pattern) or []]
    return {int(folder.rsplit("-", 1)[1]): folder for folder in folders}


def stream_delay_dashboard(records: DataFrame, out_path: str, state_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the dashboard at `out_path` current with the latest version of every leg in `records`.

    `state_path` holds what is kept between batches and belongs to `checkpoint`:
    start both anew together. Older sums are removed once two later batches
    of the same run are complete.
    """
    schema = records.select(*LEG_KEY, *VALUES).schema
    written: list[str] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        work_root(spark)  # names the checkpoint folder
        legs = f"{state_path}/legs"
        changed = changed_legs(batch, read_store(spark, legs, schema)).checkpoint()
        finished = finished_sums(spark, state_path)
        if batch_id not in finished:
            before = max((b for b in finished if b < batch_id), default=None)
            finished[batch_id] = f"{state_path}/sums-{batch_id}"
            sums = updated_sums(changed, None if before is None else spark.read.parquet(finished[before]))
            sums.write.mode("overwrite").parquet(finished[batch_id])
            written.append(finished[batch_id])
        append_partitions(changed.select(*LEG_KEY, "after.*"), legs, DAY)
        dashboard_from_sums(spark.read.parquet(finished[batch_id])).write.mode("overwrite").parquet(out_path)
        while len(written) > 2:
            remove_own_folder(spark, written.pop(0))

    return run_once(records.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
