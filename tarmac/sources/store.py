"""A keyed table store on Parquet: merge batches of rows by key, idempotently.

The store is a partitioned Parquet folder. A merge reads only the partitions
the batch touches (their values are listed first and filter the store read,
so Spark prunes the folders statically), resolves each key, stages the merged
partitions and then swaps them in with a dynamic partition overwrite.
Applying the same batch again gives the same content, so a job that stops
part-way can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.workspace import remove_own_folder



def read_store(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The store's rows, or None when nothing has been written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_by_key(
    batch: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: str,
    resolve: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge ``batch`` into the store at ``path``.

    Without ``resolve`` a key in the batch replaces the stored row (a key
    repeated within the batch is kept once). With
    ``resolve``, stored and new rows of the touched partitions are combined and
    ``resolve`` picks one row per key (for example, the latest delivery).
    ``partition_by`` must be part of ``key`` so a key never spans partitions.
    """
    if partition_by not in key:
        raise ValueError("the partition column must be part of the key")
    spark = batch.sparkSession
    schema = batch.schema
    finish_stopped_merges(spark, path, schema, partition_by)
    if resolve is None:
        # Replacing by key needs one row per key in the batch itself.
        batch = batch.dropDuplicates(list(key))
    existing = read_store(spark, path, schema)
    if existing is None:
        merged = batch if resolve is None else resolve(batch)
        _write_partitions(merged, path, partition_by)
        return
    current = touched_partitions(existing.select(*batch.columns), batch, partition_by)
    if resolve is None:
        kept = current.join(batch.select(*key).distinct(), list(key), "left_anti")
        merged = kept.unionByName(batch)
    else:
        merged = resolve(current.unionByName(batch))
    # The merge reads the partitions it replaces, so it is staged first.
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(staging)
    _write_partitions(spark.read.parquet(staging), path, partition_by)
    remove_own_folder(spark, staging)


def finish_stopped_merges(spark: SparkSession, path: str, schema, partition_by: str) -> None:
    """Swap in the partitions of merges that stopped between staging and the end of the swap.

    A complete staging folder that is still there belongs to such a merge, for
    a merge that ends removes its own. It is marked as applied and left alone
    from then on.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.staging-*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for done in sorted(fs.globStatus(pattern) or [], key=lambda s: s.getModificationTime()):
        staging = done.getPath().getParent()
        applied = jvm.org.apache.hadoop.fs.Path(staging, "_APPLIED")
        if not fs.exists(applied):
            _write_partitions(spark.read.schema(schema).parquet(staging.toString()), path, partition_by)
            fs.create(applied).close()


def touched_partitions(stored: DataFrame, batch: DataFrame, partition_by: str) -> DataFrame:
    """The stored rows in partitions that ``batch`` has rows for.

    The batch's partition values (days, for a store partitioned by date) are
    listed first, so the store read carries a static partition filter and
    only those folders are scanned, whatever the size estimates say. There is
    one value for each folder that the merge will write.
    """
    values = [r[0] for r in batch.select(partition_by).distinct().collect()]
    col = F.col(partition_by)
    present = [v for v in values if v is not None]
    keep = col.isin(present) if present else F.lit(False)
    if len(present) < len(values):
        keep = keep | col.isNull()
    return stored.filter(keep)


def append_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Add rows to the store's partitions without rewriting what is there;
    rows are rebalanced by the partition column first."""
    df.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)


def _write_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the partitions present in ``df``, leaving the others alone.

    Rows are rebalanced by the partition column first, so each partition is
    written by few tasks (adaptive execution splits an oversized one) rather
    than every task writing a small file into every partition.
    """
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
