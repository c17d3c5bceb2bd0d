"""Reading and writing the flight-record store and catalog tables.

The store is reached through any Spark data source named by ``format`` and
``options`` (Parquet by default; a Cassandra or JDBC connector works the same
way when its jar is on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEW_PIECES = 8
SAVE_MODES = ("error", "errorifexists", "append", "overwrite", "ignore")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The flight-record table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, "flights"))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CSV export lines (file_name, line_no, line) stored as a table."""
    return spark.read.parquet(table_path(folder, "flight_lines"))


def read_replace_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Literal replacement rules (rule_id, old_text, new_text)."""
    return spark.read.parquet(table_path(folder, "replace_rules"))


def read_table(spark: SparkSession, format: str = "parquet", **options: str) -> DataFrame:
    """Load a whole table through the connector named by ``format`` and ``options``.

    Nothing is filtered, cast or renamed; later filters and projections are
    pushed into the connector by the optimizer.
    """
    return spark.read.format(format).options(**options).load()


def write_table(df: DataFrame, format: str = "parquet", mode: str = "append", **options: str) -> None:
    """Bulk-write rows into a store table; the target is created with the input
    schema when absent. ``mode`` is append (default), overwrite or error."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.format(format).options(**options).mode(mode).save()


def save_table(df: DataFrame, name: str, mode: str = "error", partition_by: tuple[str, ...] = ()) -> None:
    """Save rows as a named catalog table; by default fail if the name is taken."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def register_view(df: DataFrame, view: str = "flight_view") -> None:
    """Register rows as a temporary view for SQL."""
    df.createOrReplaceTempView(view)


def run_sql(df: DataFrame, sql: str, view: str = "flight_view") -> DataFrame:
    """Register ``df`` as ``view`` and answer ``sql`` over it."""
    register_view(df, view)
    return df.sparkSession.sql(sql)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input arrives in fewer
    than ``FEW_PIECES`` pieces (for example one file with a single row group),
    so CPU-heavy steps run in parallel. That many pieces hold about a gigabyte
    at most; larger inputs are returned unchanged, without a shuffle."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_PIECES):
        return df.repartition(cores)
    return df
