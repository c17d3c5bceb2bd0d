"""Where jobs keep intermediate and output folders.

Jobs that must write (CSV sinks, catalog tables, streaming checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``,
which is shared by every executor. Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, from the session settings."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tarmac-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared root that no other run uses."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create an empty catalog database stored under the shared root."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = fresh_dir(spark, f"db-{label}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run
    (such as a staging copy), through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
