"""Headed CSV files with a fixed schema: the exchange format of the exports.

Writing keeps leading and trailing blanks, quotes any text holding a comma,
quote or line break (doubling inner quotes), and writes missing values as
``NA``. Reading never infers types and reads ``NA`` as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Keep microseconds; zoned and zone-less timestamps are written alike.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


# Quoted text may hold line breaks, and then one task reads a file; this bounds its size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write rows as headed CSV part files; fails if ``path`` exists unless
    ``mode`` is overwrite (or append)."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read headed CSV files with the given schema; NA is missing.

    Quoted values may span lines, so each file is parsed by one task. Where no
    value holds a line feed, ``line_breaks=False`` lets many tasks share a file.
    """
    lines = {"multiLine": "true"} if line_breaks else {"lineSep": "\n"}
    return spark.read.options(**CSV_OPTIONS, **lines).option("mode", "FAILFAST").schema(schema).csv(path)
