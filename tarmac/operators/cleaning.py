"""Row-level cleaning of flight records: fills, filters, flags and de-duplication.

All of these are narrow (shuffle-free) projections and filters except
``dedupe_records`` and ``latest_per_leg``, which are hash aggregations with a
map-side partial step, so a key repeated many times is combined before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.columns import CODE_COLUMNS, LEG_KEY
from tarmac.functions.scalar import ascii_or_null, delayed

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def fill_nulls(df: DataFrame) -> DataFrame:
    """Set every missing integer to 0 and every missing text to '0'.

    A missing delay therefore counts as on time. Other types are left alone.
    """
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, _INTEGRAL):
            cols.append(F.coalesce(c, F.lit(0).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit("0")).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def fill_columns(df: DataFrame, values: Mapping[str, object] | None = None) -> DataFrame:
    """Fill missing values of chosen columns only (default: ArrDelay with 0)."""
    values = {"ArrDelay": 0} if values is None else dict(values)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [
        F.coalesce(F.col(name), F.lit(values[name]).cast(types[name])).alias(name)
        if name in values else F.col(name)
        for name in df.columns
    ]
    return df.select(*cols)


def ascii_filter(df: DataFrame, cols: Iterable[str] = CODE_COLUMNS) -> DataFrame:
    """Drop rows where any of ``cols`` holds a character outside U+0001..U+007F.

    A missing value passes; punctuation, blanks and case never drop a row.
    """
    cond = None
    for c in cols:
        ok = ascii_or_null(c)
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.filter(cond)


def clean_records(df: DataFrame, cols: Iterable[str] = CODE_COLUMNS) -> DataFrame:
    """The main cleaning step: zero-fill, then drop rows with non-ASCII codes."""
    return ascii_filter(fill_nulls(df), cols)


def clean_tail_numbers(df: DataFrame) -> DataFrame:
    """The second cleaning step: drop rows whose TailNum is non-ASCII, no fill."""
    return ascii_filter(df, ["TailNum"])


def drop_sentinel_rows(
    df: DataFrame,
    cols: Iterable[str] = ("ArrDelay", "DepDelay", "TaxiOut", "DepTime", "Month", "Distance"),
    sentinel: str = "NA",
) -> DataFrame:
    """On text rows, drop rows where any of ``cols`` is exactly ``sentinel``,
    empty, or missing."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.col(c).isin(sentinel, "")
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def replace_values(df: DataFrame, col: str = "CRSElapsedTime", mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Map whole cell values of one text column (default '' to '0.0')."""
    mapping = {"": "0.0"} if mapping is None else dict(mapping)
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def with_delayed(df: DataFrame, threshold: int = 0) -> DataFrame:
    """Add ``delayed`` = ArrDelay > threshold (strict); NULL when ArrDelay is NULL."""
    return df.withColumn("delayed", delayed("ArrDelay", threshold))


def filter_delayed(df: DataFrame, threshold: int = 0) -> DataFrame:
    """Keep rows that arrived strictly more than ``threshold`` minutes late."""
    return df.filter(delayed("ArrDelay", threshold))


def filter_severe(df: DataFrame, minutes: int = 60) -> DataFrame:
    """Keep rows with both delays at least ``minutes`` (inclusive); NULL drops."""
    return df.filter((F.col("DepDelay") >= minutes) & (F.col("ArrDelay") >= minutes))


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per delivered record.

    Re-deliveries of a record share its record_id and every other column, so
    whole-row ``distinct`` keeps exactly one row per record_id. Grouping on
    the columns themselves needs no aggregate buffer, so Spark uses the hash
    aggregation with a partial step; keeping the first row per record_id
    instead would buffer text columns and fall back to sorting every row.
    """
    return df.distinct()


def latest_per_leg(df: DataFrame, key: Iterable[str] = LEG_KEY) -> DataFrame:
    """One row per flight leg: the latest ``loaded_at`` wins, ties by larger record_id.

    Written as a ``max_by`` aggregation so that partial aggregation collapses
    repeated keys before the shuffle, instead of sorting every row in a window.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    order = F.struct(F.col("loaded_at"), F.col("record_id"))
    merged = df.groupBy(*key).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return merged.select(*[F.col(c) for c in key], "_row.*").select(*df.columns)
