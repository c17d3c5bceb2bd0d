"""Delay reports over flight records.

Each report is one grouped aggregation (partial aggregate, shuffle on the
group key, final aggregate) followed by a sort of the small result. Reports
keep every group; ties are broken by the key columns so that the order is
fixed. Text keys are grouped exactly as stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.columns import PROFILE_COLUMNS
from tarmac.functions.scalar import delayed
from tarmac.operators.ordering import order_small


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows, repeats counted."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def describe_columns(df: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric columns.

    One pass computes all statistics of all columns; the result is unpivoted
    to one row per column. Unlike ``DataFrame.describe`` the values stay numeric.
    """
    aggs: list[Column] = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("col_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").cast("int").alias("min"),
            F.col(f"{c}__max").cast("int").alias("max"),
        )
        for c in cols
    ])
    return wide.select(F.inline(rows))


def avg_delay_by_carrier(df: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per carrier, highest departure delay first."""
    means = df.groupBy("UniqueCarrier").agg(
        F.avg("DepDelay").alias("avg_dep_delay"), F.avg("ArrDelay").alias("avg_arr_delay")
    )
    return order_small(means, F.desc_nulls_last("avg_dep_delay"), F.asc("UniqueCarrier"))


def severe_by_carrier(df: DataFrame, minutes: int = 60) -> DataFrame:
    """Per carrier, flights at least ``minutes`` late at both departure and arrival."""
    severe = df.filter((F.col("DepDelay") >= minutes) & (F.col("ArrDelay") >= minutes))
    counts = severe.groupBy("UniqueCarrier").agg(
        F.count("DepDelay").alias("n_dep"), F.count("ArrDelay").alias("n_arr")
    )
    return order_small(counts, F.desc("n_dep"), F.asc("UniqueCarrier"))


def delayed_counts(df: DataFrame, keys: Sequence[str], by_key: bool = False) -> DataFrame:
    """Late arrivals (ArrDelay > 0) with a recorded DepDelay, per group of ``keys``.

    Groups without a late arrival are absent. Ordered busiest first with ties
    by key, or by key alone when ``by_key``.
    """
    counts = (
        df.filter(delayed("ArrDelay"))
        .groupBy(*keys)
        .agg(F.count("DepDelay").alias("n_delayed"))
    )
    if by_key:
        return order_small(counts, *[F.asc(k) for k in keys])
    return order_small(counts, F.desc("n_delayed"), *[F.asc(k) for k in keys])


def delayed_share(df: DataFrame, keys: Sequence[str] = ("Origin",)) -> DataFrame:
    """Fraction of each group's rows that arrived late; rows without ArrDelay
    count in the denominator only."""
    shares = df.groupBy(*keys).agg(
        (F.count_if(delayed("ArrDelay")) / F.count(F.lit(1))).alias("pct_delayed")
    )
    return order_small(shares, F.desc("pct_delayed"), *[F.asc(k) for k in keys])


def top_departure_delays(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the longest departure delays, with rank 1..k.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps only
    its best ``k`` rows, so nothing is fully sorted.
    """
    top = (
        df.filter(F.col("DepDelay").isNotNull())
        .select("UniqueCarrier", "DepDelay")
        .orderBy(F.desc("DepDelay"), F.asc("UniqueCarrier"))
        .limit(k)
    )
    return with_positions(top, [F.desc("DepDelay"), F.asc("UniqueCarrier")], "rank")


def with_positions(report: DataFrame, order: Iterable[Column], name: str = "pos") -> DataFrame:
    """Number the rows of a small, already aggregated report 1..n in ``order``.

    The window has no partition key, so it must only be used on results whose
    size is bounded by the number of groups, never on raw rows.
    """
    order = list(order)
    w = Window.orderBy(*order)
    # The window already gathers the rows into one partition in this order.
    numbered = report.select(F.row_number().over(w).cast("int").alias(name), *report.columns)
    return numbered.sortWithinPartitions(name)


def sort_report(df: DataFrame) -> DataFrame:
    """Late arrivals per route with explicit positions, busiest first, then by
    origin and destination in code-point order."""
    routes = delayed_counts(df, ["Origin", "Dest"])
    return with_positions(routes, [F.desc("n_delayed"), F.asc("Origin"), F.asc("Dest")])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ("record_id",)) -> DataFrame:
    """The first ``n`` rows in a stated order, with positions; a top-k, not a sort."""
    ordered = [F.asc(c) for c in order_by]
    head = df.orderBy(*ordered).limit(n)
    return with_positions(head, ordered)
