"""Ordering of small results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def order_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort an aggregated result whose size is bounded by its number of groups.

    The rows are gathered into one partition and sorted there, which gives the
    same order as a global sort without the sampling pass a range-partitioned
    sort needs. Never use it on raw records.
    """
    return df.repartition(1).sortWithinPartitions(*order)
