"""Flight times as minutes, and totals of events up to a moment.

Minutes count from 1970-01-01 00:00, all clock times in one time zone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 1440


def scheduled_departure() -> Column:
    """The minute of FlightDate and CRSDepTime (hhmm, midnight also as 2400)."""
    clock = F.col("CRSDepTime")
    return F.unix_date("FlightDate").cast("long") * DAY + F.floor(clock / 100) * 60 + clock % 100


def day_of(minute: Column | str) -> Column:
    return F.floor(F.col(minute) / DAY if isinstance(minute, str) else minute / DAY)


def totals_in_day(
    events: DataFrame, asked: DataFrame, values: Sequence[str], reach: int = 0, apart: str | None = None, ahead: Mapping[str, int] | None = None
) -> DataFrame:
    """Adds to each row of `asked` the totals of `values` over the events of its place up to and including its minute.

    Totals count from the start of the row's day, so those of one place and day
    can be subtracted from each other. A row may ask for up to `reach` minutes
    after its day. Events that are equal to the row in the column `apart` are
    left out. Events have the columns place and minute; `asked` has day as well.

    With `ahead`, one row asks for several moments: for each of its names there
    are totals that end in this name and count so many minutes further.

    All rows of a place and day meet once. What is grouped by these and more
    columns afterwards is not shuffled again.
    """
    days = F.sequence(day_of(F.col("minute") - reach), day_of("minute"))
    rows = events.withColumn("day", F.explode(days)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    up_to = lambda further, *keys: Window.partitionBy("place", "day", *keys).orderBy("minute").rangeBetween(Window.unboundedPreceding, further)
    total = lambda v, further, *keys: F.coalesce(F.sum(v).over(up_to(further, *keys)), F.lit(0))
    totals = [
        (total(v, further) - total(v, further, apart) if apart else total(v, further)).alias(v + name)
        for v in values for name, further in (ahead or {"": 0}).items()
    ]
    return rows.select("asked", *asked.columns, *totals).where("asked").drop("asked")


def running_totals(events: DataFrame, values: Sequence[str]) -> DataFrame:
    """`events` with each of `values` as its total over all events of the place up to and including the row's minute.

    Events have the columns place and minute, neither of them missing. A row
    that only asks for the totals brings zeros. Each day of a place starts from
    one row with the total of the days before, so a busy place is never put in
    order by one task.
    """
    events = events.withColumn("day", day_of("minute"))
    before = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("place", "day").agg(*(F.sum(v).alias(v) for v in values))
    carried = days.select("place", "day", (F.col("day") * DAY).alias("minute"), *(F.sum(v).over(before).alias(v) for v in values), F.lit(True).alias("carried"))
    in_day = Window.partitionBy("place", "day").orderBy("minute")
    totals = [F.sum(v).over(in_day).alias(v) if v in values else v for v in events.columns if v != "day"]
    return events.unionByName(carried, allowMissingColumns=True).select(*totals, "carried").where("carried is null").drop("carried")


def following(legs: DataFrame, day: str, order: Sequence[str], value: str) -> DataFrame:
    """Adds `next`, the `value` of the same aircraft's next leg in `order`.

    `legs` has the column aircraft; `value` is never missing, and `day` must not
    fall in `order`. Legs are linked within each day first. Then the first and
    last legs of an aircraft's days are linked with each other, so no task
    orders more than these or one day of an aircraft.
    """
    in_day = Window.partitionBy("aircraft", day).orderBy(*order)
    between = F.lag(value).over(in_day).isNotNull() & F.lead(value).over(in_day).isNotNull()
    linked = legs.select("*", F.lead(value).over(in_day).alias("next_in_day"), F.when(between, F.col(day)).alias("inner_day"))
    across = Window.partitionBy("aircraft", "inner_day").orderBy(*order)
    return linked.withColumn("next", F.coalesce("next_in_day", F.lead(value).over(across))).drop("next_in_day", "inner_day")
