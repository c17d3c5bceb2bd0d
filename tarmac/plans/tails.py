"""Aircraft by their tail numbers: runs of late legs, mistyped numbers, and distinct aircraft of any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.columns import LEG_KEY
from tarmac.operators import cleaning
from tarmac.plans.legs import PLACEHOLDER_TAILS
from tarmac.plans.store import LATEST_PER_LEG_SQL
from tarmac.sources.tables import read_flights, write_table
from tarmac.workspace import fresh_dir

SMALL = "abcdefghijklmnopqrstuvwxyz"
LIKELIER = 20
# The standard error of a sketch of this size is below 1 %.
SKETCH_BITS = 14

DELAY_RUNS_SQL = f"""
WITH legs AS (
  SELECT *, upper(trim(TailNum)) AS aircraft, coalesce(ArrDelay > 0, false) AS late FROM ({LATEST_PER_LEG_SQL})
  WHERE Cancelled <> 1 AND upper(trim(TailNum)) NOT IN {PLACEHOLDER_TAILS}
), numbered AS (
  SELECT *, count(*) FILTER (NOT late) OVER w AS run, lead(record_id) OVER w AS following
  FROM legs WINDOW w AS (PARTITION BY aircraft ORDER BY FlightDate, CRSDepTime, record_id)
)
SELECT first(record_id ORDER BY FlightDate, CRSDepTime, record_id) AS first_record_id, last(record_id ORDER BY FlightDate, CRSDepTime, record_id) AS last_record_id,
       count(*) AS n_legs, CAST(sum(ArrDelay) AS BIGINT) AS total_delay, last(following IS NOT NULL ORDER BY FlightDate, CRSDepTime, record_id) AS ended
FROM numbered WHERE late GROUP BY aircraft, run
"""

SIMILAR_TAILS_SQL = f"""
WITH tails AS (
  SELECT UniqueCarrier, tail, count(DISTINCT record_id) AS n
  FROM (SELECT *, translate(trim(TailNum, ' '), '{SMALL}', '{SMALL.upper()}') AS tail FROM flights)
  WHERE tail NOT IN {PLACEHOLDER_TAILS} GROUP BY UniqueCarrier, tail
)
SELECT t.UniqueCarrier, t.tail, t.n AS n_records, u.tail AS likely_tail, u.n AS n_likely
FROM tails t JOIN tails u ON t.UniqueCarrier = u.UniqueCarrier AND u.n >= {LIKELIER} * t.n
WHERE abs(length(t.tail) - length(u.tail)) <= 1 AND (
  length(t.tail) = length(u.tail) AND len(list_filter(range(1, length(t.tail) + 1), lambda i: t.tail[i] <> u.tail[i])) = 1
  OR length(t.tail) < length(u.tail) AND len(list_filter(range(1, length(u.tail) + 1), lambda i: u.tail[:i - 1] || u.tail[i + 1:] = t.tail)) > 0
  OR length(t.tail) > length(u.tail) AND len(list_filter(range(1, length(t.tail) + 1), lambda i: t.tail[:i - 1] || t.tail[i + 1:] = u.tail)) > 0
)
"""


def delay_runs(flights: DataFrame) -> DataFrame:
    """Unbroken runs of late arrivals of each aircraft: first_record_id, last_record_id, n_legs, total_delay, ended.

    Only a leg's latest delivery counts; cancelled legs and placeholder tail
    numbers are left out. `ended` tells whether the aircraft has a leg after the run.

    Each leg in time starts a new part of its aircraft's day, and late legs
    belong to the part they fall in. Only the first and last parts of days can
    belong to runs over several days, so no task orders more than these or one
    day of an aircraft.
    """
    columns = [*LEG_KEY, "record_id", "loaded_at", "TailNum", "Cancelled", "CRSDepTime", "ArrDelay"]
    aircraft = F.upper(F.trim("TailNum"))
    late = F.coalesce(F.col("ArrDelay") > 0, F.lit(False))
    in_day = Window.partitionBy("aircraft", "FlightDate").orderBy("CRSDepTime", "record_id")
    legs = (
        cleaning.latest_per_leg(flights.select(*columns))
        .where((F.col("Cancelled") != 1) & ~aircraft.isin(*PLACEHOLDER_TAILS) & F.col("FlightDate").isNotNull())
        .select(aircraft.alias("aircraft"), "FlightDate", "CRSDepTime", "record_id", "ArrDelay")
        .select(
            "*", F.count_if(~late).over(in_day).alias("part"), F.when(late, F.row_number().over(in_day)).alias("late_at"),
            F.count_if(~late).over(in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last_part"),
        )
    )
    parts = legs.groupBy("aircraft", "FlightDate", "part", "last_part").agg(
        F.min_by("record_id", "late_at").alias("first"), F.max_by("record_id", "late_at").alias("end"), F.count("late_at").alias("n"), F.sum(F.when(late, F.col("ArrDelay"))).alias("delay")
    )
    inner = (F.col("part") > 0) & (F.col("part") < F.col("last_part"))
    parts = parts.where(~inner | (F.col("n") > 0)).select("aircraft", F.when(inner, F.col("FlightDate")).alias("inner_day"), "FlightDate", "part", "first", "end", "n", "delay")

    across = Window.partitionBy("aircraft", "inner_day").orderBy("FlightDate", "part")
    goes_on = F.col("inner_day").isNotNull() | F.lead("part").over(across).isNotNull()
    runs = parts.select("*", F.count_if(F.col("part") > 0).over(across).alias("run"), goes_on.alias("goes_on"))
    late_on = F.when(F.col("n") > 0, F.col("FlightDate"))
    return runs.groupBy("aircraft", "inner_day", "run").agg(
        F.min_by("first", late_on).alias("first_record_id"), F.max_by("end", late_on).alias("last_record_id"),
        F.sum("n").alias("n_legs"), F.sum("delay").alias("total_delay"), F.every("goes_on").alias("ended"),
    ).where("n_legs > 0").select("first_record_id", "last_record_id", "n_legs", "total_delay", "ended")


def tail_number() -> Column:
    """TailNum without blanks around it and with a-z as capitals."""
    return F.translate(F.trim("TailNum"), SMALL, SMALL.upper())


def similar_tail_numbers(flights: DataFrame) -> DataFrame:
    """Tail numbers one character away from one that the carrier records at least 20 times as often.

    Numbers that differ by one replaced character are equal without it, and a
    number with one character more is equal to the other without that one. So
    only numbers that share such a key are compared, and at most one for each
    character there is shares a key of the first kind. Returns UniqueCarrier,
    tail, n_records, likely_tail and n_likely, one row for each likely number.
    """
    tail = tail_number()
    records = flights.where(~tail.isin(*PLACEHOLDER_TAILS)).select("record_id", "UniqueCarrier", tail.alias("tail")).distinct()
    tails = records.groupBy("UniqueCarrier", "tail").agg(F.count("*").alias("n"))
    without = lambda at: F.concat(F.left("tail", at - 1), F.substr("tail", at + 1))
    each = F.sequence(F.lit(1), F.char_length("tail"))
    key = lambda kind, at, text: F.struct(F.lit(kind).alias("kind"), F.xxhash64(at, text).alias("key"))
    whole, shorter = key("whole", F.lit(0), F.col("tail")), F.transform(each, lambda at: key("shorter", F.lit(0), without(at)))
    replaced = F.transform(each, lambda at: key("replaced", at, without(at)))
    keyed = tails.select("UniqueCarrier", "tail", "n", F.inline(F.array_distinct(F.concat(F.array(whole), shorter, replaced))))
    meets = F.when(F.col("kind") == "whole", "shorter").when(F.col("kind") == "shorter", "whole").otherwise("replaced")
    likely = keyed.select("UniqueCarrier", "key", meets.alias("kind"), F.col("tail").alias("likely_tail"), F.col("n").alias("n_likely"))
    pairs = keyed.join(likely, ["UniqueCarrier", "key", "kind"]).where((F.col("n_likely") >= LIKELIER * F.col("n")) & (F.levenshtein("tail", "likely_tail") == 1))
    return pairs.select("UniqueCarrier", "tail", F.col("n").alias("n_records"), "likely_tail", "n_likely").distinct()


def summarise_aircraft(flights: DataFrame) -> DataFrame:
    """A sketch of the aircraft that each carrier flew on each day: UniqueCarrier, FlightDate, aircraft.

    Sketches of any days can be merged, so the table answers for every period
    without the flights.
    """
    tail = tail_number()
    flown = flights.where((F.col("Cancelled") == 0) & ~tail.isin(*PLACEHOLDER_TAILS))
    return flown.groupBy("UniqueCarrier", "FlightDate").agg(F.hll_sketch_agg(tail, F.lit(SKETCH_BITS)).alias("aircraft"))


def distinct_aircraft_by_months(days: DataFrame) -> DataFrame:
    """Distinct aircraft of each carrier between any two of its months: UniqueCarrier, first_month, last_month, n_aircraft.

    `days` comes from `summarise_aircraft`. Days are merged to months first.
    """
    months = days.groupBy("UniqueCarrier", F.trunc("FlightDate", "month").alias("month")).agg(F.hll_union_agg("aircraft").alias("aircraft"))
    listed = months.groupBy("UniqueCarrier").agg(F.collect_set("month").alias("months"))
    spans = months.join(listed, "UniqueCarrier").withColumn("first_month", F.explode("months")).where("first_month <= month")
    spans = spans.withColumn("last_month", F.explode("months")).where("last_month >= month")
    return spans.groupBy("UniqueCarrier", "first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("n_aircraft"))


def run_delay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """How long aircraft stay late once they are late."""
    return delay_runs(read_flights(spark, folder))


def run_similar_tail_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Probably mistyped tail numbers with the registrations meant."""
    return similar_tail_numbers(read_flights(spark, folder))


def run_distinct_aircraft_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily aircraft sketches as a table and count the aircraft of every span of months from it."""
    path = fresh_dir(spark, "aircraft_days")
    write_table(summarise_aircraft(read_flights(spark, folder)), "parquet", "error", path=path)
    return distinct_aircraft_by_months(spark.read.parquet(path))
