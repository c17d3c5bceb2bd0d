"""How airports and flights depend on each other: aircraft on the ground, connections, recent delays, and delays passed on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.columns import LEG_KEY
from tarmac.operators import cleaning
from tarmac.operators.timeline import day_of, following, running_totals, scheduled_departure, totals_in_day
from tarmac.plans.legs import PLACEHOLDER_TAILS
from tarmac.plans.store import LATEST_PER_LEG_SQL
from tarmac.sources.tables import read_flights
from tarmac.workspace import work_root

MIN_CHANGE, MAX_CHANGE = 45, 240
FORECAST_AHEAD, RECENT = 60, 180
DAMPING = 0.85
# Flights between two written results, and the sum of what may be missing at the end.
FLIGHTS, REST = 4, 1e-11

SCHEDULED_SQL = "(FlightDate - DATE '1970-01-01') * 1440 + CRSDepTime // 100 * 60 + CRSDepTime % 100"

AIRCRAFT_ON_GROUND_SQL = f"""
WITH legs AS (
  SELECT *, {SCHEDULED_SQL} + DepDelay AS departs, upper(trim(TailNum)) AS aircraft FROM ({LATEST_PER_LEG_SQL})
  WHERE Cancelled <> 1 AND DepDelay IS NOT NULL AND upper(trim(TailNum)) NOT IN {PLACEHOLDER_TAILS}
), stands AS (
  SELECT Dest AS airport, greatest(departs, departs + ActualElapsedTime) AS begins,
         coalesce(lead(departs) OVER (PARTITION BY aircraft ORDER BY departs, record_id), 1e12) AS ends
  FROM legs
  QUALIFY ActualElapsedTime IS NOT NULL
)
SELECT record_id, Origin, count(airport) AS n_on_ground
FROM legs LEFT JOIN stands ON airport = Origin AND begins <= departs AND departs < ends
GROUP BY record_id, Origin
"""

FEASIBLE_CONNECTIONS_SQL = f"""
WITH legs AS (SELECT *, {SCHEDULED_SQL} AS departs FROM ({LATEST_PER_LEG_SQL}))
SELECT a.record_id, count(b.record_id) AS n_trips,
       count(b.record_id) FILTER (a.Cancelled = 0 AND b.Cancelled = 0 AND a.departs + a.CRSElapsedTime + a.ArrDelay + {MIN_CHANGE} <= b.departs) AS n_kept
FROM legs a LEFT JOIN legs b ON b.Origin = a.Dest AND b.Dest <> a.Origin
  AND b.departs >= a.departs + a.CRSElapsedTime + {MIN_CHANGE} AND b.departs <= a.departs + a.CRSElapsedTime + {MAX_CHANGE}
WHERE a.CRSElapsedTime > 0
GROUP BY a.record_id
"""

DELAYS_BEFORE_DEPARTURE_SQL = f"""
WITH legs AS (SELECT *, {SCHEDULED_SQL} AS departs FROM ({LATEST_PER_LEG_SQL}))
SELECT a.record_id, count(b.record_id) AS n_recent, avg(b.DepDelay) AS avg_recent_delay
FROM legs a LEFT JOIN legs b ON b.Origin = a.Origin AND b.Cancelled = 0 AND b.record_id <> a.record_id
  AND b.departs + b.DepDelay > a.departs - {FORECAST_AHEAD + RECENT} AND b.departs + b.DepDelay <= a.departs - {FORECAST_AHEAD}
GROUP BY a.record_id
"""


def aircraft_on_ground(flights: DataFrame) -> DataFrame:
    """How many aircraft stand at the airport at the moment each leg departs: record_id, Origin, n_on_ground.

    An aircraft stands where its last leg took it, from the arrival until it
    departs again. Only a leg's latest delivery counts; legs that were
    cancelled, have no departure delay or name no aircraft are left out.
    Arrivals and departures are events that raise and lower an airport's total.
    """
    columns = [*LEG_KEY, "record_id", "loaded_at", "TailNum", "Cancelled", "CRSDepTime", "DepDelay", "ActualElapsedTime", "Dest"]
    aircraft = F.upper(F.trim("TailNum"))
    legs = (
        cleaning.latest_per_leg(flights.select(*columns))
        .where((F.col("Cancelled") != 1) & F.col("DepDelay").isNotNull() & ~aircraft.isin(*PLACEHOLDER_TAILS))
        .select("record_id", "Origin", "Dest", "ActualElapsedTime", aircraft.alias("aircraft"), (scheduled_departure() + F.col("DepDelay")).alias("minute"))
        .where("minute is not null").withColumn("day", day_of("minute"))
    )
    arrives = F.when(F.col("ActualElapsedTime").isNotNull(), F.greatest("minute", F.col("minute") + F.col("ActualElapsedTime")))
    stays = F.col("next").isNull() | (arrives < F.col("next"))
    event = lambda place, minute, n, asks: F.struct(F.col(place).alias("place"), minute.alias("minute"), F.lit(n).cast("long").alias("n_on_ground"), asks.alias("record_id"))
    nobody = F.lit(None).cast("long")
    events = following(legs, "day", ["minute", "record_id"], "minute").select(F.inline(F.array(
        event("Dest", F.when(stays, arrives), 1, nobody),
        event("Dest", F.when(arrives < F.col("next"), F.col("next")), -1, nobody),
        event("Origin", F.col("minute"), 0, F.col("record_id")),
    ))).where("place is not null and minute is not null")
    return running_totals(events, ["n_on_ground"]).where("record_id is not null").select("record_id", F.col("place").alias("Origin"), "n_on_ground")


def feasible_connections(flights: DataFrame) -> DataFrame:
    """Onward flights that passengers of each leg could plan to change to, and those they caught: record_id, n_trips, n_kept.

    A change takes 45 to 240 scheduled minutes and does not lead back. It is
    kept if both legs were flown and at least 45 minutes were left after the
    actual arrival. Legs without a scheduled duration have no row.

    Trips are never listed. Departures are added up within an airport's day,
    those of flights back apart; a leg's count is the difference of two totals.
    """
    columns = [*LEG_KEY, "record_id", "loaded_at", "Cancelled", "CRSDepTime", "CRSElapsedTime", "ArrDelay", "Dest"]
    # Without the filter here, Spark would add it to one use of the legs only and merge them twice.
    legs = cleaning.latest_per_leg(flights.select(*columns)).withColumn("minute", scheduled_departure()).where("minute is not null")
    departures = legs.select(
        F.col("Origin").alias("place"), F.col("Dest").alias("other"), "minute", F.lit(1).cast("long").alias("planned"), (F.col("Cancelled") == 0).cast("long").alias("flown")
    )

    arrival = F.col("minute") + F.col("CRSElapsedTime")
    late = F.when((F.col("Cancelled") == 0) & F.col("ArrDelay").isNotNull(), F.greatest("ArrDelay", F.lit(0)))
    late = F.when(late <= MAX_CHANGE - MIN_CHANGE, late)
    ask = lambda minute, late: F.struct(minute.alias("minute"), late.alias("late"))
    # A leg asks at its scheduled arrival. If it is late, a second row with the negative delay asks at the actual one.
    asks = F.array_compact(F.array(ask(arrival, late), F.when(late > 0, ask(arrival + late, -late))))
    asked = legs.where("CRSElapsedTime > 0").select(
        "record_id", F.col("Dest").alias("place"), F.col("Origin").alias("other"), day_of(arrival + MIN_CHANGE - 1).alias("day"), F.inline(asks)
    )
    totals = totals_in_day(
        departures, asked, ["planned", "flown"], reach=MAX_CHANGE - MIN_CHANGE + 1, apart="other", ahead={"_too_soon": MIN_CHANGE - 1, "_in_time": MAX_CHANGE}
    )
    trips = F.when(F.col("late") < 0, 0).otherwise(F.col("planned_in_time") - F.col("planned_too_soon"))
    kept = F.when(F.col("late") >= 0, F.col("flown_in_time")).otherwise(0) - F.when(F.col("late") <= 0, F.col("flown_too_soon")).otherwise(0)
    return totals.groupBy("place", "day", "record_id").agg(F.sum(trips).alias("n_trips"), F.sum(kept).alias("n_kept")).select("record_id", "n_trips", "n_kept")


def delays_before_departure(flights: DataFrame) -> DataFrame:
    """Departure delays seen at a leg's airport in the three hours before its forecast: record_id, n_recent, avg_recent_delay.

    The forecast is made an hour before the scheduled departure. Only what had
    departed by then counts, and never the leg itself.
    """
    columns = [*LEG_KEY, "record_id", "loaded_at", "Cancelled", "CRSDepTime", "DepDelay"]
    legs = cleaning.latest_per_leg(flights.select(*columns)).select(
        "record_id", F.col("Origin").alias("place"), scheduled_departure().alias("scheduled"), F.when(F.col("Cancelled") == 0, F.col("DepDelay")).cast("long").alias("delay")
    )
    departed = legs.where("delay is not null").select("place", (F.col("scheduled") + F.col("delay")).alias("minute"), F.lit(1).cast("long").alias("n"), "delay")
    now = F.col("scheduled") - FORECAST_AHEAD
    ask = lambda minute, sign: F.struct(minute.alias("minute"), F.lit(sign).alias("sign"))
    itself = F.coalesce((F.col("delay") <= -FORECAST_AHEAD) & (F.col("delay") > -FORECAST_AHEAD - RECENT), F.lit(False))
    asked = legs.where("scheduled is not null").select(
        "record_id", "place", F.when(itself, F.col("delay")).alias("own"), day_of(now - RECENT).alias("day"), F.inline(F.array(ask(now, 1), ask(now - RECENT, -1)))
    )
    found = totals_in_day(departed, asked, ["n", "delay"], reach=RECENT).groupBy("place", "day", "record_id").agg(
        F.sum(F.col("sign") * F.col("n")).alias("n"), F.sum(F.col("sign") * F.col("delay")).alias("delay"), F.max("own").alias("own")
    )
    n = F.col("n") - F.col("own").isNotNull().cast("long")
    return found.select("record_id", n.alias("n_recent"), F.try_divide(F.col("delay") - F.coalesce("own", F.lit(0)), n).alias("avg_recent_delay"))


def delay_spread(flights: DataFrame) -> DataFrame:
    """Rank airports by the delay they pass on to airports that pass it on in turn: airport, score, minutes_in, minutes_out.

    The minutes that late aircraft carry between airports are added up in one
    pass; all further work is on that table, which has at most one row for each
    route. A score adds up chains of flights of any length.
    """
    work_root(flights.sparkSession)
    legs = cleaning.latest_per_leg(flights.select(*LEG_KEY, "record_id", "loaded_at", "Dest", "LateAircraftDelay"))
    minutes = F.greatest(F.coalesce("LateAircraftDelay", F.lit(0)), F.lit(0)).cast("long")
    routes = legs.groupBy("Origin", "Dest").agg(F.sum(minutes).alias("minutes")).checkpoint()
    side = lambda column, out, into: F.struct(F.col(column).alias("airport"), out.alias("minutes_out"), into.alias("minutes_in"))
    none = F.lit(0).cast("long")
    airports = routes.select(F.inline(F.array(side("Origin", F.col("minutes"), none), side("Dest", none, F.col("minutes")))))
    airports = airports.groupBy("airport").agg(F.sum("minutes_in").alias("minutes_in"), F.sum("minutes_out").alias("minutes_out")).checkpoint()

    into = airports.select(F.col("airport").alias("Dest"), "minutes_in")
    shares = routes.where("minutes > 0").join(into, "Dest").select(F.col("Origin").alias("airport"), F.col("Dest").alias("next"), (DAMPING * F.col("minutes") / F.col("minutes_in")).alias("share"))
    return airports.join(add_up_chains(airports.select("airport"), shares), "airport").select("airport", "score", "minutes_in", "minutes_out")


def add_up_chains(airports: DataFrame, shares: DataFrame) -> DataFrame:
    """Scores that each airport has from itself and, by its `shares`, from the scores of the next ones: airport, score.

    What the last flight added, `rest`, is passed on one flight at a time, so the
    work of a flight grows with the routes. After every few flights the result is
    written and, where the rests shrink evenly, carried on in a straight line.
    That is left out if it would enlarge the rests, so they always shrink by
    DAMPING a flight. The scores are complete when almost no rest is left.
    """
    one, none = F.lit(1.0), F.lit(0.0)
    kept = airports.select("airport", F.col("airport").alias("next"), none.alias("share"), one.alias("own"))
    onward = shares.select("airport", "next", "share", none.alias("own")).union(kept).checkpoint()
    first = F.lit(1 - DAMPING)
    scores = airports.select(F.col("airport").alias("next"), none.alias("score"), first.alias("rest"), none.alias("old_score"), first.alias("old_rest"))
    change = F.col("rest") - F.col("old_rest")
    while True:
        line = scores.agg(F.try_divide(F.sum(F.col("rest") * change), F.sum(change * change))).first()[0] or 0.0
        rest, carried_on = scores.agg(F.sum(F.abs("rest")), F.sum(F.abs(F.col("rest") - line * change))).first()
        if (rest or 0.0) <= REST:
            return scores.select(F.col("next").alias("airport"), "score")
        if carried_on > rest:
            line = 0.0
        scores = scores.select(
            "next", (F.col("score") - line * (F.col("score") - F.col("old_score"))).alias("score"), (F.col("rest") - line * change).alias("rest"),
            F.col("score").alias("old_score"), F.col("rest").alias("old_rest"),
        )
        for _ in range(FLIGHTS):
            own = lambda value: F.sum(F.col("own") * value)
            scores = onward.join(scores, "next").groupBy("airport").agg(
                own(F.col("score") + F.col("rest")).alias("score"), F.sum(F.col("share") * F.col("rest")).alias("rest"),
                own(F.col("old_score")).alias("old_score"), own(F.col("old_rest")).alias("old_rest"),
            ).withColumnRenamed("airport", "next")
        scores = scores.checkpoint()


def run_aircraft_on_ground(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft standing at the airport at each departure."""
    return aircraft_on_ground(read_flights(spark, folder))


def run_feasible_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Planned and kept connections of each leg."""
    return feasible_connections(read_flights(spark, folder))


def run_delays_before_departure(spark: SparkSession, folder: str) -> DataFrame:
    """Recent departure delays at each leg's airport, as known when its delay is forecast."""
    return delays_before_departure(read_flights(spark, folder))


def run_delay_spread_between_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airports by the delay that spreads from them through late aircraft."""
    return delay_spread(read_flights(spark, folder))
