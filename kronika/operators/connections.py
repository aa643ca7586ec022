"""Planned changes from one flight to the next, and those that delays broke.

The pairs of flights at a hub grow with the square of its flights, so flights are
not paired. Those planned for the same minute with the same delay count as one row
with a number, and pairs of such rows are multiplied. How many of them a hub has in
a stretch of time depends on its minutes and delays, not on its flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = 24 * 60


def _minute_of_day(hhmm: str) -> Column:
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def planned_flights(flights: DataFrame) -> DataFrame:
    """``origin, dest``, the planned ``departure`` and ``arrival`` in minutes since
    1970, and both delays. An arrival at an earlier hour than the departure is on
    the next day. Flights without a real date or an airport are left out."""
    midnight = F.try_make_timestamp_ntz("year", "month", "day_of_month", F.lit(0), F.lit(0), F.lit(0))
    day = F.unix_date(midnight.cast("date")).cast("bigint") * DAY
    overnight = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), DAY).otherwise(0)
    return flights.where(midnight.isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()).select(
        "origin", "dest", "arr_delay", "dep_delay",
        (day + _minute_of_day("crs_dep_time")).alias("departure"),
        (day + _minute_of_day("crs_arr_time") + overnight).alias("arrival"),
    )


def _alike(flights: DataFrame, airport: str, other: str, minute: str, delay: str) -> DataFrame:
    """Numbers of flights by minute and delay, at each airport (``ends`` holds one
    name) and at each airport by the one at the other end (two names)."""
    ends = F.array(F.array(airport), F.array(airport, other))
    return (
        flights.select(F.explode(ends).alias("ends"), F.col(minute).alias("minute"), F.col(delay).alias("delay"))
        .groupBy("ends", "minute", "delay")
        .agg(F.count("*").alias("n"))
    )


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """``airport, connections, missed, missed_share``.

    A connection is a flight into an airport and one out of it, to anywhere but
    where the first came from, planned ``shortest`` to ``longest`` minutes apart.
    It is missed if fewer than ``shortest`` minutes were left between them, or if a
    delay is unknown, as for cancelled flights. Flights back are counted like all
    others and then subtracted."""
    planned = planned_flights(flights)
    # The departures that an arrival meets lie in one or two stretches of this length.
    stretch = longest - shortest + 1
    number = lambda minute: F.floor(minute / stretch)
    arrivals = _alike(planned, "dest", "origin", "arrival", "arr_delay")
    reached = F.array_distinct(F.array(number(F.col("minute") + shortest), number(F.col("minute") + longest)))
    first = arrivals.select("ends", F.explode(reached).alias("stretch"), "minute", "delay", "n").alias("first")
    departures = _alike(planned, "origin", "dest", "departure", "dep_delay")
    second = departures.withColumn("stretch", number(F.col("minute"))).alias("second")

    between = F.col("second.minute") - F.col("first.minute")
    left = between + F.col("second.delay") - F.col("first.delay")
    pairs = F.col("first.n") * F.col("second.n") * F.when(F.size("ends") == 1, 1).otherwise(-1)
    missed = F.coalesce(left < shortest, F.lit(True))
    return (
        first.join(second, ["ends", "stretch"])
        .where(between.between(shortest, longest))
        .groupBy(F.get("ends", F.lit(0)).alias("airport"))
        .agg(F.sum(pairs).alias("connections"), F.sum(F.when(missed, pairs).otherwise(0)).alias("missed"))
        .where("connections > 0")
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )
