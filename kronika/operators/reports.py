"""Reports with all subtotals, with rejected lines set aside, and in printed order."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronika.sources.tables import run_folder


def flight_punctuality(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and arrival delays by year, carrier and origin and
    by every smaller choice of these, down to one grand total.

    Rows are counted by delay first, so the subtotals and the exact medians are
    made from these counts and not from eight copies of every flight."""
    delays = flights.groupBy("year", "unique_carrier", "origin", "arr_delay").agg(
        F.count("*").alias("n"), F.count_if(F.col("cancelled") == 1).alias("cancelled"), F.count_if(F.col("diverted") == 1).alias("diverted")
    )
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    arrived, delayed = total(F.col("arr_delay").isNotNull()), total(F.col("arr_delay") > 0)
    return delays.cube("year", "unique_carrier", "origin").agg(
        F.sum("n").alias("flights"),
        F.sum("cancelled").alias("cancelled"),
        F.sum("diverted").alias("diverted"),
        arrived.alias("arrived"),
        delayed.alias("delayed"),
        F.try_divide(delayed, arrived).alias("delayed_share"),
        F.try_divide(F.sum(F.col("arr_delay") * F.col("n")), arrived).alias("avg_delay"),
        F.percentile("arr_delay", F.lit(0.5), F.col("n")).alias("median_delay"),
    )


def sorted_readings(lines: DataFrame, col: str = "line") -> DataFrame:
    """Every different station line once: ``station, month, element, value``, or
    the ``reason`` why it can't be used ('date', 'value' or 'quality')."""
    fields = lines.select(F.col(col).alias("line")).distinct().withColumn("f", F.split("line", ",", -1))
    field = lambda i: F.get("f", F.lit(i))
    date = field(1)
    # Checked as a UTC instant, so the session's time zone plays no part.
    real_date = date.rlike(r"^[0-9]{8}\z") & F.try_to_timestamp(F.concat(date, F.lit("Z")), F.lit("yyyyMMddX")).isNotNull()
    number = F.trim(field(3))
    value = F.when(number.rlike(r"^[+-]?[0-9]+\z"), number.try_cast("bigint"))
    reason = (
        F.when(~F.coalesce(real_date, F.lit(False)), "date")
        .when(value.isNull() | (value == -9999), "value")
        .when(F.trim(field(5)) != "", "quality")
    )
    return fields.select(
        "line", field(0).alias("station"), F.concat_ws("-", F.substring(date, 1, 4), F.substring(date, 5, 2)).alias("month"),
        F.upper(F.trim(field(2))).alias("element"), value.alias("value"), reason.alias("reason"),
    )


def monthly_climate(readings: DataFrame) -> DataFrame:
    """Mean lowest and highest temperature and the precipitation of each station
    and month, from the usable lines of ``sorted_readings``."""
    of = lambda element: F.when(F.col("element") == element, F.col("value"))
    used = readings.where(F.col("reason").isNull() & F.col("element").isin("TMIN", "TMAX", "PRCP"))
    return used.groupBy("station", "month").agg(
        (F.avg(of("TMIN")) * 0.1).alias("avg_tmin"),
        (F.avg(of("TMAX")) * 0.1).alias("avg_tmax"),
        (F.sum(of("PRCP")) * 0.1).alias("precipitation"),
        F.count("*").alias("readings"),
    )


def number_in_order(rows: DataFrame, group: str, *order: Column | str) -> DataFrame:
    """Add ``position``, from 1 in each ``group``, by one sort over all rows.

    Spark deals the rows into ranges that follow each other and sorts each on its
    own. The sorted rows are written, so that their ranges are fixed; a row's
    position is its place in its range plus the rows of its group in earlier
    ranges, of which there is one count per group and range."""
    place = F.monotonically_increasing_id()
    folder = run_folder(rows.sparkSession, "in-order")
    # The id is the number of the range in the upper bits and the place in it in the lower 33.
    ranged = rows.orderBy(group, *order).withColumn("_place", place).withColumn("_range", F.shiftright("_place", 33))
    ranged.write.parquet(folder)
    ranged = rows.sparkSession.read.parquet(folder)
    counts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_rows"), F.min("_place").alias("_start"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    numbered = ranged.join(before, [group, "_range"])
    position = (F.col("_place") - F.col("_start") + F.col("_before") + 1).alias("position")
    return numbered.select(*rows.columns, position)


def printed_lists(spent: DataFrame, stars: DataFrame, friends: DataFrame, least: DataFrame) -> DataFrame:
    """``report, position, label, value`` for the results of
    ``total_spent_by_customer``, ``rating_histogram``, ``average_friends_by_age`` and
    ``least_connected_nodes``, each in the order in which it is printed."""
    text, number, last = F.lit(None).cast("string"), F.lit(None).cast("decimal(20,2)"), F.lit(None).cast("bigint")

    def rows(result: DataFrame, report: str, label: str, value: str, first: Column = number, then: Column = text, tie: Column = last) -> DataFrame:
        return result.select(
            F.lit(report).alias("report"), F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"),
            first.cast("decimal(20,2)").alias("_first"), then.alias("_then"), tie.cast("bigint").alias("_tie"),
        )

    together = (
        rows(spent, "total_spent_by_customer", "customer_id", "total_spent", -F.col("total_spent"), tie=F.col("customer_id"))
        .unionByName(rows(stars, "rating_histogram", "rating", "n", F.col("rating")))
        .unionByName(rows(friends, "average_friends_by_age", "age", "avg_friends", F.col("age")))
        .unionByName(rows(least, "least_connected_nodes", "name", "connections", then=F.col("name"), tie=F.col("node_id")))
    )
    numbered = number_in_order(together, "report", F.col("_first").asc_nulls_last(), "_then", "_tie")
    return numbered.select("report", "position", "label", "value")


def write_in_order(lists: DataFrame, folder: str) -> None:
    """One folder of CSV files per report; its files, by name, hold the rows in
    order of ``position``."""
    ordered = lists.orderBy("report", "position")
    ordered.write.partitionBy("report").option("header", True).csv(os.path.join(folder, "lists"))
