"""Ratings, purchases, weather readings, people and a co-appearance graph.

All of these are keyed aggregates. Skewed keys (one film with a tenth of all
ratings, heavy customers, hub nodes) are harmless here because every
aggregate is algebraic and Spark combines it on the map side. Joins against
a cut result broadcast the cut side, whose size is the cut's ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kronika.operators.articles import ranked_cut

# ------------------------------------------------------------------ ratings


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """``movie_id, count_all``: every rating row, null ratings included."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count_all"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``rating, n`` for each non-null rating value."""
    return ratings.where(F.col("rating").isNotNull()).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n")
    )


def top_movies_by_five_stars(ratings: DataFrame, stars: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` films with most ratings equal to ``stars``; ties by id."""
    counts = (
        ratings.where(F.col("rating") == stars)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("count_5"))
    )
    return ranked_cut(counts, [F.desc("count_5"), F.asc("movie_id")], k).select(
        F.col("rank").cast("int"), "movie_id", "count_5"
    )


def most_hyped_movies(
    ratings: DataFrame, movies: DataFrame, stars: int = 5, k: int = 10
) -> DataFrame:
    """The ``k`` films with most ``stars`` ratings, re-ranked by their share of
    such ratings, with names. Both counts come from one aggregation."""
    counts = ratings.groupBy("movie_id").agg(
        F.count_if(F.col("rating") == stars).alias("count_5"),
        F.count(F.lit(1)).alias("count_all"),
    )
    top = (
        counts.where(F.col("count_5") > 0)
        .orderBy(F.desc("count_5"), F.asc("movie_id"))
        .limit(k)
    )
    # The cut holds at most k rows.
    named = movies.select("movie_id", "name").join(F.broadcast(top), "movie_id")
    ratio = (F.col("count_5").cast("double") / F.col("count_all").cast("double")).alias("ratio")
    scored = named.select("movie_id", "name", F.col("count_5").cast("bigint").alias("count_5"), ratio)
    w = Window.orderBy(F.desc("ratio"), F.asc("movie_id"))
    return scored.select(
        F.row_number().over(w).cast("int").alias("rank"), "movie_id", "name", "count_5", "ratio"
    )


# ---------------------------------------------------------------- purchases


def total_spent_by_customer(purchases: DataFrame) -> DataFrame:
    """Exact per-customer totals: each stored 32-bit amount is rounded to
    cents (half away from zero) and summed as a decimal."""
    cents = F.col("amount").cast("double").cast("decimal(18,2)")
    return purchases.groupBy("customer_id").agg(
        F.sum(cents).cast("decimal(18,2)").alias("total_spent")
    )


# ------------------------------------------------------------- raw fields


def parse_positional_fields(
    lines: DataFrame, fields: dict[str, tuple[int, str]], sep: str = ",", col: str = "line",
    min_fields: int = 1,
) -> DataFrame:
    """Split raw lines at every ``sep`` (no quotes, no trimming) and type
    chosen positions: ``fields`` maps an output name to (0-based position,
    Spark type). Lines with fewer than ``min_fields`` pieces give no row;
    values that do not convert become null instead of failing the job."""
    pieces = F.split(F.col(col), _regex_quote(sep), -1)
    parts = lines.select(pieces.alias("_f")).where(F.size("_f") >= min_fields)
    return parts.select(
        *[F.get("_f", pos).try_cast(dtype).alias(name) for name, (pos, dtype) in fields.items()]
    )


def _regex_quote(text: str) -> str:
    return "\\Q" + text + "\\E"


# ------------------------------------------------------------------ weather


def parse_weather_readings(lines: DataFrame, col: str = "line") -> DataFrame:
    """``station, date, element, value`` from raw CSV lines split at every
    comma (no quotes, no trimming). Lines with fewer than four fields give
    no row; bad dates and non-integers become null."""
    fields = F.split(F.col(col), ",", -1)
    parts = lines.select(fields.alias("f")).where(F.size("f") >= 4)
    raw_date = F.get("f", 1)
    raw_value = F.get("f", 3)
    # A real calendar date in eight digits; checked as a UTC instant so the
    # session's time zone plays no part, then read as a plain date.
    date_ok = raw_date.rlike(r"^[0-9]{8}\z") & F.try_to_timestamp(
        F.concat(raw_date, F.lit("Z")), F.lit("yyyyMMddX")
    ).isNotNull()
    return parts.select(
        F.get("f", 0).alias("station"),
        F.when(date_ok, F.to_date(raw_date, "yyyyMMdd")).alias("date"),
        F.get("f", 2).alias("element"),
        F.when(raw_value.rlike(r"^[+-]?[0-9]+\z"), raw_value.try_cast("int")).alias("value"),
    )


def min_temperature_by_station(
    readings: DataFrame, kind: str = "TMIN", scale: float = 0.1
) -> DataFrame:
    """Lowest scaled reading per station among elements containing ``kind``
    (case-sensitive substring)."""
    return (
        readings.where(F.col("element").contains(kind) & F.col("value").isNotNull())
        .groupBy("station")
        .agg(F.min(F.col("value") * F.lit(scale)).alias("celsius"))
    )


# ------------------------------------------------------------------- people


def average_friends_by_age(people: DataFrame) -> DataFrame:
    return people.groupBy("age").agg(F.avg("friends").cast("double").alias("avg_friends"))


# -------------------------------------------------------------------- graph


def node_degrees(graph_lines: DataFrame, col: str = "line") -> DataFrame:
    """Each line trimmed of outer spaces and split at every single space; the
    first piece is the node, every other piece (empty ones too) one
    connection. Sums over all of a node's lines."""
    trimmed = F.trim(F.col(col))
    pieces = F.split(trimmed, " ", -1)
    per_line = graph_lines.where(trimmed != "").select(
        F.get(pieces, 0).try_cast("bigint").alias("node_id"),
        (F.size(pieces) - 1).alias("c"),
    )
    return (
        per_line.where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.sum("c").cast("bigint").alias("connections"))
    )


def most_connected_node(degrees: DataFrame, names: DataFrame) -> DataFrame:
    top = degrees.orderBy(F.desc("connections"), F.asc("node_id")).limit(1)
    # One row.
    return names.select("node_id", "name").join(F.broadcast(top), "node_id").select(
        "node_id", "name", "connections"
    )


def least_connected_nodes(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Every named node tied at the smallest positive degree."""
    positive = degrees.where(F.col("connections") > 0)
    smallest = positive.agg(F.min("connections").alias("connections"))
    # A global aggregate: exactly one row.
    tied = positive.join(F.broadcast(smallest), "connections")
    return tied.join(names.select("node_id", "name"), "node_id").select(
        "node_id", "name", "connections"
    )
