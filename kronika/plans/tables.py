"""Batch jobs over ratings, purchases, weather lines and the graph."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kronika.operators import connections as CN
from kronika.operators import films as FM
from kronika.operators import graph as G
from kronika.operators import reports as RP
from kronika.operators import tabular as TB
from kronika.operators import valuation as V
from kronika.sources.tables import read_table, run_folder


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings").select("movie_id", "rating")


def ratings_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.ratings_per_movie(_ratings(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.rating_histogram(_ratings(spark, tables_dir))


def top_movies_by_five_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.top_movies_by_five_stars(_ratings(spark, tables_dir))


def most_hyped_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies = read_table(spark, tables_dir, "movies")
    return TB.most_hyped_movies(_ratings(spark, tables_dir), movies)


def total_spent_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases = read_table(spark, tables_dir, "purchases").select("customer_id", "amount")
    return TB.total_spent_by_customer(purchases)


def parse_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.parse_weather_readings(read_table(spark, tables_dir, "weather_lines"))


def min_temperature_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.min_temperature_by_station(parse_weather_readings(spark, tables_dir))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.node_degrees(read_table(spark, tables_dir, "graph_lines"))


def most_connected_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = read_table(spark, tables_dir, "node_names")
    return TB.most_connected_node(node_degrees(spark, tables_dir), names)


def least_connected_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The degrees feed both the minimum and the tie list, so they are
    checkpointed (one row per node) and the graph lines are read once."""
    names = read_table(spark, tables_dir, "node_names")
    return TB.least_connected_nodes(node_degrees(spark, tables_dir).checkpoint(eager=True), names)


def degrees_of_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = read_table(spark, tables_dir, "node_names")
    return G.degrees_of_separation(read_table(spark, tables_dir, "graph_lines"), names)


def node_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes by influence: a link counts more if it comes from an influential node
    that links to few others."""
    return G.node_influence(read_table(spark, tables_dir, "graph_lines"), read_table(spark, tables_dir, "node_names"))


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FM.similar_movies(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"))


def movie_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten films for every user. How well the model predicts ratings that it
    hasn't seen is written to ``error`` below ``out_dir`` and printed."""
    out = out_dir or run_folder(spark, "movie_recommendations")
    ratings = read_table(spark, tables_dir, "ratings")
    error = os.path.join(out, "error")
    # Fitting reads the ratings several times.
    FM.held_out_error(FM.latest_ratings(ratings).checkpoint(eager=True)).write.parquet(error)
    measured = spark.read.parquet(error).first()
    print(f"root-mean-square error on {measured.ratings} held-out ratings: {measured.rmse}")
    return FM.recommend_movies(ratings, read_table(spark, tables_dir, "movies"))


def flight_punctuality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.flight_punctuality(read_table(spark, tables_dir, "flights"))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many planned changes of flight each airport offers, and how many of them broke."""
    return CN.missed_connections(read_table(spark, tables_dir, "flights"))


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value of every house by the five nearest houses sold before it."""
    return V.comparable_sales(read_table(spark, tables_dir, "houses"))


def monthly_climate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The climate of every station and month. The lines are parsed once into
    ``readings`` below ``out_dir``; those that can't be used are written to
    ``rejected``, a folder of text lines for each reason."""
    out = out_dir or run_folder(spark, "monthly_climate")
    stage = run_folder(spark, "readings", parent=out)
    RP.sorted_readings(read_table(spark, tables_dir, "weather_lines")).write.parquet(stage)
    readings = spark.read.parquet(stage)
    rejected = readings.where("reason IS NOT NULL").select("reason", "line")
    rejected.write.partitionBy("reason").text(run_folder(spark, "rejected", parent=out))
    return RP.monthly_climate(readings)


def ordered_reports(spark: SparkSession, tables_dir: str, people: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The four printed lists with the position of each row, also written as CSV
    files in that order. ``people`` has an ``age`` and a number of ``friends``."""
    out = out_dir or run_folder(spark, "ordered_reports")
    lists = RP.printed_lists(
        total_spent_by_customer(spark, tables_dir),
        rating_histogram(spark, tables_dir),
        TB.average_friends_by_age(people),
        least_connected_nodes(spark, tables_dir),
    )
    RP.write_in_order(lists, out)
    return lists


# ------------------------------------------ expected results in DuckDB SQL

RATINGS_PER_MOVIE_SQL = "SELECT movie_id, count(*)::BIGINT AS count_all FROM ratings GROUP BY movie_id"
RATING_HISTOGRAM_SQL = (
    "SELECT rating, count(*)::BIGINT AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating"
)
TOP_MOVIES_BY_FIVE_STARS_SQL = """
WITH c AS (SELECT movie_id, count(*)::BIGINT AS count_5 FROM ratings WHERE rating = 5 GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY count_5 DESC, movie_id) AS INTEGER) AS rank, movie_id, count_5
FROM c QUALIFY rank <= 10"""
MOST_HYPED_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) FILTER (WHERE rating = 5)::BIGINT AS count_5,
                  count(*)::BIGINT AS count_all FROM ratings GROUP BY movie_id),
top AS (SELECT * FROM c WHERE count_5 > 0 ORDER BY count_5 DESC, movie_id LIMIT 10),
named AS (SELECT t.movie_id, m.name, t.count_5, t.count_5::DOUBLE / t.count_all AS ratio
          FROM top t JOIN movies m ON m.movie_id = t.movie_id)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, movie_id) AS INTEGER) AS rank, movie_id, name, count_5, ratio
FROM named"""
TOTAL_SPENT_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(round(CAST(amount AS DOUBLE), 2)) AS DECIMAL(18, 2)) AS total_spent
FROM purchases GROUP BY customer_id"""
PARSE_WEATHER_READINGS_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS p FROM weather_lines)
SELECT p[1] AS station,
  CASE WHEN regexp_full_match(p[2], '[0-9]{8}') THEN CAST(try_strptime(p[2], '%Y%m%d') AS DATE) END AS date,
  p[3] AS element,
  CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS value
FROM f WHERE len(p) >= 4"""
MIN_TEMPERATURE_BY_STATION_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS p FROM weather_lines),
r AS (SELECT p[1] AS station, p[3] AS element,
        CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS value
      FROM f WHERE len(p) >= 4)
SELECT station, min(value * 0.1::DOUBLE) AS celsius FROM r
WHERE contains(element, 'TMIN') AND value IS NOT NULL GROUP BY station"""
NODE_DEGREES_CTE = """
deg AS (
  SELECT TRY_CAST(string_split(trim(line, ' '), ' ')[1] AS BIGINT) AS node_id,
         sum(len(string_split(trim(line, ' '), ' ')) - 1)::BIGINT AS connections
  FROM graph_lines WHERE trim(line, ' ') <> '' GROUP BY 1 HAVING node_id IS NOT NULL)
"""
NODE_DEGREES_SQL = "WITH " + NODE_DEGREES_CTE + "SELECT node_id, connections FROM deg"
MOST_CONNECTED_NODE_SQL = "WITH " + NODE_DEGREES_CTE + """
, top AS (SELECT * FROM deg ORDER BY connections DESC, node_id LIMIT 1)
SELECT t.node_id, n.name, t.connections FROM top t JOIN node_names n ON n.node_id = t.node_id"""
LEAST_CONNECTED_NODES_SQL = "WITH " + NODE_DEGREES_CTE + """
SELECT d.node_id, n.name, d.connections FROM deg d JOIN node_names n ON n.node_id = d.node_id
WHERE d.connections = (SELECT min(connections) FROM deg WHERE connections > 0)"""
DEGREES_OF_SEPARATION_SQL = "WITH RECURSIVE " + NODE_DEGREES_CTE + r"""
, pieces AS (SELECT regexp_split_to_array(trim(line, ' '), ' +') AS p FROM graph_lines),
numbers AS (SELECT CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS a, unnest(p[2:]) AS piece FROM pieces),
links AS (SELECT a, CAST(piece AS BIGINT) AS b FROM numbers WHERE a IS NOT NULL AND regexp_full_match(piece, '[+-]?[0-9]+')),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT * FROM (SELECT node_id, 0 AS steps FROM deg ORDER BY connections DESC, node_id LIMIT 1)
  UNION
  SELECT e.b, r.steps + 1 FROM reached r JOIN edges e ON e.a = r.node_id WHERE r.steps < 12)
SELECT r.node_id, any_value(n.name) AS name, CAST(min(r.steps) AS INTEGER) AS steps
FROM reached r LEFT JOIN node_names n ON n.node_id = r.node_id GROUP BY r.node_id"""
SIMILAR_MOVIES_SQL = """
WITH last AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY ALL),
around AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS v FROM last),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users,
         sum(a.v * b.v) AS ab, sum(a.v * a.v) AS aa, sum(b.v * b.v) AS bb
  FROM around a JOIN around b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING count(*) >= 10 AND aa > 0 AND bb > 0),
scored AS (SELECT movie_id, similar_id, round(ab / sqrt(aa * bb), 6) + 0.0 AS similarity, common_users FROM pairs),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, common_users DESC, similar_id) AS INTEGER) AS rank FROM scored)
SELECT r.movie_id, r.rank, r.similar_id, m.name AS similar_name, r.similarity, r.common_users
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.similar_id WHERE r.rank <= 10"""
FLIGHT_PUNCTUALITY_REPORT_SQL = """
SELECT year, unique_carrier, origin, count(*)::BIGINT AS flights,
  count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled, count(*) FILTER (WHERE diverted = 1)::BIGINT AS diverted,
  count(arr_delay)::BIGINT AS arrived, count(*) FILTER (WHERE arr_delay > 0)::BIGINT AS delayed,
  count(*) FILTER (WHERE arr_delay > 0)::DOUBLE / nullif(count(arr_delay), 0) AS delayed_share,
  avg(arr_delay)::DOUBLE AS avg_delay, quantile_cont(arr_delay, 0.5)::DOUBLE AS median_delay
FROM flights GROUP BY CUBE (year, unique_carrier, origin)"""
MISSED_CONNECTIONS_SQL = """
WITH dated AS (
  SELECT *, TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day_of_month) AS TIMESTAMP) AS day FROM flights),
planned AS (
  SELECT origin, dest, arr_delay, dep_delay, epoch(day)::BIGINT // 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS dep,
    epoch(day)::BIGINT // 60 + crs_arr_time // 100 * 60 + crs_arr_time % 100
      + CASE WHEN crs_arr_time < crs_dep_time THEN 1440 ELSE 0 END AS arr
  FROM dated WHERE day IS NOT NULL),
pairs AS (
  SELECT a.dest AS airport, coalesce(b.dep - a.arr + b.dep_delay - a.arr_delay < 30, true) AS missed
  FROM planned a JOIN planned b ON b.origin = a.dest AND b.dest <> a.origin AND b.dep BETWEEN a.arr + 30 AND a.arr + 180)
SELECT airport, count(*)::BIGINT AS connections, count(*) FILTER (WHERE missed)::BIGINT AS missed,
  count(*) FILTER (WHERE missed)::DOUBLE / count(*) AS missed_share
FROM pairs GROUP BY airport"""
COMPARABLE_SALES_SQL = """
WITH pairs AS (
  SELECT a.no, b.no AS sold, b.transaction_date AS sold_at, b.price_per_unit_area AS price,
    round(2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS metres
  FROM houses a JOIN houses b ON b.transaction_date < a.transaction_date),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY no ORDER BY metres, sold_at DESC, sold) <= 5)
SELECT h.no, CAST(count(n.sold) AS INTEGER) AS comparables, avg(n.price) AS estimate, max(n.metres) AS farthest, h.price_per_unit_area
FROM houses h LEFT JOIN nearest n ON n.no = h.no GROUP BY h.no, h.price_per_unit_area"""
MONTHLY_CLIMATE_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS p FROM (SELECT DISTINCT line FROM weather_lines)),
r AS (SELECT p[1] AS station, substr(p[2], 1, 4) || '-' || substr(p[2], 5, 2) AS month, upper(trim(p[3], ' ')) AS element,
        TRY_CAST(trim(p[4], ' ') AS BIGINT) AS value
      FROM f
      WHERE regexp_full_match(p[2], '[0-9]{8}') AND try_strptime(p[2], '%Y%m%d') IS NOT NULL
        AND regexp_full_match(trim(p[4], ' '), '[+-]?[0-9]+') AND coalesce(trim(p[6], ' '), '') = '')
SELECT station, month, avg(value) FILTER (WHERE element = 'TMIN') * 0.1::DOUBLE AS avg_tmin,
  avg(value) FILTER (WHERE element = 'TMAX') * 0.1::DOUBLE AS avg_tmax,
  (sum(value) FILTER (WHERE element = 'PRCP'))::DOUBLE * 0.1::DOUBLE AS precipitation, count(*)::BIGINT AS readings
FROM r WHERE value <> -9999 AND element IN ('TMIN', 'TMAX', 'PRCP') GROUP BY station, month"""
