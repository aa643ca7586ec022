"""Batch jobs over the stored article feed (``feed_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kronika.operators import feed as FD
from kronika.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_messages").select(
        "partition", "offset", "received_at", "value"
    )


def parse_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.parse_feed_messages(_messages(spark, tables_dir))


def order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication-order anomalies over the whole stored feed.

    The range partitioning inside the global lag reads its input twice (a
    sampling pass for the bounds and the shuffle), so the decoded messages,
    narrowed to the columns the answer needs, are checkpointed first and the
    JSON values are parsed once."""
    decoded = FD.decode_feed_values(_messages(spark, tables_dir)).select(
        "partition", "offset", "received_at", "title", "date"
    )
    return FD.order_anomalies(decoded.checkpoint(eager=True))


# ------------------------------------------ expected results in DuckDB SQL

PARSED_FEED_CTE = r"""
msgs AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", received_at, value
         FROM feed_messages ORDER BY "partition", "offset"),
typed AS (
  SELECT "partition", "offset", received_at,
    CASE WHEN coalesce(json_valid(value), false) THEN CASE WHEN json_type(value) = 'OBJECT' THEN
      CASE WHEN json_type(value, '$.title') NOT IN ('OBJECT', 'ARRAY', 'NULL')
           THEN json_extract_string(value, '$.title') END END END AS title,
    CASE WHEN coalesce(json_valid(value), false) THEN CASE WHEN json_type(value) = 'OBJECT' THEN
      CASE WHEN json_type(value, '$.content') NOT IN ('OBJECT', 'ARRAY', 'NULL')
           THEN json_extract_string(value, '$.content') END END END AS content,
    CASE WHEN coalesce(json_valid(value), false) THEN CASE WHEN json_type(value) = 'OBJECT' THEN
      CASE WHEN json_type(value, '$.disc') NOT IN ('OBJECT', 'ARRAY', 'NULL')
           THEN json_extract_string(value, '$.disc') END END END AS disc_text,
    CASE WHEN coalesce(json_valid(value), false) THEN CASE WHEN json_type(value) = 'OBJECT' THEN
      CASE WHEN json_type(value, '$.time') NOT IN ('OBJECT', 'ARRAY', 'NULL')
           THEN json_extract_string(value, '$.time') END END END AS time_text
  FROM msgs),
parsed AS (
  SELECT "partition", "offset", received_at, title, content,
    CASE WHEN regexp_full_match(disc_text, '[+-]?[0-9]+') THEN TRY_CAST(disc_text AS INTEGER) END AS comments,
    CASE WHEN regexp_full_match(regexp_replace(time_text, 'T', ' '),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(regexp_replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS date
  FROM typed)
"""
PARSE_FEED_MESSAGES_SQL = "WITH " + PARSED_FEED_CTE + "SELECT * FROM parsed"
ORDER_ANOMALIES_SQL = "WITH " + PARSED_FEED_CTE + """
, lagged AS (SELECT "partition", "offset", title, date,
    lag(date) OVER (ORDER BY received_at, "partition", "offset") AS prev_date FROM parsed)
SELECT "partition", "offset", title, date, prev_date FROM lagged WHERE date > prev_date"""
CURRENT_ARTICLES_SQL = "WITH " + PARSED_FEED_CTE + """
, ordered AS (SELECT *, lower(title) AS article, row_number() OVER (ORDER BY received_at, "partition", "offset") AS place
              FROM parsed WHERE title IS NOT NULL)
SELECT article AS title,
  arg_max(struct_pack(v := content), place).v AS content, arg_max(struct_pack(v := comments), place).v AS comments,
  arg_max(struct_pack(v := date), place).v AS date,
  min(received_at) AS first_seen, max(received_at) AS last_seen, count(*)::BIGINT AS versions,
  (arg_max(comments, place) FILTER (WHERE comments IS NOT NULL)
    - arg_min(comments, place) FILTER (WHERE comments IS NOT NULL))::BIGINT AS comments_gained
FROM ordered GROUP BY article"""
