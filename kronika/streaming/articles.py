"""A store of articles kept current from the feed of their updates.

Per article the store holds a summary that two parts of the feed can be merged
into, in any order: the newest message, the first and the last one with a comment
count, the first arrival and the number of messages. So a late message counts
without ever replacing a newer one, and an article with a third of all messages is
one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronika.operators.feed import MESSAGE_ORDER

_ORDER = "received_at: timestamp, partition: int, offset: bigint"
SUMMARY_SCHEMA = (
    f"title string, newest struct<{_ORDER}, content: string, comments: int, date: timestamp>, "
    f"first_count struct<{_ORDER}, comments: int>, last_count struct<{_ORDER}, comments: int>, "
    "first_seen timestamp, versions bigint"
)


def summarize_messages(messages: DataFrame) -> DataFrame:
    """One summary per article of a set of messages, each delivered once.
    Messages without a title belong to no article."""
    counted = F.when(F.col("comments").isNotNull(), F.struct(*MESSAGE_ORDER, "comments"))
    summaries = messages.where(F.col("title").isNotNull()).select(
        F.lower("title").alias("title"),
        F.struct(*MESSAGE_ORDER, "content", "comments", "date").alias("newest"),
        counted.alias("first_count"),
        counted.alias("last_count"),
        F.col("received_at").alias("first_seen"),
        F.lit(1).cast("bigint").alias("versions"),
    )
    return merge_summaries(summaries)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Structs compare by their first fields, the order of the messages."""
    return summaries.groupBy("title").agg(
        F.max("newest").alias("newest"),
        F.min("first_count").alias("first_count"),
        F.max("last_count").alias("last_count"),
        F.min("first_seen").alias("first_seen"),
        F.sum("versions").alias("versions"),
    )


def current_articles(summaries: DataFrame) -> DataFrame:
    """The newest version of each article and how its discussion grew."""
    return summaries.select(
        "title",
        "newest.content",
        "newest.comments",
        "newest.date",
        "first_seen",
        F.col("newest.received_at").alias("last_seen"),
        "versions",
        (F.col("last_count.comments").cast("bigint") - F.col("first_count.comments")).alias("comments_gained"),
    )
