"""Words that set an article apart, and words that a month talks about.

Both count words once per article first, in partial aggregates next to the
text, and join only counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kronika.functions import text as T
from kronika.operators.joins import join_skewed


def article_words(articles: DataFrame, min_len: int = 6) -> DataFrame:
    """``seq, word, n`` for the words of ``content`` with at least ``min_len``
    code points."""
    words = articles.select("seq", F.explode(T.word_tokens("content")).alias("word"))
    return words.where(F.length("word") >= min_len).groupBy("seq", "word").agg(F.count("*").alias("n"))


def article_keywords(articles: DataFrame, k: int = 5, min_len: int = 6) -> DataFrame:
    """The ``k`` words of each article that are frequent in it and rare in others:
    occurrences times the logarithm of all articles over those with the word.
    ``articles`` is read twice; pass a stored table."""
    words = article_words(articles, min_len)
    spread = words.groupBy("word").agg(F.count("*").alias("d"))
    total = articles.agg(F.count("*").alias("articles"))
    # One row.
    scored = join_skewed(words, spread, "word").join(F.broadcast(total)).withColumn(
        "score", F.col("n") * F.log(F.col("articles") / F.col("d"))
    )
    order = Window.partitionBy("seq").orderBy(F.desc(F.round("score", 9)), "word")
    ranked = scored.where("score > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("seq", "rank", "word", "n", "score")


def trending_words(articles: DataFrame, k: int = 10, min_len: int = 6, months: int = 12) -> DataFrame:
    """Per calendar month the ``k`` words whose share of articles grew most over
    that of the ``months`` before, pooled. Months with no article in that time
    have nothing to compare with and give no rows."""
    number = (F.year("time") * 12 + F.month("time")).alias("number")
    dated = articles.select(number, "time", F.array_distinct(T.word_tokens("content")).alias("words"))
    before = lambda *key: Window.partitionBy(*key).orderBy("number").rangeBetween(-months, -1)
    counts = (
        dated.select("number", F.explode("words").alias("word"))
        .where(F.length("word") >= min_len)
        .groupBy("number", "word")
        .agg(F.count("*").alias("articles"))
        # A word has at most one row per month.
        .withColumn("earlier", F.coalesce(F.sum("articles").over(before("word")), F.lit(0)))
    )
    # One row per month.
    totals = (
        dated.groupBy("number")
        .agg(F.count("*").alias("all_articles"), F.date_format(F.min("time"), "yyyy-MM").alias("month"))
        .withColumn("all_earlier", F.sum("all_articles").over(before()))
        .where("all_earlier > 0")
    )
    shares = counts.join(totals, "number").select(
        "month", "word", "articles",
        (F.col("articles") / F.col("all_articles")).alias("share"),
        (F.col("earlier") / F.col("all_earlier")).alias("earlier_share"),
    )
    rises = shares.withColumn("rise", F.col("share") - F.col("earlier_share")).where("rise > 0")
    order = Window.partitionBy("month").orderBy(F.desc(F.round("rise", 9)), "word")
    top = rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("month", "rank", "word", "articles", "share", "earlier_share", "rise")
