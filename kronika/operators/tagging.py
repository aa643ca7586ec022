"""Tags for articles without any, learned from the words of tagged ones.

A word speaks for a tag if articles with the word carry the tag far more often
than chance explains. Only such pairs are kept, so an article meets few of them
however many tags there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronika.functions import text as T
from kronika.operators.joins import join_skewed


def _words() -> Column:
    both = F.concat_ws(" ", "title", "content")
    return F.explode(F.array_distinct(T.word_tokens(both))).alias("word")


def tag_shares(tagged: DataFrame) -> DataFrame:
    """``tag, share``: the share of the articles that carry each tag."""
    total = tagged.agg(F.count("*").alias("articles"))
    counts = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    # One row.
    return counts.join(F.broadcast(total)).select("tag", (F.col("n") / F.col("articles")).alias("share"))


def telling_words(tagged: DataFrame, shares: DataFrame, surprise: float = 5.0, pull: float = 20.0) -> DataFrame:
    """``word, tag, chance``: how likely an article with the word carries the tag,
    for pairs that are more than ``surprise`` standard deviations above chance. The
    estimate starts from the tag's overall share, which counts as ``pull`` articles,
    so rare words don't promise too much."""
    words = tagged.select(_words(), "tags")
    spread = words.groupBy("word").agg(F.count("*").alias("articles"))
    together = words.select("word", F.explode("tags").alias("tag")).groupBy("word", "tag").agg(F.count("*").alias("n"))
    known = join_skewed(join_skewed(together.where("n > 1"), spread, "word"), shares, "tag")
    expected = F.col("articles") * F.col("share")
    return known.where(F.col("n") - expected > surprise * F.sqrt(expected * (1 - F.col("share")))).select(
        "word", "tag", ((F.col("n") + pull * F.col("share")) / (F.col("articles") + pull)).alias("chance")
    )


def tags_for(articles: DataFrame, tagged: DataFrame, k: int = 3) -> DataFrame:
    """``seq, rank, tag, score``: the ``k`` likeliest tags of each article by what
    ``tagged`` articles carry. The word that speaks most for a tag decides; a tag
    that no word speaks for is as likely as it is frequent."""
    shares = tag_shares(tagged)
    # At most ``k`` rows: of the tags without a word, only the most frequent can be listed.
    frequent = shares.orderBy(F.desc("share"), "tag").limit(k).select("tag", F.col("share").alias("chance"))
    plain = articles.select("seq").join(F.broadcast(frequent))
    told = join_skewed(articles.select("seq", _words()), telling_words(tagged, shares), "word").drop("word")
    scored = plain.unionByName(told).groupBy("seq", "tag").agg(F.max("chance").alias("score"))
    order = Window.partitionBy("seq").orderBy(F.desc("score"), "tag")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("seq", "rank", "tag", "score")


def suggest_tags(articles: DataFrame, k: int = 3, seed: int = 17) -> DataFrame:
    """``seq, held_out, rank, tag, score`` for a random fifth of the tagged articles,
    by what the others carry, and for all articles without tags, by what all tagged
    ones carry. ``articles`` is read several times; pass a stored table."""
    own = F.coalesce(F.array_distinct(F.array_compact("tags")), F.array().cast("array<string>"))
    articles = articles.select("seq", "title", "content", own.alias("tags"))
    tagged = articles.where(F.size("tags") > 0)
    fifth = F.pmod(F.xxhash64("seq", F.lit(seed)), F.lit(5)) == 0
    tested = tags_for(tagged.where(fifth), tagged.where(~fifth), k).withColumn("held_out", F.lit(True))
    new = tags_for(articles.where(F.size("tags") == 0), tagged, k).withColumn("held_out", F.lit(False))
    return tested.unionByName(new).select("seq", "held_out", "rank", "tag", "score")
