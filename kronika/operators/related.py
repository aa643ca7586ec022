"""Articles to read next: those that share an article's most telling words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronika.operators.joins import join_skewed

DIGITS = 6


def keyword_profiles(keywords: DataFrame) -> DataFrame:
    """``seq, profile, weights``: the words of each article with their scores
    scaled to length one. Articles with equal words and scores share a profile."""
    scored = keywords.groupBy("seq").agg(F.array_sort(F.collect_list(F.struct("word", "score"))).alias("scored"))
    length = F.sqrt(F.aggregate("scored", F.lit(0.0), lambda total, w: total + w["score"] * w["score"]))
    weights = F.transform("scored", lambda w: F.struct(w["word"].alias("word"), (w["score"] / F.col("length")).alias("weight")))
    return scored.withColumn("length", length).select("seq", F.md5(F.to_json("scored").cast("binary")).alias("profile"), weights.alias("weights"))


def _similarity(one: str, other: str) -> Column:
    weight_of = F.map_from_entries(other)
    product = lambda total, w: total + w["weight"] * F.coalesce(F.try_element_at(weight_of, w["word"]), F.lit(0.0))
    return F.round(F.aggregate(one, F.lit(0.0), product), DIGITS)


def _first(rows: DataFrame, by: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows per key; each task passes on no more than that."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def similar_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """``profile, other, similarity``: at least the ``k`` most similar others of
    each profile in ``profiles`` (one row each), ties included.

    Two profiles with a single word in common are as similar as the product of its
    weights, so of all profiles with a word only those can matter where it weighs
    most. A word that many articles share is therefore joined with a short list.
    All pairs are compared only among profiles that share two words or more."""
    one = profiles.select("profile", "weights")
    words = one.select("profile", "weights", F.explode("weights").alias("w")).select("profile", "weights", "w.*")
    # Products that differ by less than the last digit tie: the list goes on until
    # no article's weight of the word can make up for the distance.
    least = words.groupBy("word").agg(F.min("weight").alias("least"))
    top = _first(words.select("word", "weight"), "word", [F.desc("weight")], k + 1).groupBy("word")
    last = top.agg(F.when(F.count("*") > k, F.min("weight")).otherwise(0.0).alias("last"))
    bound = last.join(least, "word").select("word", (F.col("last") - 2 * 10.0**-DIGITS / F.col("least")).alias("bound"))
    heavy = join_skewed(words, bound, "word").where("weight >= bound")
    renamed = lambda rows, key: rows.select(key, F.col("profile").alias("other"), F.col("weights").alias("other_weights"))
    single = join_skewed(words.select("word", "profile", "weights"), renamed(heavy, "word"), "word")

    pairs = F.flatten(F.transform("weights", lambda a: F.transform(
        F.filter("weights", lambda b: b["word"] > a["word"]), lambda b: F.struct(a["word"].alias("a"), b["word"].alias("b")))))
    by_pair = one.select(F.explode(pairs).alias("pair"), "profile", "weights")
    double = by_pair.join(renamed(by_pair, "pair"), "pair")

    met = single.drop("word").unionByName(double.drop("pair")).where("profile != other")
    return met.select("profile", "other", _similarity("weights", "other_weights").alias("similarity")).distinct()


def related_articles(keywords: DataFrame, titles: DataFrame, k: int = 5) -> DataFrame:
    """``seq, rank, related_seq, related_title, similarity``: the ``k`` articles
    whose keywords are most like an article's own, by the cosine of their scores;
    ties go by smaller ``seq``. Articles without keywords in common with any other
    have no rows.

    Articles with the same profile have the same neighbours, so each profile is
    compared once, and of its articles only the first ``k + 1`` can be listed."""
    articles = keyword_profiles(keywords).checkpoint(eager=True)
    holders = _first(articles, "profile", ["seq"], k + 1).checkpoint(eager=True)
    profiles = holders.where("rank = 1")
    first = profiles.select(F.col("profile").alias("other"), F.col("seq").alias("first_seq"))
    others = similar_profiles(profiles, k).join(first, "other")
    nearest = _first(others, "profile", [F.desc("similarity"), "first_seq"], k + 1).select("profile", "other", "similarity")
    own = profiles.select("profile", F.col("profile").alias("other"), F.lit(1.0).alias("similarity"))
    listed = nearest.unionByName(own).join(holders.select(F.col("profile").alias("other"), F.col("seq").alias("related_seq")), "other")
    order = [F.desc("similarity"), "related_seq"]
    lists = _first(listed, "profile", order, k + 1).select("profile", "related_seq", "similarity")
    related = join_skewed(articles.select("seq", "profile"), lists, "profile").where("seq != related_seq")
    named = titles.select(F.col("seq").alias("related_seq"), F.col("title").alias("related_title"))
    return _first(related, "seq", order, k).join(named, "related_seq").select("seq", "rank", "related_seq", "related_title", "similarity")
