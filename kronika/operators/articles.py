"""Statistics over the clean article table.

Input rows have the clean schema ``seq, title, time (timestamp_ntz), content,
images, disc, tags``; ``enrich_articles`` adds calendar parts, word counts and
topic flags. Every report is a declarative aggregate, so Spark combines
partial results on the map side before any shuffle and a hot key never lands
whole in one task. Ranked cuts use ``orderBy().limit()`` (a distributed top-k)
and number only the few rows that survive the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronika.functions import records as R
from kronika.functions import text as T

# Title keywords that mark the covid topic (case-sensitive substrings).
COVID_KEYWORDS = (
    "covid", "covid-19", "covid19", "koronavirus", "korona", "covidu",
    "covidu-19", "koronaviru", "koronavirusu", "kovid", "kovid-19",
)
# Title keywords that mark the vaccine topic.
VACCINE_KEYWORDS = ("vakcína", "vakcíny", "vakcinace")

DEFAULT_MAX_DISC = 13000


# ---------------------------------------------------------------- preparation


def text_measures(pattern: str = "covid-19") -> dict[str, Column]:
    """Numbers that the reports need of an article's text. A table that has them
    as columns is not asked for its texts."""
    pieces = T.space_tokens("content")
    return {
        "words": T.whitespace_token_count("content"),
        "word_chars": T.whitespace_token_chars("content"),
        "pieces": F.size(pieces),
        "piece_lengths": F.transform(pieces, lambda p: F.length(p)),
        "mentions": T.literal_count("content", pattern),
    }


def _measure(articles: DataFrame, name: str, **options: str) -> Column:
    return F.col(name) if name in articles.columns else text_measures(**options)[name]


def filter_comment_outliers(articles: DataFrame, max_disc: int = DEFAULT_MAX_DISC) -> DataFrame:
    """Keep articles with at most ``max_disc`` comments; all columns unchanged."""
    return articles.where(F.col("disc") <= max_disc)


def enrich_articles(
    capped: DataFrame,
    covid_keywords: tuple[str, ...] = COVID_KEYWORDS,
    vaccine_keywords: tuple[str, ...] = VACCINE_KEYWORDS,
) -> DataFrame:
    """Adds year, date, ISO weekday, word count (pieces between single
    spaces, empty ones kept), the pieces' lengths and the two topic flags."""
    pieces = _measure(capped, "pieces")
    return capped.select(
        "seq", "title", "time", "content", "images", "disc", "tags",
        F.year("time").alias("year"),
        F.to_date("time").alias("date"),
        R.iso_weekday("time").alias("weekday"),
        pieces.alias("length"),
        pieces.alias("word_count"),
        _measure(capped, "piece_lengths").alias("word_lengths"),
        T.any_substring("title", covid_keywords).alias("covid_count"),
        T.any_substring("title", vaccine_keywords).alias("vaccine_count"),
    )


def length_vs_comments(enriched: DataFrame) -> DataFrame:
    """One scatter point per article: ``seq, length, disc``."""
    return enriched.select("seq", "length", "disc")


# ------------------------------------------------------------ simple counts


def article_count(articles: DataFrame) -> DataFrame:
    return articles.agg(F.count(F.lit(1)).alias("n"))


def average_images(articles: DataFrame) -> DataFrame:
    return articles.agg(F.avg("images").cast("double").alias("avg_images"))


def count_active_articles(articles: DataFrame, above: int = 100) -> DataFrame:
    return articles.agg(F.count_if(F.col("disc") > above).cast("bigint").alias("n"))


def first_article(articles: DataFrame) -> DataFrame:
    """The row with the smallest ``seq``: a top-1, not a sort."""
    return articles.select("seq", "title", "time", "disc").orderBy("seq").limit(1)


def article_extremes(articles: DataFrame) -> DataFrame:
    """Oldest, most discussed and most illustrated article with their values,
    and the comment total. Ties go to the smallest seq."""
    return articles.agg(
        F.min_by("title", F.struct("time", "seq")).alias("oldest_title"),
        F.min("time").alias("oldest_time"),
        F.min_by("title", F.struct((-F.col("disc")).alias("k"), "seq")).alias("most_discussed_title"),
        F.max("disc").alias("most_discussed"),
        F.min_by("title", F.struct((-F.col("images")).alias("k"), "seq")).alias("most_images_title"),
        F.max("images").alias("most_images"),
        F.sum("disc").cast("bigint").alias("total_comments"),
    )


def articles_per_year(articles: DataFrame) -> DataFrame:
    return articles.groupBy(F.year("time").alias("year")).agg(F.count(F.lit(1)).alias("n"))


def articles_per_month(articles: DataFrame) -> DataFrame:
    return articles.groupBy(F.month("time").alias("month")).agg(F.count(F.lit(1)).alias("n"))


def quietest_month(articles: DataFrame) -> DataFrame:
    """The month with the fewest articles among months that have any."""
    return articles_per_month(articles).orderBy("n", "month").limit(1)


def articles_per_weekday(enriched: DataFrame) -> DataFrame:
    """Seven rows, Monday = 1 to Sunday = 7, with 0 for days without articles."""
    counts = enriched.groupBy(F.col("weekday").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n")
    )
    days = enriched.sparkSession.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    # Both sides hold at most seven rows.
    return days.join(F.broadcast(counts), "weekday", "left").select(
        "weekday", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def cumulative_articles_by_year(enriched: DataFrame) -> DataFrame:
    """Running total over the years present. The window runs on the per-year
    counts, one row per calendar year, so its single partition stays tiny."""
    per_year = articles_per_year(enriched)
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select("year", F.sum("n").over(w).cast("bigint").alias("cumulative"))


# --------------------------------------------------------------------- tags


def tag_occurrences(articles: DataFrame, keep_untagged: bool = False) -> DataFrame:
    """One row per tag occurrence; untagged articles give a null tag when
    ``keep_untagged``."""
    explode = F.explode_outer if keep_untagged else F.explode
    return articles.select(explode("tags").alias("tag"))


def articles_per_tag(articles: DataFrame, keep_untagged: bool = False) -> DataFrame:
    return tag_occurrences(articles, keep_untagged).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_tag_count(articles: DataFrame) -> DataFrame:
    return tag_occurrences(articles).agg(F.count_distinct("tag").alias("n"))


def ranked_cut(
    counts: DataFrame, order: list[Column], k: int, skip_top: int = 0, rank_col: str = "rank"
) -> DataFrame:
    """Rows at positions ``skip_top + 1 .. skip_top + k`` of ``order`` with
    their 1-based rank. The cut is a distributed top-k; only the kept rows
    are numbered."""
    top = counts.orderBy(*order).limit(skip_top + k)
    w = Window.orderBy(*order)
    ranked = top.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) > skip_top)


def top_tags(articles: DataFrame, k: int = 5, skip_top: int = 1) -> DataFrame:
    counts = articles_per_tag(articles)
    return ranked_cut(counts, [F.desc("n"), F.asc("tag")], k, skip_top).select("tag", "n", "rank")


def top_tags_in_year(enriched: DataFrame, year: int = 2022, k: int = 20) -> DataFrame:
    in_year = enriched.where(F.year("time") == year)
    counts = articles_per_tag(in_year)
    return ranked_cut(counts, [F.desc("n"), F.asc("tag")], k).select("tag", "n", "rank")


def tag_share_with_others(enriched: DataFrame, k: int = 5, others_label: str = "Others") -> DataFrame:
    """Pie slices: the top ``k`` tags (untagged articles form a null tag), an
    Others slice for the remaining occurrences when there are any, and each
    slice's percentage of all occurrences.

    The grand total travels as one extra row beside the ``k`` kept rows, so
    the final window sees at most ``k + 1`` rows.
    """
    return tag_share_from_counts(articles_per_tag(enriched, keep_untagged=True), k, others_label)


def tag_share_from_counts(counts: DataFrame, k: int = 5, others_label: str = "Others") -> DataFrame:
    """``tag_share_with_others`` from a ``tag, n`` table, which it reads twice
    (the top ``k`` and the grand total); checkpoint a large one first."""
    top = (
        counts.orderBy(F.desc("n"), F.asc_nulls_last("tag"))
        .limit(k)
        .select(F.lit(0).alias("_kind"), F.col("tag").alias("label"), "n")
    )
    total = counts.agg(F.sum("n").alias("n")).select(
        F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("label"), "n"
    )
    everything = Window.partitionBy(F.lit(0))
    rows = top.unionByName(total).select(
        "_kind",
        "label",
        "n",
        F.max(F.when(F.col("_kind") == 1, F.col("n"))).over(everything).alias("_total"),
        F.sum(F.when(F.col("_kind") == 0, F.col("n"))).over(everything).alias("_top"),
    )
    slices = rows.select(
        "_kind",
        F.when(F.col("_kind") == 1, F.lit(others_label)).otherwise(F.col("label")).alias("label"),
        F.when(F.col("_kind") == 1, F.col("_total") - F.coalesce("_top", F.lit(0)))
        .otherwise(F.col("n"))
        .alias("n"),
        "_total",
    ).where(F.col("n") > 0)
    return slices.select(
        "label",
        F.col("n").cast("bigint").alias("n"),
        (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct"),
    )


# -------------------------------------------------------------------- words


def total_words(articles: DataFrame) -> DataFrame:
    return articles.agg(
        F.coalesce(F.sum(_measure(articles, "words")), F.lit(0)).cast("bigint").alias("n")
    )


def average_word_length(articles: DataFrame) -> DataFrame:
    """Corpus-wide characters per word (punctuation included); null without
    words."""
    return articles.agg(
        F.try_divide(
            F.sum(_measure(articles, "word_chars")).cast("double"),
            F.sum(_measure(articles, "words")).cast("double"),
        ).alias("avg_length")
    )


def longest_shortest_article(articles: DataFrame) -> DataFrame:
    words = _measure(articles, "words").cast("bigint")
    counted = articles.select("seq", "title", words.alias("w"))
    return counted.agg(
        F.min_by("title", F.struct((-F.col("w")).alias("k"), "seq")).alias("longest_title"),
        F.max("w").alias("longest_words"),
        F.min_by("title", F.struct("w", "seq")).alias("shortest_title"),
        F.min("w").alias("shortest_words"),
    )


def _word_counts(words: Column, frame: DataFrame, min_len: int) -> DataFrame:
    return (
        frame.select(F.explode(words).alias("word"))
        .where(F.length("word") >= min_len)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_title_words_in_year(
    articles: DataFrame, year: int = 2021, min_len: int = 3, k: int = 5, skip_top: int = 1
) -> DataFrame:
    in_year = articles.where(F.year("time") == year)
    counts = _word_counts(T.whitespace_tokens("title"), in_year, min_len)
    return ranked_cut(counts, [F.desc("n"), F.asc("word")], k, skip_top).select("word", "n", "rank")


def top_content_words(
    articles: DataFrame, min_len: int = 6, k: int = 8, skip_top: int = 1
) -> DataFrame:
    counts = _word_counts(T.whitespace_tokens("content"), articles, min_len)
    return ranked_cut(counts, [F.desc("n"), F.asc("word")], k, skip_top).select("word", "n", "rank")


def top_articles_by_mentions(
    articles: DataFrame, pattern: str = "covid-19", k: int = 3, skip_top: int = 1
) -> DataFrame:
    """Articles with the most non-overlapping occurrences of a literal in
    their content; articles without one are left out. A column ``mentions`` with
    these counts is used where there is one."""
    counted = articles.select(
        "title", _measure(articles, "mentions", pattern=pattern).cast("bigint").alias("mentions")
    ).where(F.col("mentions") > 0)
    return ranked_cut(counted, [F.desc("mentions"), F.asc("title")], k, skip_top).select(
        "title", "mentions", "rank"
    )


# ------------------------------------------------------- topics, histograms


def topic_timeline(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(F.date_format("time", "yyyy-MM").alias("year_month")).agg(
        F.sum("covid_count").cast("bigint").alias("covid"),
        F.sum("vaccine_count").cast("bigint").alias("vaccine"),
    )


def equal_width_histogram(values: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """``bins`` equal bins between ``lo`` and ``hi``: lower <= v < upper, the
    last bin closed at ``hi``; values outside are dropped, empty bins are 0."""
    v = F.col(col)
    inside = values.where(v.between(lo, hi))
    binned = inside.select(
        F.least(F.width_bucket(v.cast("double"), F.lit(float(lo)), F.lit(float(hi)), F.lit(bins)),
                F.lit(bins)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    width = (float(hi) - float(lo)) / bins
    edges = values.sparkSession.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(float(lo)) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("id") == bins, F.lit(float(hi)))
        .otherwise(F.lit(float(lo)) + F.col("id") * F.lit(width))
        .alias("upper"),
    )
    # The counts hold at most ``bins`` rows.
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def article_length_histogram(enriched: DataFrame, lo: float = 0, hi: float = 1000, bins: int = 19) -> DataFrame:
    return equal_width_histogram(enriched.select("word_count"), "word_count", lo, hi, bins)


def word_length_histogram(enriched: DataFrame, lo: float = 0, hi: float = 20, bins: int = 19) -> DataFrame:
    lengths = enriched.select(F.explode("word_lengths").alias("word_length"))
    return equal_width_histogram(lengths, "word_length", lo, hi, bins)


# ------------------------------------------------------------------ summary


def corpus_summary(articles: DataFrame) -> DataFrame:
    """One row: articles, words, characters per word, comments, distinct tags
    and the first and last year, from a single aggregation.

    Tags are unrolled with their position so that per-article measures are
    summed only on each article's first tag row (or its only row when it has
    no tags).
    """
    per_tag = articles.select(
        F.year("time").alias("year"),
        "disc",
        _measure(articles, "words").alias("words"),
        _measure(articles, "word_chars").alias("chars"),
        F.posexplode_outer("tags").alias("pos", "tag"),
    )
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    agg = per_tag.agg(
        F.count_if(first).alias("articles"),
        F.sum(F.when(first, F.col("words"))).alias("words"),
        F.sum(F.when(first, F.col("chars"))).alias("chars"),
        F.sum(F.when(first, F.col("disc"))).alias("comments"),
        F.count_distinct("tag").alias("distinct_tags"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return agg.select(
        F.col("articles").cast("bigint"),
        F.coalesce("words", F.lit(0)).cast("bigint").alias("total_words"),
        F.try_divide(F.col("chars").cast("double"), F.col("words").cast("double")).alias("avg_word_length"),
        F.col("comments").cast("bigint").alias("total_comments"),
        F.col("distinct_tags").cast("bigint"),
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
    )
