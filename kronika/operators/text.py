"""Word and letter frequencies over lines of text and raw JSON lines.

Tokenizing happens inside the JVM (``kronika.functions.text``); counting is a
``groupBy`` whose partial aggregation collapses frequent words on the map
side, so the shuffle carries at most one row per word per task. No
vocabulary is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronika.functions import records as R
from kronika.functions import text as T
from kronika.operators.articles import ranked_cut


def extract_json_field(records: DataFrame, field: str = "content", line: str = "line") -> DataFrame:
    """``seq, value``: one field of each raw JSON line when it holds a
    non-empty string. Bad JSON, missing keys, nulls, non-strings and empty
    strings give no row."""
    v = R.parse_variant(F.col(line))
    value = R.json_string(v, "$." + field)
    return (
        records.select("seq", value.alias("value"))
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
    )


def _count_tokens(lines: DataFrame, tokens: Column, name: str) -> DataFrame:
    return lines.select(F.explode(tokens).alias(name)).groupBy(name).agg(
        F.count(F.lit(1)).alias("n")
    )


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Full frequency table of whitespace-separated words, case and
    punctuation kept."""
    return _count_tokens(lines, T.whitespace_tokens(col), "word")


def initial_letter_counts(
    lines: DataFrame, alphabet: str = T.ASCII_LETTERS, col: str = "value"
) -> DataFrame:
    """Words counted by their first (lower-cased) character, for characters in
    the alphabet; other words are dropped."""
    return _count_tokens(lines, T.initials(col, alphabet), "letter")


def article_initial_letter_counts(records: DataFrame, alphabet: str = T.CZECH_LETTERS) -> DataFrame:
    """Initial-letter counts over the content field of raw JSON lines."""
    return initial_letter_counts(extract_json_field(records, "content"), alphabet)


def top_words(
    lines: DataFrame, k: int = 20, ascii_display: bool = True, col: str = "value"
) -> DataFrame:
    """The ``k`` most frequent lower-cased words (letters, digits, underscore),
    ties by word. With ``ascii_display`` the labels lose their non-ASCII
    characters after the cut; emptied labels are dropped, the rest are not
    regrouped."""
    counts = _count_tokens(lines, T.word_tokens(col), "word")
    top = ranked_cut(counts, [F.desc("n"), F.asc("word")], k)
    label = T.ascii_only("word") if ascii_display else F.col("word")
    return top.select("rank", label.alias("label"), "n").where(F.col("label") != "")


def top_article_words(records: DataFrame, k: int = 20, ascii_display: bool = True) -> DataFrame:
    return top_words(extract_json_field(records, "content"), k, ascii_display)


def top_long_words(
    texts: DataFrame, min_len: int = 6, k: int = 20, col: str = "value"
) -> DataFrame:
    """The ``k`` most frequent lower-cased words of at least ``min_len`` code
    points, accents kept."""
    counts = (
        texts.select(F.explode(T.word_tokens(col)).alias("word"))
        .where(F.length("word") >= min_len)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ranked_cut(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


def counts_as_lines(counts: DataFrame, key: str = "word", n: str = "n", fmt: str = "tuple") -> DataFrame:
    """One text line per row: ``(key,n)`` for ``fmt='tuple'`` (keys with
    commas stay unchanged) or ``key n`` for ``fmt='space'``."""
    count = F.col(n).cast("string")
    if fmt == "space":
        line = F.concat(F.col(key), F.lit(" "), count)
    elif fmt == "tuple":
        line = F.concat(F.lit("("), F.col(key), F.lit(","), count, F.lit(")"))
    else:
        raise ValueError(f"unknown line format {fmt!r}")
    return counts.select(line.alias("line"))


def counts_grand_total(counts: DataFrame, n: str = "n") -> DataFrame:
    """Control total of a key/count table."""
    return counts.agg(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total"))
