"""Validation, normalization and first-wins deduplication of article records.

Input is a table of raw JSON lines with an explicit input order ``seq``
(``article_records``: ``seq, source_file, line``). Input order decides which of
several records with one title survives, so it is carried as data rather than
inferred from partition layout.

Deduplication never gathers one title's rows into one task: the row with
the smallest ``seq`` per title comes from a ``min_by`` aggregate, which Spark
combines on the map side, so a hot title reaches the shuffle as one row per
map task. The lines are parsed once; the whole row travels in the aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronika.functions import records as R

CLEAN_COLUMNS = ["seq", "title", "time", "content", "images", "disc", "tags"]


def parse_article_lines(
    records: DataFrame, line: str = "line", carry: tuple[str, ...] = ()
) -> DataFrame:
    """Typed view of raw lines: ``seq``, the six fields where their JSON types
    are right (null otherwise), the raw time text and ``valid``. Columns named
    in ``carry`` pass through unchanged after ``seq``."""
    v = R.parse_variant(F.col(line))
    parsed = records.select("seq", *carry, v.alias("_v"))
    v = F.col("_v")
    typed = parsed.select(
        "seq",
        *carry,
        R.is_object(v).alias("_object"),
        R.json_string(v, "$.title").alias("title"),
        R.json_string(v, "$.time").alias("time_text"),
        R.json_string(v, "$.content").alias("content"),
        R.json_integer(v, "$.images").alias("images"),
        R.json_integer(v, "$.disc").alias("disc"),
        R.json_string_array(v, "$.tags").alias("tags"),
    )
    complete = F.col("_object")
    for c in ["title", "time_text", "content", "images", "disc", "tags"]:
        complete = complete & F.col(c).isNotNull()
    valid = complete & F.coalesce(R.is_article_time(F.col("time_text")), F.lit(False))
    return typed.select(
        "seq",
        *carry,
        F.when(F.col("_object"), F.col("title")).alias("title"),
        "time_text",
        "content",
        "images",
        "disc",
        "tags",
        valid.alias("valid"),
    )


def validate_article_records(records: DataFrame) -> DataFrame:
    """``seq, valid``: whether each raw line is a well-typed article record
    with a valid timestamp. Bad lines are flagged, never fatal."""
    return parse_article_lines(records).select("seq", "valid")


def _normalized(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return parsed.filter("valid").select(
        "seq",
        *carry,
        F.lower("title").alias("title"),
        R.wall_clock("time_text").alias("time"),
        F.lower("content").alias("content"),
        "images",
        "disc",
        F.transform("tags", lambda t: F.lower(t)).alias("tags"),
    )


def normalize_articles(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid records lower-cased (title, content, each tag) with the offset
    dropped from the time without converting the clock."""
    return _normalized(parse_article_lines(records, carry=carry), carry)


def first_per_key(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Rows of ``df`` that have the smallest ``order`` value of their ``key``
    (rows with a null key are dropped).

    ``order`` must be unique. The aggregate is combined on the map side, so a
    key holding a third of all rows reaches the shuffle as one row per map
    task; the input is computed once. Every column has an aggregate of its own,
    so those that a query doesn't use are never shuffled.
    """
    rest = [c for c in df.columns if c != key]
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.min_by(c, order).alias(c) for c in rest])
    return firsts.select(*df.columns)


def dedup_articles_keep_first(normalized: DataFrame, key: str = "title") -> DataFrame:
    """Keep the record with the smallest ``seq`` for each exact ``key``."""
    return first_per_key(normalized, key)


def clean_article_records(
    records: DataFrame, carry: tuple[str, ...] = (), measures: dict[str, Column] | None = None
) -> DataFrame:
    """Raw lines to clean articles: validate, normalize, then keep the first
    record of each lower-cased title. Invalid rows never displace valid ones.
    ``measures`` are further columns, taken from the normalized records before
    deduplication: a report that needs only them shuffles no texts."""
    cleaned = dedup_articles_keep_first(normalize_articles(records, carry).withColumns(measures or {}))
    return cleaned.select("seq", *carry, *CLEAN_COLUMNS[1:], *(measures or {}))


def duplicate_title_report(records: DataFrame) -> DataFrame:
    """Every raw record whose exact title already appeared at a smaller seq,
    among lines that are JSON objects with a string title (valid or not)."""
    return duplicates_from_parsed(parse_article_lines(records).select("seq", "title", "time_text"))


def duplicates_from_parsed(parsed: DataFrame) -> DataFrame:
    """The duplicate report from parsed lines (``seq, title, time_text``): the
    first seq per title is a partially aggregated minimum, and every other
    titled row is kept by an anti-join on the unique seq, so a hot title is
    never gathered into one task."""
    titled = parsed.where(F.col("title").isNotNull())
    firsts = (
        titled.groupBy("title").agg(F.min("seq").alias("seq")).select("seq")
    )
    return titled.join(firsts, on="seq", how="left_anti").select(
        "seq", "title", F.col("time_text").alias("time")
    )


def cleaning_report(records: DataFrame) -> DataFrame:
    """One row of counts and shares for a cleaning run over raw lines."""
    return report_from_parsed(parse_article_lines(records).select("seq", "title", "valid"))


def report_from_parsed(parsed: DataFrame) -> DataFrame:
    """The cleaning report from parsed lines (``seq, title, valid``).

    Raw duplicates are the titled rows beyond the first of each title, so the
    whole report is one aggregation over the parsed lines together with the
    rows of the clean titles; the deduplicated titles are recounted rather
    than assumed unique, so the report checks the deduplication it describes.
    Callers that checkpoint ``parsed`` parse each line once.
    """
    raw = parsed.select(
        F.lit(True).alias("_raw"),
        F.col("title").alias("raw_title"),
        "valid",
        F.lit(None).cast("string").alias("out_title"),
    )
    kept = first_per_key(
        parsed.where("valid").select("seq", F.lower("title").alias("title")), "title"
    )
    clean = kept.select(
        F.lit(False).alias("_raw"),
        F.lit(None).cast("string").alias("raw_title"),
        F.lit(False).alias("valid"),
        F.col("title").alias("out_title"),
    )
    both = raw.unionByName(clean)
    agg = both.agg(
        F.count_if("_raw").alias("input_rows"),
        (F.count("raw_title") - F.count_distinct("raw_title")).alias("raw_duplicates"),
        F.count_if("valid").alias("valid_rows"),
        F.count("out_title").alias("output_rows"),
        (F.count("out_title") - F.count_distinct("out_title")).alias("remaining_duplicates"),
    )
    share = F.try_divide(F.col("valid_rows").cast("double"), F.col("input_rows").cast("double"))
    return agg.select(
        F.col("input_rows").cast("bigint"),
        F.col("raw_duplicates").cast("bigint"),
        F.col("valid_rows").cast("bigint"),
        F.col("output_rows").cast("bigint"),
        F.col("remaining_duplicates").cast("bigint"),
        F.when(F.col("input_rows") > 0, share).alias("valid_share"),
        F.when(F.col("input_rows") > 0, 1.0 - share).alias("invalid_share"),
    )
