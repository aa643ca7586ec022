"""Keys for rows whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["key1", "key2"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a 128-bit digest of id and text. Rows that share it are copies in
    every respect that the operators look at."""
    return docs.withColumns({k: F.xxhash64(F.lit(i), "doc_id", "text") for i, k in enumerate(ROW_KEY)})


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct ``row``, so that names an operator adds can't
    clash with theirs; ``select("row.*")`` gives them back."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``row`` and the row key only."""
    return docs.select(whole_row(docs), *(F.xxhash64(F.lit(i), "doc_id", "text").alias(k) for i, k in enumerate(ROW_KEY)))


def join_by_group(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows with an aggregate that has one row per ``key``.

    The aggregate is already dealt by its key, and then Spark cannot split the
    partition of a hot key. Wrapped in a struct the key is another expression,
    so both sides are dealt for the join and large partitions can be split."""
    wrapped = rows.withColumn("_group", F.struct(key))
    return wrapped.join(groups.withColumn("_group", F.struct(key)).drop(key), "_group").drop("_group")
