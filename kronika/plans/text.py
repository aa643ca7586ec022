"""Batch jobs over lines of text (``text_lines``)."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession

from kronika.operators import text as X
from kronika.sources import files
from kronika.sources.tables import read_table, run_folder


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").select("value")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.word_count(_lines(spark, tables_dir))


def initial_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.initial_letter_counts(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.top_words(_lines(spark, tables_dir))


def write_word_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_lines_per_file: int = 100_000
) -> DataFrame:
    """The word table as '(word,count)' UTF-8 lines in part files under a
    folder named for the current hour, rolling to a new part file past
    ``max_lines_per_file`` lines. Returns the lines as written."""
    out = run_folder(spark, "word_counts", parent=out_dir)
    dated = os.path.join(out, datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d--%H"))
    files.sink_text_rows(X.counts_as_lines(word_count(spark, tables_dir)), dated, max_lines_per_file)
    return spark.read.text(dated).withColumnRenamed("value", "line")


# ------------------------------------------ expected results in DuckDB SQL

_WS = r"[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+"
_WORD = r"[\p{L}\p{N}_]+"

WORD_COUNT_SQL = f"""
WITH w AS (SELECT unnest(regexp_extract_all(value, '{_WS}')) AS word FROM text_lines)
SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word"""
INITIAL_LETTER_COUNTS_SQL = f"""
WITH w AS (SELECT unnest(regexp_extract_all(lower(value), '{_WS}')) AS word FROM text_lines)
SELECT substr(word, 1, 1) AS letter, count(*)::BIGINT AS n FROM w
WHERE contains('abcdefghijklmnopqrstuvwxyz', substr(word, 1, 1)) GROUP BY 1"""
TOP_WORDS_SQL = f"""
WITH w AS (SELECT unnest(regexp_extract_all(lower(value), '{_WORD}')) AS word FROM text_lines),
c AS (SELECT word, count(*)::BIGINT AS n FROM w GROUP BY word),
r AS (SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM c)
SELECT rank, regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS label, n FROM r
WHERE rank <= 20 AND regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') <> ''"""
