"""Results of a stream kept as tables that stay small and can be read at any time.

Every micro-batch adds a table with what it changes. Once ten of them are there
they are folded into one, ten of those into the next, and so on. After a million
batches a reader opens at most a few dozen tables, which it finds by their
numbers, without listing folders; and a row is written again only once per
level.

What folding means is up to the caller: adding up counts, keeping the newest
row per key. It must give the same result whichever tables are folded first.

Nothing is replaced. A table has a folder of its own for each attempt to write
it, and counts once its ``complete`` entry names one of them, so a batch that is
repeated after a failure adds nothing twice and readers never see half of one.
"""

from __future__ import annotations

import os
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of one level that make one of the next.
FOLD = 10

Fold = Callable[[DataFrame], DataFrame]


def _table(path: str, level: int, number: int) -> str:
    return os.path.join(path, f"level-{level}", str(number))


def _written(spark: SparkSession, table: str) -> str | None:
    """The folder with a table's rows, None if it is not complete."""
    try:
        entry = spark.read.schema("attempt string").parquet(os.path.join(table, "complete")).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return os.path.join(table, entry.attempt) if entry else None


def _write(rows: DataFrame, table: str, csv: dict | None = None) -> None:
    spark = rows.sparkSession
    if _written(spark, table):
        return
    attempt = uuid.uuid4().hex
    writer = rows.write.format("parquet") if csv is None else rows.write.format("csv").options(**csv)
    writer.save(os.path.join(table, attempt))
    entry = spark.range(1).select(F.lit(attempt).alias("attempt")).coalesce(1)
    entry.write.mode("append").parquet(os.path.join(table, "complete"))


def add_batch(rows: DataFrame, path: str, batch_id: int, fold: Fold = lambda rows: rows) -> None:
    """Add what micro-batch ``batch_id`` changes, and fold what is due."""
    _write(rows, _table(path, 0, batch_id))
    level, number = 0, batch_id
    while number % FOLD == FOLD - 1:
        parts = [_written(rows.sparkSession, _table(path, level, i)) for i in range(number - FOLD + 1, number + 1)]
        level, number = level + 1, number // FOLD
        _write(fold(rows.sparkSession.read.schema(rows.schema).parquet(*parts)), _table(path, level, number))


def add_files(rows: DataFrame, path: str, batch_id: int, csv: dict) -> None:
    """Add the rows of a micro-batch as delimited files for others to read. They
    stay as they are."""
    _write(rows, _table(path, 0, batch_id), csv)


def add_newest(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch that is the whole result by itself."""
    _write(rows, _table(path, 0, batch_id))


def read_newest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``add_newest`` added last."""
    batches = count_batches(spark, path)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_written(spark, _table(path, 0, batches - 1)))


def count_batches(spark: SparkSession, path: str) -> int:
    """Complete batches so far, found with a few looks whatever their number."""
    missing = lambda i: _written(spark, _table(path, 0, i)) is None
    end = 1
    while not missing(end - 1):
        end *= 2
    return bisect_left(range(end), True, lo=end // 2, key=missing)


def folded_tables(spark: SparkSession, path: str, batches: int | None = None) -> list[str]:
    """The fewest complete tables that hold the first ``batches`` (all complete
    ones, if None)."""
    end = count_batches(spark, path) if batches is None else batches
    found, at = [], 0
    while at < end:
        level = 0
        while at % FOLD ** (level + 1) == 0 and at + FOLD ** (level + 1) <= end:
            level += 1
        # A table that is being folded right now is not complete; its parts are.
        while (table := _written(spark, _table(path, level, at // FOLD**level))) is None:
            level -= 1
        found.append(table)
        at += FOLD**level
    return found


def read_folded(spark: SparkSession, path: str, schema: str, fold: Fold = lambda rows: rows, batches: int | None = None) -> DataFrame:
    """All rows of the first ``batches`` as one table, folded."""
    tables = folded_tables(spark, path, batches)
    return fold(spark.read.schema(schema).parquet(*tables) if tables else spark.createDataFrame([], schema))
