"""Jobs that merge files: positional CSV union and partial count merging.

Both replace single-machine file utilities with Spark reads, so the merge
runs where the files are and never funnels data through one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_csv_files(spark: SparkSession, paths: list[str], null_value: str | None = None) -> DataFrame:
    """All rows of headed CSV files, named and typed by the first file's
    header and filled by position; duplicates kept.

    The first file alone fixes the schema (one inference pass over it); every
    file is then read with that schema, so a later file whose header names
    its columns differently still lines up by position.
    """
    first = spark.read.option("header", True).option("inferSchema", True)
    if null_value is not None:
        first = first.option("nullValue", null_value)
    schema = first.csv(paths[0]).schema
    reader = spark.read.schema(schema).option("header", True).option("enforceSchema", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(list(paths))


def read_partial_counts(spark: SparkSession, folder: str, glob: str = "*.txt", sep: str = " ") -> DataFrame:
    """``key, n`` rows of the ``key count`` lines in the part files under
    ``folder`` (searched recursively) whose names match ``glob``. A double
    quote is a character like any other."""
    return (
        spark.read.schema("key string, n long")
        .option("sep", sep)
        .option("quote", "")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .csv(folder)
    )


def merge_partial_counts(spark: SparkSession, folder: str, glob: str = "*.txt", sep: str = " ") -> DataFrame:
    """Partial counts summed by key and ordered by key (code points)."""
    parts = read_partial_counts(spark, folder, glob, sep)
    return (
        parts.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .orderBy("key")
    )
