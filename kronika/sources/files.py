"""File readers and writers: JSON lines, CSV and plain text.

Schemas are declared wherever they are known, so no extra pass infers them;
only the CSV reader for headed files with unknown columns infers types, as
its callers ask for. Writers create new folders or add files; none of them
deletes existing output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_jsonl(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One JSON object per line; with a schema the reader does no inference."""
    reader = spark.read.option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file or folder as a ``value`` column."""
    return spark.read.text(path)


def scan_csv_inferred(spark: SparkSession, path: str | list[str], null_value: str | None = None) -> DataFrame:
    """Headed CSV with inferred column types; ``null_value`` marks nulls."""
    reader = spark.read.option("header", True).option("inferSchema", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Headerless typed text split on ``sep``."""
    return spark.read.schema(schema).option("sep", sep).csv(path)


def sink_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """UTF-8 JSON lines into a new folder (``errorifexists``, the default) or
    added to an existing one (``append``)."""
    (
        df.write.mode(mode)
        .option("encoding", "UTF-8")
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .json(path)
    )


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",", null_value: str = "") -> None:
    """CSV with one header per part file; values are not trimmed."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def sink_text_rows(df: DataFrame, path: str, max_records_per_file: int = 0, mode: str = "errorifexists") -> None:
    """One line per row of a single string column; ``max_records_per_file``
    rolls to a new part file past that many lines."""
    writer = df.write.mode(mode).option("encoding", "UTF-8")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(path)
