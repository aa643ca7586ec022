"""File-merging jobs: yearly CSV files and per-worker partial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kronika.operators import io as IO
from kronika.operators import text as X
from kronika.sources import files
from kronika.sources.tables import run_folder

FLIGHT_FILE_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week", "crs_dep_time", "crs_arr_time",
    "unique_carrier", "crs_elapsed_time", "origin", "dest", "distance", "arr_delay",
]


def union_flight_files(
    spark: SparkSession, paths: list[str], out_dir: str | None = None, null_value: str = "NA"
) -> DataFrame:
    """Yearly flight CSV files merged by position under the first file's
    header, written as one CSV data set (header in every part file, nulls as
    ``null_value``) and returned as read back with the same schema."""
    merged = IO.union_csv_files(spark, paths, null_value=null_value)
    out = run_folder(spark, "merged_flights", parent=out_dir)
    files.sink_csv(merged, out, null_value=null_value)
    return (
        spark.read.schema(merged.schema).option("header", True).option("nullValue", null_value).csv(out)
    )


def merge_partial_counts(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """'letter count' part files summed by letter, in code-point order."""
    return IO.merge_partial_counts(spark, folder, glob).withColumnRenamed("key", "letter")


def counts_grand_total(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Sum of every partial count, the control total of a merge."""
    return X.counts_grand_total(IO.read_partial_counts(spark, folder, glob))
