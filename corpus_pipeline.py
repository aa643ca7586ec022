"""From raw documents to token files, one stage after the other.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps; the last one returns the index of the token files it wrote. Stages are
separated by Parquet tables in the shared checkpoint folder, so a lost executor
costs no more than work of the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kronika.llm.contamination import drop_contaminated
from kronika.llm.mixture import repeat_documents
from kronika.llm.simhash import drop_near_duplicates
from kronika.llm.token_files import documents_to_token_files
from kronika.llm.toxicity import drop_toxic
from kronika.sources.tables import read_table, run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return repeat_documents(docs)


def as_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return documents_to_token_files(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixture", mixed_by_source),
    ("token files", as_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        table = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(table)
        docs = spark.read.parquet(table)
    return docs
