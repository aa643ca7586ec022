"""Readers for the stored input tables and the scratch area jobs write to.

Inputs are Parquet tables named after what they hold (``article_records``,
``web_pages``, ``ratings`` ...) inside one folder. Reading goes through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan.

Jobs that write intermediate files, stream checkpoints or sinks put them below
the folder named by ``spark.checkpoint.dir``, which on a cluster is shared
storage that survives lost executors. Each run takes its own fresh subfolder.
Exports that supersede earlier ones are listed once they are complete, and
``latest_version`` names the newest.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of ``tables_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs "
            "can write checkpoints and intermediate tables"
        )
    return root


def run_folder(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """A new, unique folder name for one run of a job, below ``parent`` or
    else below the checkpoint root. Jobs write new versions there instead of
    replacing earlier output, so nothing a caller owns is ever deleted."""
    base = parent if parent else os.path.join(checkpoint_root(spark), "kronika")
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


def _versions(parent: str, purpose: str) -> str:
    """The list of complete versions of an export."""
    return os.path.join(parent, f"{purpose}-versions")


def finish_version(spark: SparkSession, folder: str) -> None:
    """List a ``run_folder`` as a complete version of its export. Each entry is
    a table of its own, so runs at the same time don't disturb each other."""
    parent, name = os.path.split(folder)
    listed = os.path.join(_versions(parent, name.rpartition("-")[0]), f"version={name}")
    spark.range(1).select(F.current_timestamp().alias("finished_at")).coalesce(1).write.parquet(listed)


def latest_version(spark: SparkSession, parent: str, purpose: str) -> str:
    """The folder of the newest complete version of an export below ``parent``."""
    listed = spark.read.schema("finished_at timestamp, version string").parquet(_versions(parent, purpose))
    newest = listed.orderBy(F.desc("finished_at"), "version").first()
    if newest is None:
        raise FileNotFoundError(f"no complete version of {purpose} below {parent}")
    return os.path.join(parent, newest.version)


def complete_versions(spark: SparkSession, parent: str, purpose: str) -> list[str]:
    """The folders of all complete versions of an export that grows by one folder a
    run; none before the first."""
    try:
        listed = spark.read.schema("finished_at timestamp, version string").parquet(_versions(parent, purpose))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [os.path.join(parent, row.version) for row in listed.select("version").orderBy("version").collect()]
