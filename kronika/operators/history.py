"""Versions of archived pages and the time in which each was current.

One address may have most of all fetches, so rows are not gathered by address.
They are dealt into ranges of one order over all addresses, and what a range must
know of earlier ones is one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kronika.operators.feed import global_lag

ORDER = ("url", "fetched_at", "page_id")
TEXT = ["title", "time", "content", "images", "tags"]


def running_count(rows: DataFrame, group: str, order: tuple[str, ...], flag: str, out: str) -> DataFrame:
    """Add how many rows of the same ``group`` have the ``flag``, from its first row
    in ``order`` up to and with each row; ``order`` begins with the group."""
    # Sampled ranges differ between evaluations, so the checkpoint fixes them.
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range", group).orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    # Only the first group of a range can have rows in earlier ones.
    first = ranged.groupBy("_range").agg(F.min(group).alias(group))
    counts = ranged.groupBy("_range", group).agg(F.count_if(flag).alias("_flagged"))
    last = ranged.groupBy("_range").agg(F.max(group).alias(group))
    edges = counts.join(first.unionByName(last).distinct(), ["_range", group])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = edges.select("_range", group, F.coalesce(F.sum("_flagged").over(earlier), F.lit(0)).alias("_before"))
    # Two rows per range at most.
    joined = ranged.withColumn(out, F.count_if(flag).over(within)).join(F.broadcast(before), ["_range", group], "left")
    return joined.withColumn(out, F.col(out) + F.coalesce("_before", F.lit(0))).drop("_range", "_before")


def page_versions(visits: DataFrame) -> DataFrame:
    """``url, version, page_id, disc, fetches, valid_from, valid_to`` from visits
    (``url, fetched_at, page_id, state, disc``), where ``state`` is a digest of what
    was found, or null if the page was gone.

    Visits in a row with one state are one version. It ends with the next visit that
    finds another state or nothing; what comes back later is a new version."""
    visit = F.struct("url", "state").alias("visit")
    seen = global_lag(visits.select(*ORDER, "state", "disc", visit), ORDER, "visit", "before")
    was_there = F.coalesce((F.col("before.url") == F.col("url")) & F.col("before.state").isNotNull(), F.lit(False))
    changed = ~was_there | (F.col("before.state") != F.col("state"))
    marked = seen.select(
        *ORDER, "state", "disc",
        (F.col("state").isNotNull() & changed).alias("starts"),
        (was_there & (F.col("state").isNull() | changed)).alias("ends"),
    )
    numbered = running_count(marked, "url", ORDER, "starts", "version")
    # A visit that ends a version and starts one counts for both.
    found = F.when(F.col("state").isNotNull(), F.struct("version", F.lit(False).alias("end")))
    ended = F.when(F.col("ends"), F.struct((F.col("version") - F.col("starts").cast("int")).alias("version"), F.lit(True).alias("end")))
    parts = numbered.withColumn("part", F.explode(F.array_compact(F.array(found, ended))))
    fetch = F.when(~F.col("part.end"), F.struct("fetched_at", "page_id", "disc"))
    versions = parts.groupBy("url", F.col("part.version").cast("int").alias("version")).agg(
        F.min(fetch).alias("first"), F.max(fetch).alias("last"), F.count(fetch).alias("fetches"),
        F.min(F.when(F.col("part.end"), F.col("fetched_at"))).alias("valid_to"),
    )
    return versions.select(
        "url", "version", "first.page_id", "last.disc", "fetches", F.col("first.fetched_at").alias("valid_from"), "valid_to"
    )
