"""Paths and influence in the co-appearance graph.

A graph line is a node id followed by the ids it is linked to.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronika.operators.tabular import node_degrees
from kronika.sources.tables import run_folder

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _node(piece: Column) -> Column:
    return F.when(piece.rlike(WHOLE_NUMBER), piece.try_cast("bigint"))


def graph_links(graph_lines: DataFrame, col: str = "line") -> DataFrame:
    """``from_id, to_id`` for each further number on a line that starts with
    one, as often as it occurs; pieces are parted by runs of spaces."""
    pieces = F.split(F.trim(F.col(col)), " +", -1)
    start = graph_lines.select(_node(F.get(pieces, 0)).alias("from_id"), F.explode(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))).alias("piece"))
    return start.select("from_id", _node(F.col("piece")).alias("to_id")).where("from_id IS NOT NULL AND to_id IS NOT NULL")


def steps_from(links: DataFrame, start: DataFrame) -> DataFrame:
    """``node_id, steps``: the fewest links, followed in either direction, from
    the nodes of ``start`` to every node that can be reached.

    Nodes are found level by level. The neighbours of a level are new unless they
    are in it or in the level before, so no list of all visited nodes is joined.
    Each level is a table of its own: the plan doesn't grow, a lost executor
    repeats one level only, and Spark knows the size of a level before it joins it
    to the links."""
    spark = links.sparkSession
    folder = run_folder(spark, "steps")
    both = links.unionByName(links.select(F.col("to_id").alias("from_id"), F.col("from_id").alias("to_id")))
    both.where("from_id != to_id").distinct().write.parquet(os.path.join(folder, "links"))
    both = spark.read.parquet(os.path.join(folder, "links"))

    levels = os.path.join(folder, "levels")
    level = lambda steps: spark.read.schema("node_id bigint").parquet(os.path.join(levels, f"steps={steps}"))
    start.select("node_id").distinct().write.parquet(os.path.join(levels, "steps=0"))
    steps = 0
    while not level(steps).isEmpty():
        met = both.join(level(steps).withColumnRenamed("node_id", "from_id"), "from_id", "left_semi")
        known = level(steps) if steps == 0 else level(steps).unionByName(level(steps - 1))
        new = met.select(F.col("to_id").alias("node_id")).distinct().join(known, "node_id", "left_anti")
        steps += 1
        new.write.parquet(os.path.join(levels, f"steps={steps}"))
    return spark.read.schema("node_id bigint, steps int").parquet(levels)


def degrees_of_separation(graph_lines: DataFrame, names: DataFrame) -> DataFrame:
    """``node_id, name, steps`` of every node that can be reached from the most
    connected one; nodes without a name count too."""
    start = node_degrees(graph_lines).orderBy(F.desc("connections"), "node_id").limit(1)
    reached = steps_from(graph_links(graph_lines), start)
    return reached.join(names.select("node_id", "name"), "node_id", "left").select("node_id", "name", "steps")


def graph_nodes(graph_lines: DataFrame, col: str = "line") -> DataFrame:
    """``node_id`` of every number on a line that starts with one, once each."""
    pieces = F.split(F.trim(F.col(col)), " +", -1)
    used = graph_lines.where(_node(F.get(pieces, 0)).isNotNull())
    return used.select(F.explode(pieces).alias("piece")).select(_node(F.col("piece")).alias("node_id")).where("node_id IS NOT NULL").distinct()


def influence(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``node_id, score``: each node hands ``damping`` of its score to the nodes it
    links to, in equal parts, or to all nodes if it links to none; the rest of all
    scores is spread evenly. Scores sum to 1.

    Rounds go on until no score changes by more than ``tolerance`` of itself. What
    is then still missing shrinks by ``damping`` each round, so it is below
    ``tolerance / (1 - damping)``. Each round writes what every node receives, one
    row per node; the even part is the same number for all and isn't stored. A lost
    executor repeats one round only."""
    spark = links.sparkSession
    folder = run_folder(spark, "influence")
    table = lambda name: os.path.join(folder, name)
    distinct = links.where("from_id != to_id").distinct()
    distinct.write.parquet(table("links"))
    distinct = spark.read.parquet(table("links"))
    shares = distinct.groupBy("from_id").agg((1 / F.count("*")).alias("share"))
    nodes.join(shares.withColumnRenamed("from_id", "node_id"), "node_id", "left").write.parquet(table("nodes"))
    nodes = spark.read.parquet(table("nodes"))
    count = nodes.count()
    if not count:
        return nodes.select("node_id", F.lit(0.0).alias("score"))

    received = nodes.select("node_id", "share", F.lit(0.0).alias("received"))
    even, change, number = 1 / count, 1.0, 0
    while change > tolerance:
        score = even + damping * F.col("received")
        # Nodes hand on their score, and keep a row of their own with what they had.
        given = received.where("share IS NOT NULL").select(F.col("node_id").alias("from_id"), (score * F.col("share")).alias("given"))
        arriving = distinct.join(given, "from_id").select(F.col("to_id").alias("node_id"), "given")
        kept = received.select("node_id", F.lit(0.0).alias("given"), "share", score.alias("before"))
        rows = arriving.unionByName(kept, allowMissingColumns=True).groupBy("node_id")
        new = rows.agg(F.sum("given").alias("received"), F.max("share").alias("share"), F.max("before").alias("before"))
        new.write.parquet(table(f"round={number}"))
        received = spark.read.parquet(table(f"round={number}"))
        # Scores sum to 1: what no link carried belongs to nodes that link to none.
        even = (1 - damping * received.agg(F.sum("received")).first()[0]) / count
        score = even + damping * F.col("received")
        change = received.agg(F.max(F.abs(score / F.col("before") - 1))).first()[0]
        number += 1
    return received.select("node_id", (even + damping * F.col("received")).alias("score"))


def node_influence(graph_lines: DataFrame, names: DataFrame) -> DataFrame:
    """``node_id, name, score`` of every node; those without a name count too."""
    scores = influence(graph_nodes(graph_lines), graph_links(graph_lines))
    return scores.join(names.select("node_id", "name"), "node_id", "left").select("node_id", "name", "score")
