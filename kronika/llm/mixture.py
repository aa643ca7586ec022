"""Mix document sources to target weights without repeating any too often.

Each source gets a share of the wanted total in proportion to its weight, but
at most ``max_epochs`` times its own size; what a full source cannot take goes
to the others by weight, until none is above its limit. A source whose target
is 1.3 times its size is taken once whole, and a seeded 30 % of its documents
a second time.

Everything is DataFrame operations. The only tables joined to the documents
have one row per source.

Defined cases: a null source is a source of its own; a null or empty text has
size 0 and is taken 0 words; a source without a positive weight gets nothing;
rows that agree in id and text are taken alike; an empty table gives an empty
result; further columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kronika.llm.keys import whole_row
from kronika.sources.tables import read_table, run_folder

WHITE_SPACE = r"[\x20\x09-\x0D]"

# Documents are dealt into this many slots by hash; a fractional repetition
# takes whole slots, so it misses its target by half a slot at most.
SLOTS = 4096


def word_count(text: str) -> Column:
    """Words of a text column; splitting is several times as fast as matching words."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
    return F.size(words).cast("long")


def fill_to_caps(sources: DataFrame, total: Column) -> DataFrame:
    """Targets of sources with ``size``, ``cap`` and ``weight`` that add up to
    ``total``, or to all caps if those are less.

    Sources fill at speeds given by their weights. In the order in which they
    reach their caps, a source is full if the caps up to its own, plus what
    the slower ones hold at that moment, are within the total; the others
    share the rest by weight."""
    filling = Window.orderBy(F.col("cap") / F.col("weight"))
    until = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    level = F.col("cap") / F.col("weight")
    return (
        sources.where("weight > 0")
        .withColumn("total", F.least(total, F.sum("cap").over(everything)))
        .withColumn("slower", F.sum("weight").over(everything) - F.sum("weight").over(until))
        .withColumn("full", F.sum("cap").over(until) + level * F.col("slower") <= F.col("total"))
        .withColumn("rest", F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(everything))
        .withColumn("open", F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.col("rest") * F.col("weight") / F.col("open"))),
        )
        .select("source", "size", "target")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 7
) -> DataFrame:
    """Each document as a struct ``row`` with its ``size`` in words, its
    ``source_size``, the source's ``target`` and ``repeats``, how often the mix
    takes it. ``weights`` has a row per source: ``source`` and ``weight``.

    What is found out about the sources is written first, so that Spark knows
    its size and broadcasts it instead of moving the documents by source."""
    sized = docs.select(
        whole_row(docs),
        "source",
        word_count("text").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(SLOTS)).cast("int").alias("slot"),
    )
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sizes = slots.groupBy("source").agg(F.sum("slot_size").alias("size"))
    weighted = sizes.join(weights.withColumnRenamed("source", "to"), F.col("source").eqNullSafe(F.col("to")))
    everything = Window.partitionBy()
    capped = weighted.select(
        "source", "size", (F.col("size") * F.lit(float(max_epochs))).alias("cap"), F.col("weight").cast("double"),
        (F.sum("size").over(everything) * F.lit(float(total_share))).alias("wanted"),
    )
    targets = fill_to_caps(capped, F.col("wanted")).withColumn(
        "whole", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    )
    part = targets.select(
        F.col("source").alias("to"), "target", "whole", (F.col("target") - F.col("whole") * F.col("size")).alias("part")
    )
    running = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A slot is taken once more if at least half of it is within the part.
    last = (
        slots.withColumn("middle", F.sum("slot_size").over(running) - F.col("slot_size") / 2)
        .join(part, F.col("source").eqNullSafe(F.col("to")))
        .groupBy("source")
        .agg(
            F.sum("slot_size").alias("source_size"),
            F.first("target").alias("target"),
            F.first("whole").alias("whole"),
            F.max(F.when((F.col("middle") <= F.col("part")) & (F.col("part") > 0), F.col("slot"))).alias("last_slot"),
        )
        .withColumnRenamed("source", "to")
    )
    spark = docs.sparkSession
    folder = run_folder(spark, "mixture")
    last.write.parquet(folder)
    last = spark.read.parquet(folder)
    again = (F.col("slot") <= F.coalesce("last_slot", F.lit(-1))).cast("int")
    return (
        sized.join(last, F.col("source").eqNullSafe(F.col("to")), "left")
        .withColumn("repeats", F.coalesce(F.col("whole") + again, F.lit(0)).cast("int"))
        .withColumn("target", F.coalesce("target", F.lit(0.0)))
        .withColumn("source_size", F.coalesce("source_size", F.lit(0)))
        .select("row", "size", "source_size", "target", "repeats")
    )


def weights_in_turn(docs: DataFrame, turn: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights dealt to the sources in code-point order, nulls last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(turn)
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*(F.lit(float(w)) for w in turn)), place + 1).alias("weight")
    )


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    mixed = mix_sources(docs, weights_in_turn(docs))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("repeats")))).select("row.*")


def corpus_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, weights_in_turn(docs))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
