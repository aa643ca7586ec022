"""How the word use of each document source differs from its language and peers.

Within a language every source gives each kept term a share ``p`` of its words,
smoothed by one occurrence and counted in billionths. Two shares differ by
``(p - q)^2 / q``, cut to a whole number; the divergence of two sources is the sum
over all kept terms, also the ones that neither uses.

Most terms are missing from most sources, so the sum is not taken term by term.
The term-major index has one row per term with the sources that use it. For each
source of a slice of that index, every one of its terms scatters what it adds
into a dense accumulator with one cell per peer; no row is made for a pair of
postings. Cells start from the value they would have if no term were shared,
which follows from how often each share occurs in a source.

Defined cases: null text, language and source count as ''; a source without
terms takes part with the smoothed share; a language without kept terms has
divergence 0 between its sources; documents are counted as rows, whatever their
ids, so repeated rows count again; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kronika.llm.arrays import LOWER, find_words, text_slices
from kronika.sources.tables import read_table, run_folder

# Terms are runs of ASCII letters and of everything beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[0x41:0x5B] = LETTERS[0x61:0x7B] = LETTERS[0x80:] = True

COUNTS = "lang string, source string, term string, n bigint, docs bigint"
SHARED = "lang string, source string, item string, value bigint"


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term in a source and
    the documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = find_words(texts, LETTERS)
            if not len(words.starts):
                continue
            # The letters alone, without what lies between words, are the data of a string array.
            inside = texts.data[:-8][LETTERS[texts.data[:-8]]]
            ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
            spelled = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(LOWER[inside]))
            coded = spelled.dictionary_encode()
            n_terms = len(coded.dictionary)
            in_row, n = np.unique(words.rows() * n_terms + coded.indices.to_numpy(), return_counts=True)
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            keys, place = np.unique(group[in_row // n_terms] * n_terms + in_row % n_terms, return_inverse=True)
            group, term = keys // n_terms, keys % n_terms
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(group // len(source.dictionary))),
                    source.dictionary.take(pa.array(group % len(source.dictionary))),
                    coded.dictionary.take(pa.array(term)).cast(pa.string()),
                    pa.array(np.bincount(place, n).astype(np.int64)),
                    pa.array(np.bincount(place)),
                ],
                ["lang", "source", "term", "n", "docs"],
            )

    counted = docs.select("text", "lang", "source").mapInArrow(count, COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, words: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` occurrences, in billionths."""
    part = (n + 1).cast("decimal(19,0)") * F.lit(1_000_000_000)
    return F.call_function("div", part, F.greatest(words + terms, F.lit(1)).cast("decimal(19,0)")) + 1


def difference(p: Column | np.ndarray, q: Column | np.ndarray) -> Column | np.ndarray:
    """(p - q)^2 / q as a whole number."""
    squared = (p - q) * (p - q)
    if isinstance(squared, np.ndarray):
        return squared // q
    return F.call_function("div", squared, q)


def shared_terms(index: DataFrame) -> DataFrame:
    """``lang, source, item, value``: what the terms that two sources share
    change in their divergence. ``index`` has a row per term with its
    ``postings``: ``source``, the share ``p`` and ``none``, the share of a
    term that the source lacks."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings = batch.column("postings")
            length = np.diff(postings.offsets.to_numpy())
            cells = postings.flatten()
            p, none = (cells.field(c).to_numpy() for c in ("p", "none"))
            source = cells.field("source").dictionary_encode()
            lang = batch.column("lang").dictionary_encode()
            row = np.repeat(np.arange(len(length)), length)
            first = np.concatenate([[0], np.cumsum(length)])
            in_lang = lang.indices.to_numpy()[row]
            peer = source.indices.to_numpy()
            by_group = np.lexsort((peer, in_lang))
            borders = np.flatnonzero(np.diff(in_lang[by_group]) | np.diff(peer[by_group])) + 1
            for own in np.split(by_group, borders) if len(by_group) else ():
                # All postings of all terms of this source, term by term.
                many = length[row[own]]
                mine = np.repeat(own, many)
                other = np.arange(len(mine)) - np.repeat(np.cumsum(many) - many, many) + first[row[mine]]
                change = (
                    difference(p[mine], p[other]) - difference(p[mine], none[other])
                    - difference(none[mine], p[other]) + difference(none[mine], none[other])
                )
                cell = np.zeros(len(source.dictionary), np.int64)
                np.add.at(cell, peer[other], change)
                met = np.flatnonzero(cell)
                met = met[met != peer[own[0]]]
                names = [lang.dictionary[int(in_lang[own[0]])].as_py(), source.dictionary[int(peer[own[0]])].as_py()]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([name] * len(met), pa.string()) for name in names), source.dictionary.take(pa.array(met)), pa.array(cell[met])],
                    ["lang", "source", "item", "value"],
                )

    return index.select("lang", "postings").mapInArrow(scatter, SHARED)


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``. In part ``pair`` the items are
    the other sources of the language, in part ``term`` the terms that the source
    uses more than its language does, at most ``top_terms`` of them."""
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    term = Window.partitionBy("lang", "term")
    kept = (
        term_counts(docs)
        .withColumns({"docs": F.sum("docs").over(term), "in_lang": F.sum("n").over(term)})
        .where(F.col("docs") >= min_docs)
        .drop("docs")
    )
    folder = run_folder(spark, "divergence")
    kept.write.parquet(folder + "/counts")
    kept = spark.read.parquet(folder + "/counts")

    # One row per source, with the words and terms of its language.
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.count("*").alias("own_terms"))
    langs = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_words"), F.count("*").alias("terms")
    )
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0).withColumn("none", share(F.lit(0), F.col("words"), F.col("terms")))
    groups.write.parquet(folder + "/sources")
    groups = spark.read.parquet(folder + "/sources")

    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("words"), F.col("terms")))
    q = share(F.col("in_lang"), F.col("lang_words"), F.col("terms"))
    telling = shares.withColumn("q", q).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value")
    )

    index = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("postings"))
    # What the terms of one source add to its divergence from each peer that
    # lacks them, and to that of the peer from it.
    peers = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("peer_none"), F.col("own_terms").alias("peer_terms"))
    other = F.col("source") != F.col("item")
    often = shares.groupBy("lang", "source", "p", "none").agg(F.count("*").alias("times"))
    unshared = often.join(peers, "lang").where(other).groupBy("lang", "source", "item").agg(
        F.sum(F.col("times") * difference(F.col("p"), F.col("peer_none"))).alias("there"),
        F.sum(F.col("times") * difference(F.col("peer_none"), F.col("p"))).alias("back"),
    )
    neither = (F.col("terms") - F.col("own_terms") - F.col("peer_terms")) * difference(F.col("none"), F.col("peer_none"))
    pairs = (
        groups.join(peers, "lang").where(other).select("lang", "source", "item", neither.alias("value"))
        .unionByName(unshared.select("lang", "source", "item", F.col("there").alias("value")))
        .unionByName(unshared.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))
        .unionByName(shared_terms(index))
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return top.unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of every source of the stored documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
