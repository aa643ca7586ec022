"""Benchmark text in training documents, found with suffix arrays.

Documents are searched in shards of a few megabytes. A shard's words are put
into a suffix array, in which every position of the benchmark is looked up by
binary search; the positions found are verbatim matches of at least ``run``
words, and matches that go on word by word are joined to the longest ones. A
shard holds whole documents, so nothing is shuffled.

The benchmark is sent to the tasks in blocks of bounded size. One block is the
usual case; with more, the documents are searched once for each and the finds
of a document are put together.

Defined cases: words are runs of ASCII letters, digits and characters beyond
ASCII, in lower case for A-Z; an item of fewer than ``run`` words matches as a
whole; items and documents whose text is null or has no words match nothing; an
item without an id is searched like any other, but not listed or counted by id;
items of equal text are all reported; rows of equal ids stay separate rows; an empty
benchmark or document table is fine; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kronika.llm.arrays import ALPHANUMERIC, LOWER, Texts, find_words, hash_spans, text_slices
from kronika.llm.keys import ROW_KEY, keyed_rows, with_row_key
from kronika.sources.tables import read_table, run_folder

RUN = 10
# Text of one benchmark block and of one shard.
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 6 << 20


def word_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by a 0 that no word has, and
    where each text starts."""
    texts = Texts(LOWER[texts.data], texts.offsets)
    words = find_words(texts, ALPHANUMERIC)
    first = words.first + np.arange(len(words.first))
    codes = np.zeros(first[-1], np.uint64)
    codes[np.arange(len(words.starts)) + words.rows()] = hash_spans(texts.data, words.starts, words.ends) | np.uint64(1)
    return codes, first


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the words that follow, at least ``depth`` of
    them. Each step sorts only suffixes that are still tied, by the rank of
    what comes after the words already compared."""
    n = len(codes)
    order = np.argsort(codes)
    new = np.ones(n, bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    rank = np.empty(n + 1, np.int64)
    rank[-1] = -1
    compared = 1
    while True:
        group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order] = group
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        tied = tied[codes[order[tied]] != 0]
        if compared >= depth or not len(tied):
            return order
        after = rank[np.minimum(order[tied] + compared, n)] + 1
        key = group[tied] * np.int64(n + 1) + after
        sorting = np.argsort(key)
        key = key[sorting]
        order[tied] = order[tied[sorting]]
        new[tied[1:]] = key[1:] != key[:-1]
        compared *= 2


@dataclass
class Benchmark:
    """Word codes of some items and the windows to look for: where each
    starts, how many words it has, and its item."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def benchmark_block(rows: list[tuple[str | None, str]], run: int) -> Benchmark:
    batch = pa.RecordBatch.from_arrays([pa.array([text for _, text in rows], pa.string())], ["text"])
    (_, texts), = text_slices([batch], max_bytes=1 << 40)
    codes, first = word_codes(texts)
    sizes = np.diff(first) - 1
    windows = np.where(sizes > 0, np.maximum(sizes - run + 1, 1), 0)
    items = np.repeat(np.arange(len(rows)), windows)
    starts = first[items] + np.arange(len(items)) - (np.cumsum(windows) - windows)[items]
    return Benchmark(codes, starts, np.minimum(sizes, run)[items], items, [None if i is None else str(i) for i, _ in rows])


def benchmark_blocks(benchmark: DataFrame, run: int) -> Iterator[Benchmark]:
    rows, held = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        rows.append((row.item_id, row.text))
        held += len(row.text)
        if held > BLOCK_BYTES:
            yield benchmark_block(rows, run)
            rows, held = [], 0
    if rows:
        yield benchmark_block(rows, run)


def look_up(codes: np.ndarray, order: np.ndarray, test: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of the windows as pairs (window, position in the shard).

    The suffixes that begin with a window's first words are a stretch of the
    suffix array; each further word narrows it by two binary searches."""
    low = np.zeros(len(test.starts), np.int64)
    high = np.full(len(test.starts), len(order), np.int64)
    live = np.arange(len(test.starts))
    for depth in range(int(test.lengths.max(initial=0))):
        live = live[(test.lengths[live] > depth)]
        word = test.codes[test.starts[live] + depth]

        def bound(inclusive: bool) -> np.ndarray:
            a, b = low[live].copy(), high[live].copy()
            while (a < b).any():
                middle = (a + b) // 2
                found = codes[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(codes) - 1)]
                right = ((found <= word) if inclusive else (found < word)) & (a < b)
                a, b = np.where(right, middle + 1, a), np.where(right | (a >= b), b, middle)
            return a

        low[live], high[live] = bound(False), bound(True)
        gone = low[live] >= high[live]
        high[live[gone]] = low[live[gone]]
        live = live[~gone]
    many = high - low
    window = np.repeat(np.arange(len(many)), many)
    place = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
    return window, order[place]


def join_matches(test: Benchmark, window: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, ...]:
    """Longest matches (item, start, end): windows that follow each other
    both in their item and in the document are one match."""
    diagonal = position - test.starts[window]
    sorting = np.lexsort((position, diagonal, test.items[window]))
    item, diagonal, start = test.items[window][sorting], diagonal[sorting], position[sorting]
    new = np.ones(len(start), bool)
    new[1:] = (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (start[1:] != start[:-1] + 1)
    last = np.append(np.flatnonzero(new)[1:], len(start)) - 1 if len(start) else np.zeros(0, np.int64)
    return item[new], start[new], start[last] + test.lengths[window][sorting][last]


FOUND = "n_words long, matches array<struct<start:long,until:long,item:string>>"


def searcher(test: Callable[[], Benchmark], run: int) -> Callable:
    kept = ["doc_id", *ROW_KEY]
    match = pa.struct([("start", pa.int64()), ("until", pa.int64()), ("item", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = test()
        for batch, texts in text_slices(batches, max_bytes=SHARD_BYTES):
            codes, first = word_codes(texts)
            item, start, end = join_matches(block, *look_up(codes, suffix_array(codes, run), block))
            row = np.searchsorted(first, start, "right") - 1
            sorting = np.argsort(row, kind="stable")
            row, item, start, end = row[sorting], item[sorting], start[sorting] - first[row[sorting]], end[sorting] - first[row[sorting]]
            matches = pa.StructArray.from_arrays(
                [pa.array(start), pa.array(end), pa.array([block.item_ids[i] for i in item], pa.string())], fields=list(match)
            )
            at = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(first) - 1), pa.ListArray.from_arrays(pa.array(at), matches)],
                [*kept, "n_words", "matches"],
            )

    return search


def covered(matches: Column) -> Column:
    """Words in any of the matches."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach"))

    def add(sofar: Column, m: Column) -> Column:
        more = F.greatest(m["until"] - F.greatest(m["start"], sofar["reach"]), F.lit(0))
        return F.struct((sofar["words"] + more).alias("words"), F.greatest(sofar["reach"], m["until"]).alias("reach"))

    return F.aggregate(F.array_sort(matches), start, add, lambda sofar: sofar["words"])


def find_matches(docs: DataFrame, benchmark: DataFrame, run: int = RUN) -> DataFrame:
    """Per document: ``doc_id``, its row key, ``n_words`` and ``matches``, the
    longest verbatim matches with benchmark items (first word, word after the
    last, item)."""
    context = docs.sparkSession.sparkContext
    keyed = with_row_key(docs.select("doc_id", "text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key1 long, key2 long, {FOUND}"
    blocks = [context.broadcast(b) for b in benchmark_blocks(benchmark, run)] or [context.broadcast(benchmark_block([("", "")], run))]
    found = [keyed.mapInArrow(searcher(lambda b=b: b.value, run), schema) for b in blocks]
    if len(found) == 1:
        return found[0]
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    together = union.groupBy("doc_id", *ROW_KEY, "n_words").agg(
        F.flatten(F.collect_list("matches")).alias("matches"), (F.count("*") / len(found)).cast("int").alias("copies")
    )
    return together.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("copy", "copies")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark match, columns unchanged.

    The keys of the others are written first: Spark then knows how many there
    are, and moves the texts only if the keys are too many to broadcast."""
    spark = docs.sparkSession
    folder = run_folder(spark, "contaminated")
    find_matches(docs, benchmark).where(F.size("matches") > 0).select(*ROW_KEY).distinct().write.parquet(folder)
    return keyed_rows(docs).join(spark.read.parquet(folder), ROW_KEY, "left_anti").select("row.*")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_compact(F.array_distinct("matches.item")))
    longest = F.array_max(F.transform("matches", lambda m: F.struct((m["until"] - m["start"]).alias("words"), m["start"].alias("at"))))
    return (
        found.withColumns({"n_hit": covered(F.col("matches")), "items": items, "longest": longest})
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
            F.col("longest.words").alias("longest_match"), F.col("longest.at").alias("longest_match_at"),
        )
    )
