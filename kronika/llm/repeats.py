"""Remove passages that repeat across or within documents.

A word goes if it lies in any run of ``window`` words that also starts at
another place of the corpus. Such runs are the deep internal nodes of a suffix
tree over all documents: suffixes below a node of depth ``window`` or more share
their first ``window`` words. The tree is built in parts that fit in memory:

1. A suffix is sorted by a prefix of variable length, up to the end of the
   least-hashed ``ANCHOR`` words among its first ``window``. Equal windows have
   equal anchors, and neighbouring suffixes mostly share theirs, so they travel
   as one segment. Suffixes with an anchor that occurs once are leaves and go
   no further.
2. Each group of segments with one anchor is a subtree, held as its sorted
   suffixes: neighbours that agree in ``window`` words hang below one deep node.
3. A group beyond ``GROUP`` segments is dealt to several subtrees. Their leaves
   are then told apart by the whole window, the longest prefix: a leaf is a
   repeat after all if any other subtree of the group has its window. Each
   subtree reports a window once, so these groups stay small too.

Defined cases: words are runs of anything but ASCII white space, kept unchanged
and joined by one space; null, empty and shorter texts have no window and keep
all words; windows are judged on the input and may overlap; copies of a row
repeat each other; an empty table gives an empty result; columns but ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from kronika.llm.arrays import NOT_SPACE, Texts, find_words, hash_runs, hash_spans, text_slices
from kronika.llm.keys import ROW_KEY, join_by_group, with_row_key
from kronika.sources.tables import read_table

WINDOW = 35
ANCHOR = 5
GROUP = 2048
_PLACE = np.uint64(0xFFFFFFFF)


def anchored_runs(texts: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: the anchor's hash, the
    row, the first window's word and the number of windows."""
    words = find_words(texts, NOT_SPACE)
    anchors = hash_runs(hash_spans(texts.data, words.starts, words.ends), ANCHOR)
    least = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
    wide, seen = window - ANCHOR + 1, 1
    while seen < wide and len(least):  # the minimum of twice as many, then of exactly ``wide``
        step = min(seen, wide - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    ends = words.first[1:]
    row = words.rows()[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + window <= ends[row])
    place = (least[start] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else np.zeros(0, np.int64)
    row = row[start[new]]
    return anchors[place[new]], row, start[new] - words.first[row], np.diff(np.append(new, len(place)))


def find_runs(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            anchor, row, start, windows = anchored_runs(texts, window)
            keys = [batch.column(k).take(pa.array(row)) for k in ROW_KEY]
            numbers = [pa.array(anchor.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*keys, *numbers], [*ROW_KEY, "anchor", "start", "windows"])

    return docs.select(*ROW_KEY, "text").mapInArrow(run, "key1 long, key2 long, anchor long, start int, windows int")


SEGMENT = "key1 long, key2 long, anchor long, part int, parts int, start int, windows int, words binary"


def cut_segments(window: int, group: int):
    """Tasks that turn texts with their ``runs`` into segments of words, in
    subtrees of about ``group`` segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            runs = batch.column("runs")
            counts = np.asarray(runs.value_lengths())
            row = np.repeat(np.arange(len(texts)), counts)
            fields = runs.flatten()
            anchor, start, windows, copies = (np.asarray(fields.field(i)) for i in range(4))
            parts = -(-copies // group)
            keys = [np.asarray(batch.column(k))[row] for k in ROW_KEY]
            part = (keys[0].view(np.uint64) + start.astype(np.uint64)) % parts.astype(np.uint64)
            words = [text.split() for text in texts.row_bytes()]
            cut = [b" ".join(words[r][s : s + n + window - 1]) for r, s, n in zip(row.tolist(), start.tolist(), windows.tolist())]
            columns = [*keys, anchor, part.astype(np.int32), parts.astype(np.int32), start, windows]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(cut, pa.binary())],
                [*ROW_KEY, "anchor", "part", "parts", "start", "windows", "words"],
            )

    return run


def deep_suffixes(segments: list[tuple[int, bytes]], window: int) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """The suffixes of some segments (windows, words) in order, put together
    where they share their first ``window`` words: those words, and the
    (segment, word) places where they start."""
    suffixes = []
    for i, (windows, words) in enumerate(segments):
        starts = list(accumulate((len(word) + 1 for word in words.split(b" ")), initial=0))
        suffixes += [(words[starts[j] : starts[j + window] - 1], i, j) for j in range(windows)]
    suffixes.sort()
    for head, below in groupby(suffixes, lambda s: s[0]):
        yield head, [(i, j) for _, i, j in below]


REPEAT = "key1 long, key2 long, start int, windows int, leaf1 long, leaf2 long, state int"
# States of reported windows: a repeat, a leaf that may be one, and word to
# other subtrees of the group that the window is in this one.
SURE, LEAF, WITNESS = 0, 1, 2


def search_subtrees(window: int):
    """Tasks that read segments sorted by anchor and part and report repeats."""
    names = [f.split()[0] for f in REPEAT.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]

    def digest(words: bytes) -> tuple[int, int]:
        whole = xxh3_128_intdigest(words)
        return (whole >> 64) - (1 << 63), (whole & ((1 << 64) - 1)) - (1 << 63)

    def search(rows: list[tuple]) -> Iterator[tuple]:
        divided = rows[0][4] > 1
        repeated = [[] for _ in rows]
        for words, places in deep_suffixes([(r[6], r[7]) for r in rows], window):
            if len(places) > 1:
                for i, j in places:
                    repeated[i].append(j)
            if divided:
                i, j = places[0]
                state = WITNESS if len(places) > 1 else LEAF
                yield (rows[i][0], rows[i][1], rows[i][5] + j, 1, *digest(words), state)
        for row, found in zip(rows, repeated):
            found.sort()
            first = 0
            for k in range(1, len(found) + 1):
                if k == len(found) or found[k] != found[k - 1] + 1:
                    start = row[5] + found[first]
                    yield (row[0], row[1], start, k - first, row[0], row[1] ^ start, SURE)
                    first = k

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for _, group in groupby(rows, lambda row: row[2:4]):
            out += search(list(group))
            if len(out) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return run


def repeated_windows(docs: DataFrame, window: int, group: int) -> DataFrame:
    """Per row key of ``docs`` (which has it) the ``repeats``: first word and
    number of neighbouring windows that occur elsewhere too."""
    runs = find_runs(docs, window)
    copies = runs.groupBy("anchor").agg(F.count("*").alias("copies")).where("copies > 1")
    of_document = join_by_group(runs, copies, "anchor").groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("anchor", "start", "windows", "copies")).alias("runs")
    )
    subtrees = (
        docs.join(of_document, ROW_KEY)
        .mapInArrow(cut_segments(window, group), SEGMENT)
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(search_subtrees(window), REPEAT)
    )
    elsewhere = F.count("*").over(Window.partitionBy("leaf1", "leaf2"))
    found = subtrees.withColumn("subtrees", elsewhere).where(f"state = {SURE} OR state = {LEAF} AND subtrees > 1")
    return found.groupBy(*ROW_KEY).agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and the ``text``
    that is left."""
    keyed = with_row_key(docs.select("doc_id", "text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            sizes, removed, left = [], [], []
            for text, repeats in zip(texts.row_bytes(), batch.column("repeats").to_pylist()):
                words = text.split()
                kept, done = [], 0
                for start, windows in sorted((r["start"], r["windows"]) for r in repeats or ()):
                    kept += words[done:start]
                    done = max(done, start + windows + window - 1)
                kept += words[done:]
                sizes.append(len(words))
                removed.append(len(words) - len(kept))
                left.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return keyed.join(repeated_windows(keyed, window, group), ROW_KEY, "left").mapInArrow(
        run, f"doc_id {id_type}, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as a digest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
