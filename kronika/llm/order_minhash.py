"""Document fingerprints that notice edits: order min-hash.

The elements of a text are its pairs of neighbouring words (with marks for its
start and end), numbered by occurrence so that repeats count. A run of more than
``LONG`` bytes without white space, as in languages that write none, counts as one
word per character. Each of
``SKETCHES`` hash functions picks the ``2`` elements with the least values; the
picked ones are put in text order and hashed as a tuple. Two texts agree in an
entry only if they share the elements in the same order, so the share of equal
entries falls with the edit distance and not only with the words exchanged.

Defined cases: a null text counts as empty; texts without words agree with each
other in everything and with no others; equal texts have equal fingerprints;
documents follow each other by descending id, nulls last, equal ids by a hash
of their texts; a single document follows itself; an empty table gives an empty
result; columns but ``doc_id`` (a number) and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kronika.llm.arrays import NOT_SPACE, Texts, Words, find_words, hash_spans, mix64, text_slices
from kronika.sources.tables import read_table

SKETCHES = 64
CHUNK_CHARS = 2_000_000
# Bytes of a word beyond which its characters count singly.
LONG = 40
# Bytes of text in one stretch of documents.
STRETCH = 32 << 20
_FACTORS = mix64(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
_PLACE = np.uint64(0xFFFFFFFF)
_EDGE = np.uint64(0x5851F42D4C957F2D)
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)


def find_units(texts: Texts) -> Words:
    """The words of all texts, long ones as single characters."""
    words = find_words(texts, NOT_SPACE)
    sizes = words.ends - words.starts
    long = np.flatnonzero(sizes > LONG)
    if not len(long):
        return words
    inside = np.repeat(words.starts[long] - np.cumsum(sizes[long]) + sizes[long], sizes[long]) + np.arange(sizes[long].sum())
    # All bytes of a character but the first are 0x80 to 0xBF.
    inside = inside[(texts.data[inside] & 0xC0) != 0x80]
    starts = np.union1d(words.starts, inside)
    word = np.searchsorted(words.starts, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], words.ends[-1]), words.ends[word])
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def word_pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the occurrence-numbered word pairs of all texts, and where
    each text's pairs start."""
    words = find_units(texts)
    sizes = np.diff(words.first)
    sizes = np.where(sizes > 0, sizes + 1, 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    # Word i of a text is the right half of pair i and the left half of pair i + 1.
    right = np.arange(len(words.starts)) + first[words.rows()] - words.first[words.rows()]
    hashes = hash_spans(texts.data, words.starts, words.ends)
    left_word, right_word = np.full(len(row), _EDGE), np.full(len(row), _EDGE)
    right_word[right] = hashes
    left_word[right + 1] = hashes
    pairs = mix64(mix64(left_word) + right_word)
    sorting = np.argsort(mix64(pairs ^ mix64(row.astype(np.uint64))), kind="stable")
    same = np.zeros(len(row), bool)
    same[1:] = (pairs[sorting[1:]] == pairs[sorting[:-1]]) & (row[sorting[1:]] == row[sorting[:-1]])
    number = np.arange(len(row))
    number -= np.maximum.accumulate(np.where(same, 0, number))
    occurrence = np.empty(len(row), np.uint64)
    occurrence[sorting] = number
    return mix64(pairs + occurrence), first


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of ``SKETCHES`` 16-bit entries per text."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    out = []
    for _, part in text_slices([batch]):
        elements, first = word_pairs(part)
        full = np.flatnonzero(np.diff(first))
        entries = np.zeros((len(part), SKETCHES), np.uint16)
        starts = first[full]
        place = (np.arange(len(elements)) - np.repeat(starts, np.diff(first)[full])).astype(np.uint64)
        for i, factor in enumerate(_FACTORS if len(full) else ()):
            values = (elements * factor) & ~_PLACE | place
            one = starts + (np.minimum.reduceat(values, starts) & _PLACE).astype(np.int64)
            values[one] = _MOST
            two = starts + (np.minimum.reduceat(values, starts) & _PLACE).astype(np.int64)
            pair = mix64(elements[np.minimum(one, two)]) + elements[np.maximum(one, two)]
            # 0 is for texts without words.
            entries[full, i] = mix64(pair) % np.uint64(65535) + np.uint64(1)
        out.append(entries)
    return np.concatenate(out) if out else np.zeros((0, SKETCHES), np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).mean(axis=1)


def edited(text: str, other: str) -> str:
    """The text with its last half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def in_turn(docs: DataFrame) -> DataFrame:
    """Documents in stretches of descending ids. A stretch ends with a guest,
    the first document of the next one, so that each document is followed by
    its neighbour; the last stretch ends with the very first document."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stretches = max(spark.sparkContext.defaultParallelism, -(-size // STRETCH))
    shares = [i / stretches for i in range(1, stretches)] or [0.5]
    borders = np.unique(np.array(texts.agg(F.percentile_approx("doc_id", shares)).first()[0] or [], float))

    @F.pandas_udf("int")
    def stretch_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), len(borders) + 1, len(borders) - np.searchsorted(borders, ids.fillna(0))))

    placed = texts.select(stretch_of("doc_id").alias("stretch"), "doc_id", "text", F.xxhash64("text").alias("tie"))
    # One row per stretch: its first document, which is also the guest of the one before.
    order = F.struct(F.coalesce(-F.col("doc_id"), F.lit(0)).alias("down"), "tie", "doc_id")
    heads = [(r.stretch, r.head) for r in placed.groupBy("stretch").agg(F.min(order).alias("head")).orderBy("stretch").collect()]
    guests = spark.createDataFrame(
        [(heads[i - 1][0], stretch, head.tie) for i, (stretch, head) in enumerate(heads)], "host int, stretch int, tie long"
    )
    as_guest = placed.join(F.broadcast(guests), ["stretch", "tie"]).select(
        F.col("host").alias("stretch"), "doc_id", "text", "tie", F.lit(True).alias("guest")
    )
    return (
        placed.withColumn("guest", F.lit(False)).unionByName(as_guest)
        .repartitionById(len(borders) + 2, F.col("stretch"))  # hashed, several would share a task
        .sortWithinPartitions("stretch", "guest", F.col("doc_id").desc_nulls_last(), "tie")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited form, and how much the
    first is like the second and like the next document's."""
    fields = pa.schema(
        [
            ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
            ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ]
    )

    def describe(rows: list[tuple]) -> pa.RecordBatch:
        """Results of the rows that are no guests; each is followed by its neighbour."""
        own = [i for i, row in enumerate(rows[:-1]) if not row[1]]
        changed = [edited(rows[i][3], rows[i + 1][3]) for i in own]
        prints, changed_prints = fingerprints([row[3] for row in rows]), fingerprints(changed)
        mine, following = prints[own], prints[[i + 1 for i in own]]
        columns = [
            [rows[i][2] for i in own],
            [len(rows[i][3]) for i in own],
            [hashlib.sha256(text.encode()).hexdigest() for text in changed],
            [p.tobytes().hex() for p in mine],
            [p.tobytes().hex() for p in changed_prints],
            likeness(mine, changed_prints),
            likeness(mine, following),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("stretch", "guest", "doc_id", "text"))):
                if row[1] and rows and rows[-1][1] and rows[-1][0] == row[0]:
                    continue  # copies of the guest
                rows.append(row)
                chars += len(row[3])
                if chars > CHUNK_CHARS and len(rows) > 1:
                    yield describe(rows)
                    rows, chars = rows[-1:], len(row[3])
        if len(rows) > 1:
            yield describe(rows)

    return in_turn(docs.withColumn("doc_id", F.col("doc_id").cast("long"))).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprint_documents(read_table(spark, tables_dir, "documents"))
