"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint bit is set if it is set in more than half the hashes of the
document's word shingles. Fingerprints within ``radius`` differing bits are
linked, and linked ones form components.

Links are found exactly. Cut into ``radius + shared`` blocks, two such
fingerprints agree in at least ``shared`` blocks, so each fingerprint goes into
one bucket for every choice of that many blocks. A bucket is compared in
bit-sliced form: bit planes hold one bit of 64 fingerprints per machine word,
differences are added up by carry-save counters made of bitwise operations,
and a word of 64 candidates is abandoned once all of them are beyond the
radius. Buckets report a tree of links instead of all pairs, and a large bucket
is cut into tiles that pair up its parts.

Defined cases: fewer words than a shingle make one shingle of all words; null,
empty and blank texts have fingerprint 0 and are linked like any others; a
component is named by its smallest id that is not null; rows of equal ids stay
separate rows; an empty table gives an empty result; further columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kronika.llm.arrays import text_slices
from kronika.llm.keys import ROW_KEY, join_by_group, keyed_rows, with_row_key
from kronika.sources.tables import read_table, run_folder

BITS = 64
SEED = 42
# Fingerprints compared at once: small buckets are put together up to the
# first number, larger ones are cut into tiles of about the second.
LANES = 512
TILE = 4096
# Buckets are keyed by more blocks once they would hold more than this on average.
CROWDED = 8192

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, the row's key and ``fingerprint`` as a signed integer."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kept = ["doc_id", *ROW_KEY]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in texts.row_bytes()], np.uint64)
            columns = [*(batch.column(c) for c in kept), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "fingerprint"])

    return with_row_key(docs.select("doc_id", "text")).mapInArrow(
        run, f"doc_id {id_type}, key1 long, key2 long, fingerprint long"
    )


def bucket_masks(radius: int, n: int) -> list[int]:
    """The bits that key each set of buckets, for ``n`` fingerprints."""
    shared = 1
    while n >> (shared * BITS // (radius + shared)) > CROWDED:
        shared += 1
    blocks = radius + shared
    edges = [i * BITS // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, shared)]


def close_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i < j of fingerprints within the radius, some queries at a time."""
    n = len(prints)
    words = -(-n // 64)
    bits = np.zeros((words * 64, BITS), np.uint8)
    bits[:n] = np.unpackbits(prints.astype("<u8")[:, None].view(np.uint8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    fills = np.where(bits[:n].T, _ALL, np.uint64(0))
    counters = radius.bit_length()
    own = np.arange(n)
    # Lanes up to the query's own and those beyond the end are out from the start.
    spare = _ALL << np.uint64(n % 64) if n % 64 else np.uint64(0)
    for first in range(0, n, max(1, (1 << 16) // words)):
        queries = own[first : first + max(1, (1 << 16) // words)]
        query, word = np.nonzero(np.arange(words) >= (queries // 64)[:, None])
        query = queries[query]
        out = np.where(word == query // 64, (np.uint64(2) << (query % 64).astype(np.uint64)) - np.uint64(1), np.uint64(0))
        out[(word == query // 64) & (query % 64 == 63)] = _ALL
        out[word == words - 1] |= spare
        count = [np.zeros(len(query), np.uint64) for _ in range(counters)]
        for bit in range(BITS):
            carry = planes[bit, word] ^ fills[bit, query]
            for c in count:
                both = c & carry
                c ^= carry
                carry = both
            out |= carry
            if bit % 8 == 7 and bit > radius:
                above, equal = np.zeros_like(out), np.full_like(out, _ALL)
                for k in reversed(range(counters)):
                    if radius >> k & 1:
                        equal &= count[k]
                    else:
                        above |= equal & count[k]
                        equal &= ~count[k]
                out |= above
                live = out != _ALL
                if not live.all():
                    query, word, out = query[live], word[live], out[live]
                    count = [c[live] for c in count]
        if len(query):
            near = np.unpackbits((~out).astype("<u8")[:, None].view(np.uint8), axis=1, bitorder="little")
            at, lane = np.nonzero(near)
            yield query[at], word[at] * 64 + lane


def link_tree(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within the radius."""
    prints = np.unique(prints)
    root = np.arange(len(prints))
    for a, b in close_pairs(prints, radius):
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low < high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints, enough to join all
    that are within the radius of each other."""
    masks = bucket_masks(radius, prints.count())
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("set"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    keyed = prints.select("fingerprint", F.explode(keys).alias("bucket")).select("fingerprint", "bucket.*")
    large = keyed.groupBy("set", "bits").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts")).where("parts > 1")
    # A fingerprint of part p meets every part q in the tile of both.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.least(q, part) * F.col("parts") + F.greatest(q, part)
    )
    tiled = (
        keyed.join(large, ["set", "bits"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("set", "bits", F.explode(tiles).alias("tile"), "fingerprint")
        .repartition("set", "bits", "tile")
        .sortWithinPartitions("set", "bits", "tile")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(values: np.ndarray) -> pa.RecordBatch:
            a, b = link_tree(values.view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        rest = np.zeros((4, 0), np.int64)
        for batch in batches:
            rest = np.concatenate([rest, np.stack([np.asarray(batch.column(i)).astype(np.int64) for i in range(4)])], axis=1)
            borders = np.flatnonzero((rest[:3, 1:] != rest[:3, :-1]).any(axis=0)) + 1
            done = 0
            while len(borders) and borders[-1] - done >= LANES:
                end = int(borders[np.searchsorted(borders, done + LANES)])
                yield links(rest[3, done:end])
                done = end
            rest = rest[:, done:]
        yield links(rest[3])

    return tiled.mapInArrow(compare, "a long, b long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all
    nodes but the roots. Each step ties every node's larger, then its smaller
    neighbours to the least one around, until only stars are left; the links
    of each step are a table in the shared folder."""
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    seen = None

    def stored(step: int, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    step = 0
    now = stored(step, links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return now
        seen = state
        around = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = around.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            join_by_group(around, least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = join_by_group(larger, least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        step += 1
        now = stored(step, smaller.unionByName(least.withColumnRenamed("least", "root")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Per document: ``doc_id``, its row key, ``fingerprint``, ``component_id``
    and ``stays``, true for the one document that stands for its component."""
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")
    fingerprint_documents(docs, shingle).write.parquet(folder)
    prints = spark.read.parquet(folder)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)).alias("first")
    distinct = prints.groupBy("fingerprint").agg(first)
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    named = join_by_group(rooted, heads, "root").select("fingerprint", "head")
    is_head = (F.col("key1") == F.col("head.key1")) & (F.col("key2") == F.col("head.key2"))
    return prints.join(named, "fingerprint").select(
        "doc_id", *ROW_KEY, "fingerprint", F.col("head.doc_id").alias("component_id"), is_head.alias("stays")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without all but one of each component, columns unchanged."""
    heads = near_duplicates(docs).where("stays").select(*ROW_KEY).distinct()
    return keyed_rows(docs).join(heads, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY).select("row.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
