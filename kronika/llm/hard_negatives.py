"""Hard negatives for training embeddings: other-label rows that score nearly as
high as an anchor's best same-label rows.

Scores are exact inner products of whole-number components. Several rows are
compared at once: their components, shifted so that none is negative, are laid
side by side in the bits of one wide integer, and one multiplication per
component of the anchor serves them all; the fields of the sum are their scores.
The wide integers have 53 bits, the most that double-precision matrix products
keep exact.

Anchors go to the tasks in blocks of bounded size. A task goes through its rows
once per block and keeps the best rows of each anchor, so what it returns depends
on the number of anchors and not on that of rows.

Defined cases: rows with a null id or label, a null vector, or a null or
non-finite component take no part; a missing component of a shorter vector is 0;
of rows that share an id one, with the smallest label, is an anchor, and none of
them is a positive of it, but all may be chosen for others; sums beyond 53 bits
are exact too, but slow, and scores are limited to the range of a long; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kronika.sources.tables import run_folder

# Bytes of the anchors that are sent to the tasks at once.
ANCHOR_BYTES = 16 << 20
# Scores that a task computes at once.
CELLS = 1 << 20
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

CHOICE = "slot int, score bigint, vec_id bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass
class Vectors:
    """Rows with whole-number components, one per line of ``parts``."""

    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.parts[rows])


def usable_vectors(batch: pa.RecordBatch | pa.Table, scale: float) -> Vectors:
    """The rows of ``vec_id, label, vector`` that take part."""
    ids, labels, vectors = (
        c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (batch.column(n) for n in ("vec_id", "label", "vector"))
    )
    length = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(pc.list_flatten(vectors).cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    place = np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)
    parts = np.zeros((len(length), max(length.max(initial=0), 1)))
    parts[np.repeat(np.arange(len(length)), length), place] = np.floor(values * scale)
    whole = pc.and_(pc.and_(ids.is_valid(), labels.is_valid()), vectors.is_valid()).to_numpy(zero_copy_only=False)
    whole &= np.isfinite(parts).all(axis=1)
    numbers = (pc.fill_null(c, 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in (ids, labels))
    return Vectors(*(n[whole] for n in numbers), parts[whole])


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every row."""
    common = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :common], rows[:, :common]
    shift = max(0.0, -rows.min(initial=0))
    shifted = rows + shift
    weight = np.abs(anchors).sum(axis=1).max(initial=0)
    # A field holds any sum and its sign.
    width = int(weight * shifted.max(initial=0)).bit_length() + 1
    if width > 53:
        whole = np.frompyfunc(int, 1, 1)
        return np.clip(whole(anchors) @ whole(rows).T, LEAST, MOST).astype(np.int64)
    fields = 53 // width
    shifted = np.concatenate([shifted, np.zeros((-len(rows) % fields, common))])
    wide = sum(shifted[i::fields] * 2.0 ** (width * i) for i in range(fields))
    sums = anchors @ wide.T
    scores = np.empty((len(anchors), len(shifted)))
    for i in range(fields):
        above = np.rint(sums * 2.0**-width)
        scores[:, i::fields] = sums - above * 2.0**width
        sums = above
    return (scores[:, : len(rows)] - shift * anchors.sum(axis=1, keepdims=True)).astype(np.int64)


class Shortlist:
    """The ``k`` best rows of each slot: high scores first, then small ids."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.least = np.full(slots, LEAST)
        self.slot, self.score, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(pair) for pair in ((self.slot, slot), (self.score, score), (self.ids, ids)))
        order = np.lexsort((ids, ~score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        order, slot = order[rank < self.k], slot[rank < self.k]
        self.slot, self.score, self.ids = slot, score[order], ids[order]
        full = rank[rank < self.k] == self.k - 1
        self.least[slot[full]] = self.score[full]


@dataclass
class Search:
    """For each anchor, ``low`` and ``high`` hold the limits of its slots, one
    per column; rows of the same or of another label are looked for."""

    anchors: Vectors
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int

    def add(self, rows: Vectors, found: Shortlist) -> None:
        scores = packed_scores(self.anchors.parts, rows.parts)
        fits = (self.anchors.labels[:, None] == rows.labels) == self.same_label
        if self.same_label:
            fits &= self.anchors.ids[:, None] != rows.ids
        least = found.least.reshape(self.low.shape)
        slots, picked = [], []
        for i in range(self.low.shape[1]):
            at = np.nonzero(fits & (scores >= np.maximum(self.low, least)[:, i, None]) & (scores <= self.high[:, i, None]))
            slots.append(at[0] * self.low.shape[1] + i)
            picked.append(at)
        anchor, row = np.concatenate(picked, axis=1)
        found.offer(np.concatenate(slots), scores[anchor, row], rows.ids[row])


def best_rows(rows: DataFrame, search: Search, scale: float) -> DataFrame:
    """``slot, score, vec_id, rank``: the best rows of every slot. There are as
    many tasks as ``spark.default.parallelism`` says or else the cluster has cores."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        found = Shortlist(wanted.low.size, wanted.k)
        step = max(1, CELLS // len(wanted.anchors.ids))
        for batch in batches:
            usable = usable_vectors(batch, scale)
            for at in range(0, len(usable.ids), step):
                wanted.add(usable.take(slice(at, at + step)), found)
        columns = [pa.array(found.slot.astype(np.int32)), pa.array(found.score), pa.array(found.ids)]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "score", "vec_id"])

    context = rows.sparkSession.sparkContext
    shared = context.broadcast(search)
    chosen = rows.coalesce(context.defaultParallelism).mapInArrow(choose, CHOICE)
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.k)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: float = 256.0
) -> DataFrame:
    """For each row of ``vec_id, label, vector`` that meets ``anchor`` and each of
    its best ``positives`` other rows of the same label: the best ``negatives``
    rows of another label whose score is within ``band`` percent of the
    positive's."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")
    queries = rows.where(anchor & F.col("label").isNotNull() & F.col("vector").isNotNull())
    count, length = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = -(-count * max(length or 0, 1) * 8 // ANCHOR_BYTES)
    folder = run_folder(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(os.path.join(folder, "block=none"))
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        # Bounded by ANCHOR_BYTES.
        anchors = usable_vectors(own.toArrow(), scale)
        anchors = anchors.take(np.lexsort((*anchors.parts.T[::-1], anchors.labels, anchors.ids)))
        anchors = anchors.take(np.unique(anchors.ids, return_index=True)[1])
        if not len(anchors.ids):
            continue
        shape = (len(anchors.ids), 1)
        search = Search(anchors, np.full(shape, LEAST), np.full(shape, MOST), True, positives)
        found = best_rows(rows, search, scale).collect()
        low, high = np.full((len(anchors.ids), positives), MOST), np.full((len(anchors.ids), positives), LEAST)
        slots = []
        for r in found:
            low[r.slot, r.rank - 1], high[r.slot, r.rank - 1] = -(-band[0] * r.score // 100), band[1] * r.score // 100
            slots.append((r.slot * positives + r.rank - 1, int(anchors.ids[r.slot]), r.vec_id, r.score))
        near = best_rows(rows, Search(anchors, low, high, False, negatives), scale)
        pairs = spark.createDataFrame(slots, "slot int, anchor_id bigint, positive_id bigint, positive_score bigint")
        # At most as many rows as the block has anchors, times ``positives``.
        near.join(F.broadcast(pairs), "slot").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(os.path.join(folder, f"block={block}"))
    return spark.read.schema(RESULT).parquet(folder).select(*(c.split()[0] for c in RESULT.split(", ")))
