"""Document quality by votes of the nearest labelled documents.

Texts are described by their byte trigrams, hashed and log-scaled, and put into
a latent space by the singular vectors of a labelled sample. The labelled
vectors, bounded by the sample size, go to every task. Each document is
compared with all of them by blocked cosine products, and its nearest
neighbours vote with their similarities as weights.

Defined cases: a null text counts as empty; a text under three bytes has no
trigrams, and what resembles nothing gets the share of good documents in the
sample; without labelled documents every score is 0.5; copies get equal scores;
documents whose label is null are not learned from; an empty table gives an
empty result; columns but ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kronika.llm.arrays import Texts, mix64, text_slices
from kronika.sources.tables import read_table

# Labelled documents in the index, at most.
SAMPLE = 4000
FEATURES = 2048
DIMENSIONS = 32
NEIGHBOURS = 15
# Rows of one block of products.
BLOCK = 512


def trigram_profile(texts: Texts) -> np.ndarray:
    """Log-scaled counts of hashed byte trigrams, as rows of length 1."""
    data = texts.data[:-8].astype(np.uint32)
    if len(data) > 2:
        grams = data[:-2] | data[1:-1] << 8 | data[2:] << 16
        row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(grams)]
        inside = np.arange(len(grams)) + 2 < texts.offsets[row + 1]
        bucket = (mix64(grams[inside].astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
        counts = np.bincount(row[inside] * FEATURES + bucket, minlength=len(texts) * FEATURES)
    else:
        counts = np.zeros(len(texts) * FEATURES)
    return unit_rows(np.log1p(counts.reshape(len(texts), FEATURES)).astype(np.float32))


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Axes and centre of the latent space, and the labelled unit vectors."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, profile: np.ndarray) -> np.ndarray:
        seen = profile.any(axis=1, keepdims=True)
        return unit_rows((profile - self.centre) @ self.axes) * seen

    def score(self, texts: Texts) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similar = self.project(trigram_profile(texts)) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(similar, nearest, axis=1), 0).astype(np.float64)
        total = weights.sum(axis=1)
        votes = (weights * self.labels[nearest]).sum(axis=1)
        return np.where(total > 0, votes / np.maximum(total, 1e-9), self.labels.mean())


def fit_neighbours(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Neighbours:
    """Index at most ``sample`` labelled documents, chosen by a hash of their
    ids. ``labels`` holds ``doc_id`` and ``quality`` (0 or 1)."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_rows=BLOCK):
            rows = [row.tobytes() for row in trigram_profile(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], ["quality", "profile"])

    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(sample)
    # The broadcast side has no more rows than the sample.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = sorted(texts.mapInArrow(profile, "quality int, profile binary").collect(), key=lambda r: (r.profile, r.quality))
    if not rows:
        return Neighbours(*(np.zeros(0) for _ in range(4)))
    x = np.stack([np.frombuffer(r.profile, np.float32) for r in rows])
    centre = x.mean(axis=0)
    values, axes = np.linalg.eigh((x - centre).T @ (x - centre))
    index = Neighbours(centre, axes[:, ::-1][:, :DIMENSIONS].copy(), np.zeros(0), np.array([r.quality for r in rows], float))
    index.vectors = index.project(x)
    return index


def score_quality(docs: DataFrame, index: Neighbours) -> DataFrame:
    """``doc_id`` and ``score``, the likelihood of good quality."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch, texts in text_slices(batches, max_rows=BLOCK):
            scores = np.clip(own.score(texts), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    shared = docs.sparkSession.sparkContext.broadcast(index)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def held_out(doc_id: str, folds: int = 5) -> Column:
    """One fold of the ids, never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; those of the held-out fold are not in the index."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    return score_quality(docs, fit_neighbours(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
