"""Severity of toxic language by cumulative-link ordinal regression.

The model reads sparse features of a text: its lower-case words and their first
4 to 7 bytes, so that inflected forms of a term share a feature. One weight per
feature is shared by all thresholds: P(grade <= k) = logistic(threshold_k -
score). The outcome is the expected grade.

A text is as severe as its most severe passage. Passages have a bounded number
of words, overlap by half and cover the whole text, so chance features do not
add up with its length. Learning and scoring see the same values: the logarithm
of how often a feature is in the passage.

The features and weights are learned from a bounded sample of labelled
documents. Labels that only say toxic or not are spread over grades, in three
equal parts, by the feature values of a toxic document's most telling passage. Such
grades have no truth outside the model; severities then only order the documents.

Defined cases: a null or empty text has no features, so it is as severe as the
base rate says; copies get equal scores; without labelled toxic and clean
documents, or without a telling feature, every severity is 0; documents whose
label is null are not learned from; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kronika.llm.arrays import ALPHANUMERIC, LOWER, Texts, find_words, hash_spans, text_slices
from kronika.sources.tables import read_table

# Labelled documents of each kind that the model is fitted on, at most.
SAMPLE = 2000
PREFIXES = (4, 5, 6, 7)
# A feature is tried if it is in this many documents. It is kept if its share of
# toxic ones is so large that chance would give less than one such feature among
# all that are tried.
MIN_DOCUMENTS = 4
GRADES = 4
# Words of half a passage.
HALF_PASSAGE = 100
# How often the weights are learned anew from the passages they find most severe.
ROUNDS = 4


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes, one column for the whole word and one for each prefix
    (0 if the word is not longer), and the row of each word."""
    data = LOWER[texts.data]
    words = find_words(texts, ALPHANUMERIC)
    columns = [hash_spans(data, words.starts, words.ends)]
    for n in PREFIXES:
        longer = words.ends - words.starts > n
        hashes = np.zeros(len(longer), np.uint64)
        hashes[longer] = hash_spans(data, words.starts[longer], words.starts[longer] + n) ^ np.uint64(n)
        columns.append(hashes)
    return np.stack(columns, axis=1), words.rows()


@dataclass
class SeverityModel:
    """Sorted feature hashes with their weights, and the thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def occurrences(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How often each known feature is in each passage: (passage, feature,
        value), and where each row's passages start."""
        hashes, rows = word_features(texts)
        sizes = np.bincount(rows, minlength=len(texts))
        passages = np.maximum(-(-sizes // HALF_PASSAGE) - 1, 1)
        first = np.concatenate([[0], np.cumsum(passages)])
        if not len(self.features):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(0), first
        top = np.uint64(48)
        maybe = np.zeros(1 << 16, bool)
        maybe[self.features >> top] = True
        word, column = np.nonzero(maybe[hashes >> top])
        found = hashes[word, column]
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        known = self.features[at] == found
        word, at = word[known], at[known]
        row = rows[word]
        half = (word - (np.cumsum(sizes) - sizes)[row]) // HALF_PASSAGE
        # Half i of a text is the first part of passage i and the second of passage i - 1.
        later, earlier = np.minimum(half, passages[row] - 1), np.maximum(half - 1, 0)
        twice = np.flatnonzero(later != earlier)
        passage = first[np.append(row, row[twice])] + np.append(later, earlier[twice])
        pairs, counts = np.unique(passage * len(self.features) + np.append(at, at[twice]), return_counts=True)
        return pairs // len(self.features), pairs % len(self.features), np.log1p(counts), first

    def exceed(self, texts: Texts) -> np.ndarray:
        """Per row the probabilities of a grade of at least 1, 2, ..."""
        if not len(self.features):
            return np.zeros((len(texts), GRADES - 1))
        passage, feature, value, first = self.occurrences(texts)
        score = np.maximum.reduceat(np.bincount(passage, self.weights[feature] * value, first[-1]), first[:-1])
        return logistic(score[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_cumulative_link(
    x: np.ndarray, grade: np.ndarray, share: np.ndarray, penalty: float = 1e-5, steps: int = 800, rate: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest penalized likelihood, by Adam.
    ``share`` weighs the rows. Thresholds after the first are kept in order by
    learning the logarithms of their distances."""
    levels = int(grade.max())
    share = share / share.sum()
    at = np.concatenate([np.zeros(x.shape[1]), [2.0], np.zeros(levels - 1)])
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        weights, gaps = at[: x.shape[1]], np.exp(at[x.shape[1] + 1 :])
        thresholds = at[x.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)])
        below = logistic(np.concatenate([[-np.inf], thresholds, [np.inf]]) - (x @ weights.astype(x.dtype))[:, None])
        rows = np.arange(len(grade))
        upper, lower = below[rows, grade + 1], below[rows, grade]
        likelihood = np.maximum(upper - lower, 1e-12)
        by_threshold = np.zeros((len(grade), levels + 2))
        by_threshold[rows, grade + 1] += upper * (1 - upper) / likelihood
        by_threshold[rows, grade] -= lower * (1 - lower) / likelihood
        by_threshold = share @ by_threshold[:, 1:-1]
        rising = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([(share * (upper + lower - 1)).astype(x.dtype) @ x - penalty * weights, rising[:1], rising[1:] * gaps])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        at = at + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return at[: x.shape[1]], at[x.shape[1]] + np.concatenate([[0.0], np.cumsum(np.exp(at[x.shape[1] + 1 :]))])


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Texts and labels of at most ``size`` toxic and as many clean documents,
    chosen by a hash of their ids."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(by_hash).limit(size).unionByName(
        known.where("toxic = 0").orderBy(by_hash).limit(size)
    )
    # At most twice the sample size of ids and labels.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def telling_features(chosen: DataFrame) -> np.ndarray:
    """Sorted hashes of all features that more of the toxic texts have than chance
    explains. They are counted by Spark; only the telling ones are collected."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            hashes, rows = word_features(texts)
            borders = np.searchsorted(rows, np.arange(len(texts) + 1))
            own = [np.unique(hashes[a:b]) for a, b in zip(borders, borders[1:])]
            own = [h[h != 0] for h in own]
            toxic = np.repeat(batch.column("toxic").to_numpy(), [len(h) for h in own])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own).view(np.int64)), pa.array(toxic)], ["feature", "toxic"])

    texts, toxic = chosen.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == texts:
        return np.zeros(0, np.uint64)
    rate = toxic / texts
    counts = chosen.mapInArrow(features, "feature long, toxic int").groupBy("feature").agg(
        F.count("*").alias("documents"), F.avg("toxic").alias("share")
    )
    tried = counts.where(F.col("documents") >= MIN_DOCUMENTS).checkpoint(eager=True)
    # Chernoff's bound: chance gives so large a share with a probability of at most exp(-surprise).
    share = F.col("share")
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    surprise = F.col("documents") * (share * F.log(share / rate) + clean)
    found = tried.where((share > rate) & (surprise > float(np.log(max(2, tried.count()))))).select("feature").collect()
    return np.sort(np.array([r.feature for r in found], np.int64).view(np.uint64))


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    # Copies would make the chance words of one text look telling.
    chosen = labelled_sample(docs, labels, sample).groupBy("text").agg(F.max("toxic").alias("toxic"))
    kept = telling_features(chosen)
    known = SeverityModel(kept, np.ones(len(kept)), np.zeros(GRADES - 1))
    if not len(kept):
        return known

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            passage, feature, value, first = known.occurrences(texts)
            borders = np.searchsorted(passage, first)
            found = np.stack([passage - np.repeat(first[:-1], np.diff(borders)), feature, value], axis=1).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic"),
                    pa.array(np.diff(first)),
                    pa.array([found[a:b].tobytes() for a, b in zip(borders, borders[1:])], pa.binary()),
                ],
                ["toxic", "passages", "features"],
            )

    rows = chosen.mapInArrow(passages, "toxic int, passages long, features binary").collect()
    rows.sort(key=lambda r: (r.toxic, r.passages, r.features))
    toxic = np.array([r.toxic for r in rows], bool)
    first = np.concatenate([[0], np.cumsum([r.passages for r in rows])])
    own = [np.frombuffer(r.features, np.float32).reshape(-1, 3) for r in rows]
    passage, feature, value = np.concatenate(own).T
    passage = np.repeat(first[:-1], [len(p) for p in own]) + passage.astype(np.int64)
    feature = feature.astype(np.int64)

    def most_severe(weights: np.ndarray) -> np.ndarray:
        """The feature values of the most severe passage of each document."""
        score = np.bincount(passage, weights[feature] * value, first[-1])
        document = np.repeat(np.arange(len(rows)), np.diff(first))
        worst = np.lexsort((-score, document))[first[:-1]]
        place = np.full(first[-1], -1)
        place[worst] = np.arange(len(rows))
        inside = place[passage] >= 0
        x = np.zeros((len(rows), len(kept)), np.float32)
        x[place[passage[inside]], feature[inside]] = value[inside]
        return x

    x = most_severe(known.weights)
    # Severity of toxic documents: thirds by how much of their passage is telling.
    many = x[toxic].sum(axis=1)
    grade = np.zeros(len(rows), np.int64)
    grade[toxic] = 1 + np.argsort(np.argsort(many, kind="stable"), kind="stable") * (GRADES - 1) // toxic.sum()
    if grade.max() < GRADES - 1:
        grade[toxic] = np.arange(toxic.sum()) % (GRADES - 1) + 1
        grade = np.minimum(grade, toxic.sum())
    # Toxic and clean documents weigh as much as they do among all labels.
    common = labels.where("toxic IS NOT NULL").agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    share = np.where(toxic, common / toxic.sum(), (1 - common) / (~toxic).sum())
    for _ in range(ROUNDS):
        weights, thresholds = fit_cumulative_link(x, grade, share)
        x = most_severe(weights)
    return SeverityModel(kept, weights, np.append(thresholds, np.full(GRADES - 1 - len(thresholds), np.inf)))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per document: ``doc_id``, ``severity`` (expected grade, 0 to 3),
    ``toxic_probability`` (of any grade above 0) and ``toxic``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            above = model.exceed(texts)
            columns = [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "toxic_probability", "toxic"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, severity double, toxic_probability double, toxic boolean"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are likelier clean than toxic, columns unchanged."""
    model = fit_severity(docs, labels)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield batch.filter(pa.array(model.exceed(texts)[:, 0] < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return score_severity(docs, fit_severity(docs, read_table(spark, tables_dir, "labels")))
