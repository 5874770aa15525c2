"""Toxicity scores from positive and unlabelled text.

A linear classifier over hashed words is trained in numpy from confirmed toxic
examples and unlabelled documents. Its loss estimates the risk on clean text from
the unlabelled documents less their toxic share (the class prior), and never lets
that estimate fall below zero, which would reward memorising the examples.

Training reads a bounded sample (``MAX_TOXIC`` and ``MAX_UNLABELLED`` whole texts,
drawn by a hash of the id); scoring covers every document. The score is a function
of the text alone: null and empty texts get the score of a text without known
words, repeated rows get equal scores, and without any toxic example every score
is the prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import text_arrays as ta
from wattline.llm.common import read_table

MAX_TOXIC = 4000
MAX_UNLABELLED = 12000
BUCKET_BITS = 18
MIN_EVIDENCE = 4.0
STEPS = 300
LEARNING_RATE = 0.05
PENALTY = 5e-5
FOLDS = 5

#: Bytes that end a word: ASCII characters other than letters and digits.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def present_words(part: ta.Slice, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each different word of each text; ``known`` flags the buckets to look at."""
    starts, ends, rows = ta.words(part, NOT_WORD)
    buckets = (ta.span_hashes(LOWER[part.data], starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    if known is not None:
        hit = known[buckets]
        rows, buckets = rows[hit], buckets[hit]
    keys = np.unique((rows << BUCKET_BITS) | buckets)
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def telling_words(buckets: np.ndarray, in_toxic: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Buckets whose share of toxic texts exceeds that of unlabelled ones by ``MIN_EVIDENCE`` standard errors.

    Most words say nothing about toxicity; with them a model learns its examples by heart.
    """
    n_toxic, n_other = toxic.sum(), (~toxic).sum()
    a = np.bincount(buckets[in_toxic], minlength=1 << BUCKET_BITS)
    b = np.bincount(buckets[~in_toxic], minlength=1 << BUCKET_BITS)
    common = (a + b + 1) / (n_toxic + n_other + 2)
    error = np.sqrt(common * (1 - common) * (1 / n_toxic + 1 / n_other))
    return np.flatnonzero((a >= 3) & (a / n_toxic - b / n_other > MIN_EVIDENCE * error))


def fit(texts: list[np.ndarray], toxic: np.ndarray, prior: float) -> Model:
    """Train on the bucket lists of texts; ``toxic`` marks the confirmed examples, the others are unlabelled."""
    weights = np.zeros(1 << BUCKET_BITS)
    if not toxic.any() or toxic.all():
        return Model(weights.astype(np.float32), float(np.log(prior / (1 - prior))))
    rows = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    buckets = np.concatenate(texts)
    used = telling_words(buckets, toxic[rows], toxic)
    place = np.full(len(weights), -1)
    place[used] = np.arange(len(used))
    rows, columns = rows[place[buckets] >= 0], place[buckets[place[buckets] >= 0]]
    n_toxic, n_other = toxic.sum(), (~toxic).sum()
    w = np.zeros(len(used) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        g = np.bincount(rows, w[columns], minlength=len(texts)) + w[-1]
        p = sigmoid(g)
        as_clean = np.logaddexp(0, g)
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        clean_slope = np.where(toxic, -prior * p / n_toxic, p / n_other)
        slope = np.where(toxic, prior * (p - 1) / n_toxic, 0) + clean_slope if clean_risk >= 0 else -clean_slope
        grad = np.append(np.bincount(columns, slope[rows], minlength=len(used)), slope.sum())
        grad[:-1] += PENALTY * w[:-1]
        mean = 0.9 * mean + 0.1 * grad
        spread = 0.999 * spread + 0.001 * grad**2
        w -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    weights[used] = w[:-1]
    return Model(weights.astype(np.float32), float(w[-1]))


def training_fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS != 0


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier on the training folds of ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic)."""
    known = labels.where(training_fold(F.col("doc_id")) & F.col("toxic").isNotNull())
    counts = known.agg(F.count("toxic").alias("n"), F.sum(F.col("toxic").cast("double")).alias("toxic")).first()
    prior = min(max((counts["toxic"] or 0.0) / max(counts["n"], 1), 0.001), 0.5)

    def drawn(ids: DataFrame, n: int, toxic: bool) -> DataFrame:
        ids = ids.select("doc_id").distinct()
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).withColumn("toxic", F.lit(toxic))

    ids = drawn(known.where(F.col("toxic") == 1), MAX_TOXIC, True).unionByName(
        drawn(docs.where(training_fold(F.col("doc_id"))), MAX_UNLABELLED, False))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                rows, buckets = present_words(part)
                cuts = np.searchsorted(rows, np.arange(part.rows + 1))
                lists = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(part.first, part.rows), pa.array(lists, pa.binary())],
                    ["toxic", "buckets"])

    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic")
    found = sample.mapInArrow(features, "toxic boolean, buckets binary").toPandas()
    texts = [np.frombuffer(x, np.int32) for x in found["buckets"]]
    return fit(texts, found["toxic"].to_numpy(bool), prior)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row of ``docs``."""
    known = model.weights != 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch.column("text")):
                rows, buckets = present_words(part, known)
                g = np.bincount(rows, model.weights[buckets], minlength=part.rows) + model.bias
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.rows), pa.array(sigmoid(g), pa.float64())],
                    ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, prediction and fold of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"))
    return scored(docs, model).select(
        "doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
