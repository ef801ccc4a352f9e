"""Toxicity scores from non-negative positive-unlabelled learning.

Only texts confirmed as toxic carry a label; every other text counts as
unlabelled, not as clean.  A linear classifier over hashed words is trained
with a risk that takes the toxic share (the class prior) out of the unlabelled
texts and never lets the remaining clean-text risk fall below zero (Kiryo et
al., 2017).  Training uses a bounded sample; scoring runs over all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.adam import Adam
from tally.llm.column_maps import append_columns, slices
from tally.llm.word_hashes import PUNCTUATED, hash_words
from tally.sources.tables import table_path

BUCKETS = 1 << 18
PREFIX_BYTES = 4
# A word counts only if it is this many times likelier in toxic texts, and its
# likelihood ratio statistic rules out chance among the many words tested.
MIN_RATIO = 3
MIN_SURPRISE = 14
# The training sample: at most so many confirmed toxic and so many unlabelled texts.
MAX_POSITIVE = 4_000
MAX_UNLABELLED = 12_000
MAX_PRIOR = 1 / 3


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words and word beginnings that occur in each text: ``(row, bucket)``."""
    words, offsets = hash_words(texts, PUNCTUATED)
    stems, _ = hash_words(texts, PUNCTUATED, prefix=PREFIX_BYTES)
    row = np.repeat(np.arange(len(texts)) * BUCKETS, np.diff(offsets))
    half = np.uint64(BUCKETS // 2)
    seen = np.unique(np.concatenate([row + (words % half).astype(np.int64), row + (stems % half + half).astype(np.int64)]))
    return seen // BUCKETS, seen % BUCKETS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Classifier:
    """A linear model; ``score`` gives the probability that a text is toxic."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def margins(self, rows: int, seen: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        row, bucket = seen
        return np.bincount(row, self.weights[bucket], minlength=rows) + self.bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(self.margins(len(texts), features(texts)))


def _stack(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    # In half the memory of the usual whole numbers: thousands of texts have millions of words.
    rows, buckets = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for start, end in slices([len(t or "") for t in texts]):
        row, bucket = features(texts[start:end])
        rows.append((row + start).astype(np.int32))
        buckets.append(bucket.astype(np.int32))
    return np.concatenate(rows), np.concatenate(buckets)


def _telling(positive: np.ndarray, n_positive: int, unlabelled: np.ndarray, n_unlabelled: int) -> np.ndarray:
    """How much likelier each bucket is in toxic texts, as a log ratio; 0 where chance could explain it."""
    p, u = (np.bincount(b, minlength=BUCKETS) for b in (positive, unlabelled))
    expected = n_positive * (u + 1) / (n_unlabelled + 1)
    surprise = 2 * (p * np.log(np.maximum(p, 1) / expected) - (p - expected))
    ratio = np.log((p + 1) / (n_positive + 1)) - np.log((u + 1) / (n_unlabelled + 1))
    return np.where((surprise > MIN_SURPRISE) & (ratio > np.log(MIN_RATIO)), ratio, 0)


def train(positive: list[str | None], unlabelled: list[str | None], prior: float, steps: int = 300) -> Classifier:
    """Minimise the non-negative risk of the logistic loss by full-batch Adam.

    ``prior`` is the share of toxic texts among the unlabelled ones, and counts as
    a third at most: where most labelled texts are confirmed, that says which ones
    were looked at.  Without a positive or an unlabelled text there is nothing to
    learn, and every text gets the prior as its score.  So a text without any
    telling word is never called toxic.
    """
    prior = float(np.clip(prior, 1e-4, MAX_PRIOR))
    params = {"w": np.zeros(BUCKETS), "b": np.array([np.log(prior / (1 - prior))])}
    if not positive or not unlabelled:
        return Classifier(params["w"], float(params["b"][0]))
    toxic, rest = _stack(positive), _stack(unlabelled)
    n, m = len(positive), len(unlabelled)
    scale = _telling(toxic[1], n, rest[1], m)
    toxic, rest = ((row[scale[bucket] > 0], bucket[scale[bucket] > 0]) for row, bucket in (toxic, rest))
    adam = Adam(params, 0.05)
    for _ in range(steps):
        model = Classifier(params["w"] * scale, params["b"][0])
        p, u = _sigmoid(model.margins(n, toxic)), _sigmoid(model.margins(m, rest))
        # Loss as toxic: -log(score); as clean: -log(1 - score).
        clean_risk = -np.log1p(1e-9 - u).mean() + prior * np.log1p(1e-9 - p).mean()
        if clean_risk >= 0:
            slope_p, slope_u = np.full(n, -prior / n), u / m
        else:  # more was explained as clean than there is: step back
            slope_p, slope_u = prior * p / n, -u / m
        pull = np.bincount(toxic[1], slope_p[toxic[0]], BUCKETS) + np.bincount(rest[1], slope_u[rest[0]], BUCKETS)
        adam.step({"w": pull * scale + 3e-4 * params["w"], "b": np.array([slope_p.sum() + slope_u.sum()])})
    # A text without any telling word stays below one half.
    return Classifier((params["w"] * scale).astype(np.float32), min(0.0, float(params["b"][0])) - 1e-6)


def _sample(ids: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` ids, the same ones however the rows are partitioned."""
    return ids.orderBy(F.xxhash64(id_col), id_col).limit(most)


def learn(documents: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Train on the documents for which ``usable`` (over ``id_col``) holds.

    ``labels`` has ``id_col`` and ``toxic`` (1: confirmed).  The class prior is
    the share of confirmed documents among the labelled ones.
    """
    known = labels.where(usable & F.col("toxic").isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    if prior is None:
        return train([], [], 0)
    toxic = _sample(known.where("toxic = 1").select(id_col), id_col, MAX_POSITIVE)
    rest = _sample(documents.where(usable).select(id_col).distinct(), id_col, MAX_UNLABELLED)

    def texts(ids: DataFrame) -> list[str | None]:
        # Both samples are bounded above, so each fits a broadcast.
        return [r[0] for r in documents.join(F.broadcast(ids), id_col, "left_semi").select(text_col).toLocalIterator()]

    return train(texts(toxic), texts(rest), prior)


def score_toxicity(documents: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    Every row is scored over its whole text; null and empty texts get the score
    that the model gives to no words at all.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def compute(texts: pa.Array) -> list[pa.Array]:
        score = Classifier(*shared.value).score(texts.to_pylist())
        return [pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32))]

    return append_columns(documents, text_col, "score double, predicted int", compute)


def fold(id_col: str, parts: int) -> Column:
    """A document's part, from 0: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; one part in five is held out of training.

    ``doc_id, held_out, score, predicted``.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    model = learn(documents, labels, fold("doc_id", 5) != 0)
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
