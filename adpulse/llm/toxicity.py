"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View
from the Trenches", KDD 2013): every coordinate has its own learning rate, and the L1
term keeps the weight of most coordinates at exactly zero. What remains is a short list
of buckets and weights, at most ``BUCKETS`` long, which travels to the executors with
the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import PUNCTUATION, mixed, ngram_hashes, text_blocks

BUCKETS = 2**20
TRAINING_ROWS = 10_000  # labelled documents that one model is fitted on


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by bucket; ``bias`` is the score of a text without known features."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def features(words: np.ndarray) -> np.ndarray:
    """Buckets of the single words, neighbouring pairs and pairs with one word between them."""
    skips = mixed(words[:-2] * np.uint64(3) + words[2:]) if len(words) > 2 else words[:0]
    return (np.concatenate([mixed(words), ngram_hashes(words, 2), skips]) % np.uint64(BUCKETS)).astype(np.int32)


class FtrlProximal:
    """Online logistic regression on binary features; the last coordinate is the bias.

    Toxic words are rare, so each is met in few documents. The step size ``alpha`` is large
    enough that these suffice, and ``l1`` keeps words that are met by chance at zero.
    """

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(BUCKETS + 1)
        self.n = np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(np.arange(len(z)) == len(z) - 1, 0, self.l1), 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, buckets: np.ndarray, label: int) -> None:
        at = np.append(buckets, BUCKETS)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def _train(epochs: int):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for first, words, at in text_blocks(batch["text"], PUNCTUATION):
                for i in range(len(at) - 1):
                    rows.append((np.unique(features(words[at[i] : at[i + 1]])), int(labels[first + i])))
        model = FtrlProximal()
        for _ in range(epochs):
            for buckets, label in rows:
                model.learn(buckets, label)
        weights = model.weights(slice(None))
        kept = np.append(np.flatnonzero(weights[:-1]), BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(kept, type=pa.int64()), pa.array(weights[kept])], ["bucket", "weight"])

    return fit


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, epochs: int = 4
) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic 0 or 1) over the texts of ``docs`` (doc_id, text).

    FTRL is a sequential method, so the sample it learns from is bounded: the
    ``training_rows`` labelled documents that come first by a hash of their id. Rows
    without an id or a label are left out; a null text counts as empty. Without any
    labelled document every text scores 0.5.
    """
    order = F.xxhash64(F.lit("toxicity"), F.col("doc_id"))
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .dropDuplicates(["doc_id"])
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(order, "doc_id")
        .limit(training_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .repartition(1)
        .sortWithinPartitions(order, "doc_id", "text")
        .mapInArrow(_train(epochs), "bucket long, weight double")
        .toArrow()
        .to_pandas()
    )
    buckets, weights = rows["bucket"].to_numpy(), rows["weight"].to_numpy()
    known = buckets < BUCKETS
    return ToxicityModel(buckets[known], weights[known], float(weights[~known].sum()))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a whole text is toxic; null and empty texts get the base rate."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(BUCKETS)
        table[model.buckets] = model.weights
        sums = np.full(len(texts), model.bias)
        for first, words, at in text_blocks(texts, PUNCTUATION):
            for i in np.flatnonzero(np.diff(at)):
                found = features(words[at[i] : at[i + 1]])
                sums[first + i] += table[np.unique(found[table[found] != 0])].sum()
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)
