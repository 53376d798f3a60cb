"""Importance resampling: drawing the documents that look most like a target corpus.

Every run of one or two words is a feature, and the CRC-32 of its bytes picks one of a
fixed number of buckets. The logarithm of how much more often the target uses a bucket
than the documents do is the bucket's gain; a document's weight is the sum over its
features (Xie et al., "Data Selection for Language Models via Importance Resampling",
NeurIPS 2023). Adding Gumbel noise to the weights and taking the highest scores draws
without replacement in proportion to them.

CRC-32 can go on from where it stopped, so the state after a word gives that of each pair
it begins. The states of frequent words and the buckets of frequent pairs travel to the
executors as a vocabulary of bounded size. All other features get their CRC directly. The
vocabulary comes from a sample and decides only how fast a bucket is found, never which.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.config import write_once
from adpulse.llm.word_columns import Words, blocks, byte_kinds, words_of
from adpulse.operators.counts import number_rows

HEAD_FEATURES = 20_000  # frequent words, and frequent pairs, that executors keep
HEAD_FEATURE_BYTES = 64  # longer ones are never kept
HEAD_SAMPLE = 2_000  # documents in which the frequent words are counted

# Everything in ASCII but letters and digits separates words.
KINDS = byte_kinds(bytes(b for b in range(0x80) if not chr(b).isalnum()))


@dataclass(frozen=True)
class Vocabulary:
    """CRC-32 states of frequent words, and buckets of frequent pairs by the places of both words."""

    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray


def head_vocabulary(docs: DataFrame, max_words: int, buckets: int) -> Vocabulary:
    """The most frequent words and pairs of the first ``HEAD_SAMPLE`` documents that Spark finds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in blocks(batch["text"]):
                found = words_of(batch["text"].slice(first, end - first), KINDS)
                features = [found.words]
                if max_words == 2:
                    together = pa.array(np.diff(found.pieces) == 0)
                    pairs = pc.binary_join_element_wise(found.words[:-1], found.words[1:], pa.scalar(" ", pa.large_string()))
                    features.append(pairs.filter(together))
                for size, values in enumerate(features, 1):
                    counts = values.value_counts()
                    short = pc.less_equal(pc.binary_length(counts.field("values")), HEAD_FEATURE_BYTES)
                    columns = [counts.field("values").cast(pa.string()), counts.field("counts")]
                    rows = pa.RecordBatch.from_arrays(columns, ["feature", "n"]).filter(short)
                    yield rows.append_column("size", pa.array(np.full(rows.num_rows, size)))

    sample = docs.select("text").limit(HEAD_SAMPLE).mapInArrow(count, "feature string, n long, size long")
    counts = sample.groupBy("size", "feature").agg(F.sum("n").alias("n"))

    def most_frequent(size: int) -> list[str]:
        top = counts.where(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(HEAD_FEATURES)
        return [r["feature"] for r in top.collect()]

    words = most_frequent(1)
    places = {word: i for i, word in enumerate(words)}
    pairs = {}
    for pair in most_frequent(2) if max_words == 2 else []:
        left, right = map(places.get, pair.split(" "))
        if left is not None and right is not None:
            pairs[left * len(words) + right] = zlib.crc32(pair.encode()) % buckets
    return Vocabulary(
        pa.array(words, type=pa.large_string()),
        np.array([zlib.crc32(w.encode()) for w in words], dtype=np.int64),
        np.array(sorted(pairs), dtype=np.int64),
        np.array([pairs[p] for p in sorted(pairs)], dtype=np.int64),
    )


def feature_buckets(found: Words, vocabulary: Vocabulary, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, starts): the bucket of every feature, and the word that each feature starts with."""
    known = len(vocabulary.words)
    places = pc.index_in(found.words, vocabulary.words)
    unseen = found.words.filter(places.is_null()).dictionary_encode()
    tail = [w.encode() for w in unseen.dictionary.to_pylist()]
    states = np.concatenate([vocabulary.states, np.array([zlib.crc32(w) for w in tail], dtype=np.int64)])
    at = places.fill_null(-1).to_numpy().astype(np.int64)
    at[at < 0] = known + unseen.indices.to_numpy()
    single = states[at] % buckets
    if max_words == 1:
        return single, np.arange(len(at))

    starts = np.flatnonzero(np.diff(found.pieces) == 0)
    pairs, which = np.unique(at[starts] * len(states) + at[starts + 1], return_inverse=True)
    left, right = pairs // max(len(states), 1), pairs % max(len(states), 1)
    code = np.where((left < known) & (right < known), left * known + right, -1)
    place = np.searchsorted(vocabulary.pairs, code)
    frequent = np.zeros(len(pairs), dtype=bool)
    inside = place < len(vocabulary.pairs)
    frequent[inside] = vocabulary.pairs[place[inside]] == code[inside]
    ends = np.zeros(len(pairs), dtype=np.int64)
    ends[frequent] = vocabulary.pair_buckets[place[frequent]]
    head = vocabulary.words.to_pylist()
    for i in np.flatnonzero(~frequent):
        word = tail[right[i] - known] if right[i] >= known else head[right[i]].encode()
        ends[i] = zlib.crc32(b" " + word, int(states[left[i]])) % buckets
    return np.concatenate([single, ends[which]]), np.concatenate([np.arange(len(at)), starts])


def bucket_totals(docs: DataFrame, vocabulary: Vocabulary, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for first, end in blocks(batch["text"]):
                found = words_of(batch["text"].slice(first, end - first), KINDS)
                totals += np.bincount(feature_buckets(found, vocabulary, max_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.collect():
        totals[bucket] = n
    return totals


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of both shares, one added to every bucket; rounded down."""
    size = len(source)
    all_target, all_source = float(target.sum() + size), float(source.sum() + size)
    pairs = zip(target.tolist(), source.tolist(), strict=True)
    gains = [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for t, s in pairs]
    return np.array(gains, dtype=np.int64)


def document_weight(text: Column, vocabulary: Vocabulary, gains: np.ndarray, max_words: int) -> Column:
    """struct(n_words, n_features, weight) of each whole text; all 0 without words."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = [np.zeros((3, 0), dtype=np.int64)]
        for first, end in blocks(texts):
            found = words_of(texts.slice(first, end - first), KINDS)
            which, starts = feature_buckets(found, vocabulary, max_words, len(gains))
            owner = np.searchsorted(found.offsets, starts, "right") - 1
            weights = np.zeros(end - first, dtype=np.int64)
            np.add.at(weights, owner, gains[which])
            rows.append(np.stack([np.diff(found.offsets), np.bincount(owner, minlength=end - first), weights]))
        return pa.StructArray.from_arrays(list(map(pa.array, np.hstack(rows))), ["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable from the seed and the id alone; rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    max_words: int = 2,
    buckets: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    ``rank`` numbers the drawn documents from the highest score: ``percent`` of those with
    at least ``min_words`` words, and null for the rest. Equal scores go to the smaller id.
    A null text has no words; documents without an id share one noise value. An empty
    ``target`` or empty ``docs`` is allowed.
    """
    if max_words not in (1, 2):
        raise ValueError("features are runs of one or two words")
    vocabulary = head_vocabulary(docs, max_words, buckets)
    source = bucket_totals(docs, vocabulary, max_words, buckets)
    gains = bucket_gains(bucket_totals(target, vocabulary, max_words, buckets), source)

    weighed = docs.select("doc_id", document_weight(F.col("text"), vocabulary, gains, max_words).alias("w"))
    scored = write_once(
        weighed.select(
            "doc_id", "w.n_features", "w.weight", (F.col("w.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
            (F.col("w.n_words") < min_words).alias("short"),
        ),
        "resampling-scores",
    )
    drawn = scored.where(~F.col("short")).count() * percent // 100
    ordered = number_rows(scored, [F.col("short"), F.col("score").desc(), F.col("doc_id")], "place")
    return ordered.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )
