"""Passages of benchmark items inside documents, found with spaced seeds.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes only some of the words in
a window. Words at the ignored positions may differ, so a passage in which single words
were replaced still gives equal hashes under one of the masks. Every hit is then checked
by comparing item and document word by word around it. Items too short for a mask are
hashed whole, for each length that occurs.

The benchmark is the stated query set: it is taken in blocks of bounded size, and each
block is held against all documents in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import PUNCTUATION, mixed, text_blocks, word_hashes

# Positions of a window of words that each mask hashes. However the replaced words are spread,
# a passage of 13 or more words with 80 % of them equal has a seed under one of these masks.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 5, 6, 8), (0, 2, 3, 4, 7, 9), (0, 1, 2, 3, 6, 7), (0, 1, 2, 4, 8, 10))
BLOCK_CHARACTERS = 4_000_000  # of benchmark text in one block
FILTER_BITS = 22


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the mask's words from each position at which the mask fits."""
    total = max(0, len(words) - mask[-1])
    out = np.full(total, len(mask) + mask[-1] * 64 + sum(mask) * 4096, dtype=np.uint64)
    for i in mask:
        out = mixed(out + words[i : i + total])
    return out


class SeedIndex:
    """All seeds of a block of items, sorted by hash, behind a bit table that few other hashes pass."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        self.item_ids = item_ids
        self.words, self.offsets = word_hashes(texts, PUNCTUATION)
        hashes, places, items, whole = [], [], [], set()
        for item in range(len(item_ids)):
            words = self.words[self.offsets[item] : self.offsets[item + 1]]
            masks = MASKS
            if 0 < len(words) < len(MASKS[0]):
                masks = [tuple(range(len(words)))]
                whole.update(masks)
            for mask in masks:
                found = seed_hashes(words, mask)
                hashes.append(found)
                places.append(np.arange(len(found)))
                items.append(np.full(len(found), item))
        self.masks = [*MASKS, *sorted(whole)]
        hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.places = np.concatenate([np.zeros(0, dtype=np.int64), *places])[order]
        self.items = np.concatenate([np.zeros(0, dtype=np.int64), *items])[order]
        self.filter = np.zeros(2**FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, document position of the item's first word) of every seed that both have."""
        items, shifts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for mask in self.masks:
            found = seed_hashes(words, mask)
            at = np.flatnonzero(self.filter[found >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(self.hashes, found[at], "left")
            count = np.searchsorted(self.hashes, found[at], "right") - first
            entry = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            items.append(self.items[entry])
            shifts.append(np.repeat(at, count) - self.places[entry])
        return np.concatenate(items), np.concatenate(shifts)


def longest_overlap(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """The longest stretch [start, end) of an alignment with at least ``similarity`` of its words equal."""
    # A stretch has enough equal words if the sum at its end is not below the one at its start.
    sums = np.concatenate([[0.0], np.cumsum(equal - similarity)])
    highest_from = np.maximum.accumulate(sums[::-1])[::-1]
    ends = np.searchsorted(-highest_from, 1e-6 - sums, "right") - 1  # the farthest for each start
    start = int(np.argmax(ends - np.arange(len(sums))))
    return start, int(ends[start])


def _search(index, min_words: int, similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = index.value
        for batch in batches:
            found = []
            for first, words, at in text_blocks(batch["text"], PUNCTUATION):
                items, shifts = seeds.hits(words)
                # A text ends where the next begins: the hit's first word tells which text it is in.
                for item, shift in sorted(set(zip(items.tolist(), shifts.tolist(), strict=True))):
                    item_words = seeds.words[seeds.offsets[item] : seeds.offsets[item + 1]]
                    low = np.searchsorted(at, max(shift, 0), "right") - 1
                    high = np.searchsorted(at, min(shift + len(item_words), len(words)) - 1, "right") - 1
                    for text in range(low, high + 1):
                        start, end = max(shift, at[text]), min(shift + len(item_words), at[text + 1])
                        if end <= start:
                            continue
                        equal = words[start:end] == item_words[start - shift : end - shift]
                        a, b = longest_overlap(equal, similarity)
                        if b - a >= min(min_words, len(item_words)):
                            found.append(
                                (first + text, seeds.item_ids[item], start + a - at[text], b - a, int(equal[a:b].sum()))
                            )
            rows = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows[0], type=pa.int64()))]
                + [pa.array(x, type=pa.int64()) for x in rows[1:]],
                ["doc_id", "item_id", "start_word", "n_words", "n_equal"],
            )

    return search


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 13, similarity: float = 0.8
) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, n_equal): benchmark passages inside ``docs``.

    A passage is a stretch of at least ``min_words`` words of an item (the whole item if
    it is shorter) that stands in the document with at least ``similarity`` of its words
    equal, place by place. One row per item and alignment names the longest such stretch,
    so a document that quotes an item twice has two. Words are compared without ASCII case
    and punctuation. No passage of 13 or more words is missed at a ``similarity`` of 0.8 or
    more. Shorter ones need six equal words in the places of one mask; an item of fewer than
    six words must stand there word for word. Null and empty texts hold no passages; an empty
    benchmark gives no rows.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size) // BLOCK_CHARACTERS + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(
            SeedIndex(rows["item_id"].to_pylist(), rows["text"].cast(pa.large_string()).combine_chunks())
        )
        found.append(
            texts.mapInArrow(
                _search(index, min_words, similarity),
                "doc_id long, item_id long, start_word long, n_words long, n_equal long",
            )
        )
    return reduce(DataFrame.unionByName, found)
