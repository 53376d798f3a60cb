"""Passages that stand in more than one document, found with a sparse suffix array.

A full suffix array sorts the text from every word on. Here only suffixes at minimisers
are kept: of every run of ``WINDOW`` eight-word sequences, the position of the smallest
hash. The choice depends on the words alone, so two copies of a passage keep the same
suffixes. Sorting puts suffixes with the same beginning next to each other; each is
compared with its neighbours and the match extended to the left and to the right.

The sort is Spark's: rows are dealt by ranges of the whole sort key, which ends with the
document, so a passage in a third of all documents spreads over many tasks. The first and
last rows of all tasks, two for each, are compared once more with each other.
A neighbour may share much to the right but nothing to the left, so suffixes that share
their beginning are sorted a second time with what stands before them first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import write_once
from adpulse.llm.text_arrays import ngram_hashes, text_blocks

SEQUENCE = 8  # words hashed to choose a minimiser
WINDOW = 33  # neighbouring sequences of which the smallest hash is kept
SIDE = 32  # words kept on each side to compare, one byte for each
ROWS = "doc_id long, position long, seed long, after binary, before binary"
MATCHES = ROWS + ", start long, end long, other_id long, shared boolean, edge boolean"


def minimisers(words: np.ndarray, offsets: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the smallest hash in every run of ``window`` sequences inside one text."""
    n = len(words) - SEQUENCE + 1
    if n < window:
        return np.zeros(0, dtype=np.int64)
    bits = np.uint64(int(n).bit_length())
    low = (ngram_hashes(words, SEQUENCE) >> bits << bits) | np.arange(n, dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    low = np.minimum(low[: n - window + 1], low[window - span :][: n - window + 1])
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(low)]
    whole = np.arange(len(low)) + window + SEQUENCE - 1 <= ends
    return np.unique((low[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))


def _binary(rows: np.ndarray) -> pa.Array:
    """A column of byte strings from the rows of a matrix."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _suffixes(min_words: int):
    # Of a passage, the first minimiser leaves at least this many words to its right.
    head = min_words - WINDOW + 1

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, offsets in text_blocks(batch["text"]):
                at = minimisers(words, offsets)
                text = np.searchsorted(offsets, at, "right") - 1
                inside = at + head <= offsets[text + 1]
                at, text = at[inside], text[inside]
                short = np.concatenate([(words % np.uint64(255)).astype(np.uint8) + 1, np.zeros(1, dtype=np.uint8)])
                right = at[:, None] + np.arange(head, head + SIDE)
                left = at[:, None] - np.arange(1, SIDE + 1)
                right = np.where(right < offsets[text + 1][:, None], right, len(words))
                left = np.where(left >= offsets[text][:, None], left, len(words))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(first + text)),
                        pa.array(at - offsets[text]),
                        pa.array(ngram_hashes(words, head)[at].view(np.int64)),
                        _binary(short[right]),
                        _binary(short[left]),
                    ],
                    ["doc_id", "position", "seed", "after", "before"],
                )

    return keep


def _shared_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading bytes of each pair of rows are equal; 0 stands for no word."""
    differ = np.concatenate([(a != b) | (a == 0), np.ones((len(a), 1), dtype=bool)], axis=1)
    return differ.argmax(1)


def _compare(min_words: int):
    head = min_words - WINDOW + 1

    def matched(rows: pa.Table, first: int, last: int, edges: tuple[bool, bool]) -> pa.RecordBatch:
        """Rows first to last - 1 with their longest match among the nearest rows of other documents."""
        doc, seed = rows["doc_id"].to_numpy(), rows["seed"].to_numpy()
        after, before = (
            np.frombuffer(b"".join(rows[c].to_pylist()), dtype=np.uint8).reshape(-1, SIDE) for c in ("after", "before")
        )
        n = len(doc)
        starts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        run = np.searchsorted(starts, np.arange(n), "right") - 1
        own = np.arange(first, last)
        best, left_best = np.zeros(last - first, dtype=np.int64), np.zeros(last - first, dtype=np.int64)
        other, shared = np.zeros(last - first, dtype=np.int64), np.zeros(last - first, dtype=bool)
        for near in (starts[run[own]] - 1, np.append(starts, n)[run[own] + 1]):
            real = (near >= 0) & (near < n)
            near = np.where(real, near, own)
            same = real & (seed[near] == seed[own])
            right = head + _shared_words(after[own], after[near])
            left = _shared_words(before[own], before[near])
            better = same & (right + left >= min_words) & (right + left > best)
            best, left_best = np.where(better, right + left, best), np.where(better, left, left_best)
            other, shared = np.where(better, doc[near], other), shared | same
        start = rows["position"].to_numpy()[own] - left_best
        edge = np.zeros(last - first, dtype=bool)
        edge[:1] |= edges[0]
        edge[-1:] |= edges[1]
        found = best == 0
        part = rows.slice(first, last - first).combine_chunks()
        columns = [part[c].combine_chunks() for c in ("doc_id", "position", "seed", "after", "before")]
        columns += [pa.array(x, mask=found) for x in (start, start + best, other)] + [pa.array(shared), pa.array(edge)]
        kept = pa.table(columns, names=[c.split()[0] for c in MATCHES.split(", ")]).filter(pa.array(shared | edge))
        return kept.combine_chunks()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done, begun = None, 0, False  # rows not yet written, after the last one of another document
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            doc = held["doc_id"].to_numpy()
            changes = np.flatnonzero(doc[1:] != doc[:-1]) + 1
            if len(changes) and changes[-1] > done:
                yield from matched(held, done, int(changes[-1]), (not begun, False)).to_batches()
                begun = True
                held, done = held.slice(int(changes[-1]) - 1), 1
        if held is not None and held.num_rows > done:
            yield from matched(held, done, held.num_rows, (not begun, True)).to_batches()

    return compare


def _neighbour_matches(rows: DataFrame, order: list[str], min_words: int) -> tuple[DataFrame, DataFrame]:
    """Rows that share their beginning with a neighbour in ``order`` or end a task, and all matches found."""
    compare = _compare(min_words)
    columns = [c.split()[0] for c in ROWS.split(", ")]
    done = write_once(
        rows.select(columns).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, MATCHES),
        "suffix-neighbours",
    )
    ends = done.where("edge").select(columns).repartition(1).sortWithinPartitions(*order).mapInArrow(compare, MATCHES)
    spans = done.unionByName(ends).where("start is not null").select("doc_id", "start", "end", "other_id")
    return done, spans


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, start_word, n_words, other_id): passages of ``docs`` (doc_id, text) that others share.

    A passage has at least ``min_words`` words, 50 or more, and stands word for word, save
    for ASCII case, in at least one other document, of which other_id names one. Passages
    that overlap or touch are one row. Words are compared by a hash of one byte beyond the
    first eighteen, so one passage in about 250 is reported a word too long. A null, empty or short text has none, and a passage
    repeated only within one document is none. Rows without a doc_id take no part, as
    nothing could name them; rows with the same doc_id are one document.
    """
    if min_words < 50:
        raise ValueError("min_words must be at least 50")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    suffixes = texts.mapInArrow(_suffixes(min_words), ROWS)
    alike, by_text = _neighbour_matches(suffixes, ["seed", "after", "before", "doc_id", "position"], min_words)
    _, by_context = _neighbour_matches(alike, ["seed", "before", "after", "doc_id", "position"], min_words)
    found = by_text.unionByName(by_context)
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        found.withColumn("opens", (F.col("start") > F.coalesce(F.max("end").over(earlier), F.lit(-1))).cast("int"))
        .withColumn("passage", F.sum("opens").over(so_far))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
        .select("doc_id", "start_word", (F.col("end") - F.col("start_word")).alias("n_words"), "other_id")
    )
