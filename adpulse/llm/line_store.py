"""Removing lines that many documents share, with a store that can take documents back.

The store has two parts. ``counts`` is the exact table of how many documents hold each
line; adding documents raises the counts and removing them lowers them again. Over it
stand sharded cuckoo filters of the lines that have reached ``min_docs`` documents: a
document's lines are first held against the filter of their shard, and only those that
pass are looked up in the exact table. So a batch of new documents is deduplicated
without joining all of its lines with all lines ever seen, and filters, too, forget
lines that fall below the limit.

Every (shard, spread) pair is one stream through a task: the filter first, then the
lines. A line that a third of all documents share is dealt over ``SPREAD`` such streams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import write_once
from adpulse.llm.cuckoo import SLOTS, CuckooFilter

WHITE_SPACE = b" \t\n\v\f\r"
SHARDS = 64
SPREAD = 16
COUNTS = "shard int, key binary, n_docs long"
FILTERS = "shard int, slots binary, spare array<long>"


@dataclass(frozen=True)
class LineStore:
    """Lines of at least ``min_chars`` code points that ``min_docs`` documents hold are repeated."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int = 10
    min_chars: int = 1


def empty_store(spark: SparkSession, min_docs: int = 10, min_chars: int = 1) -> LineStore:
    return LineStore(spark.createDataFrame([], COUNTS), spark.createDataFrame([], FILTERS), min_docs, min_chars)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and ASCII case; None for a shorter line."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < min_chars or min_chars > 1 and len(line.decode()) < min_chars:
        return None
    return hashlib.md5(line, usedforsecurity=False).digest()


def _row_key() -> Column:
    """What names a document's row: its id, or its text where it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def document_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """(row_key, key): the distinct lines of every document."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, text in zip(batch["row_key"].to_pylist(), batch["text"], strict=True):
                found = {line_key(x, min_chars) for x in (text.as_py() or "").encode().split(b"\n")} - {None}
                rows += [row] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, type=pa.int64()), pa.array(keys, type=pa.binary())], ["row_key", "key"]
            )

    return docs.select(_row_key().alias("row_key"), "text").mapInArrow(lines, "row_key long, key binary")


def _shard() -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(SHARDS)).cast("int")


def _halves(keys: pa.Array) -> np.ndarray:
    """16-byte digests as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(keys.to_pylist()), dtype="<u8").reshape(-1, 2)


def _read_filter(slots: bytes, spare: list[int]) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(slots, dtype=np.uint16).reshape(-1, SLOTS).copy(), spare)


def _updated_filters(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """``filters`` after the ``changes`` (shard, key, inserted) of each shard, streamed through it."""
    sizes = changes.groupBy("shard").agg(F.count("*").alias("n"))
    first = sizes.join(filters, "shard", "full").select(
        "shard", "slots", "spare", F.coalesce("n", F.lit(0)).alias("n"), F.lit(None).cast("binary").alias("key"),
        F.lit(None).cast("boolean").alias("inserted"),
    )
    rows = first.unionByName(changes, allowMissingColumns=True)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], type=pa.int32()),
                    pa.array([current.table.tobytes()], type=pa.binary()),
                    pa.array([current.spare], type=pa.list_(pa.int64())),
                ],
                ["shard", "slots", "spare"],
            )

        for batch in batches:
            starts = np.flatnonzero(batch["key"].is_null().to_numpy(zero_copy_only=False))
            for a, b in _runs(starts, batch.num_rows):
                if a in starts:
                    if current is not None:
                        yield done()
                    row = batch.slice(a, 1).to_pylist()[0]
                    shard = row["shard"]
                    current = (
                        _read_filter(row["slots"], row["spare"]) if row["slots"] else CuckooFilter.for_keys(2 * row["n"])
                    )
                    a += 1
                part = batch.slice(a, b - a)
                added = part["inserted"]
                current.insert(_halves(part["key"].filter(added)))
                current.remove(_halves(part["key"].filter(pc.invert(added))))
        if current is not None:
            yield done()

    ordered = rows.repartition("shard").sortWithinPartitions("shard", F.col("key").isNotNull(), "key")
    return ordered.select("shard", "slots", "spare", "n", "key", "inserted").mapInArrow(update, FILTERS)


def _runs(starts: np.ndarray, n: int) -> list[tuple[int, int]]:
    """[a, b) ranges of a batch, cut before each start."""
    cuts = sorted({0, *starts.tolist(), n})
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _full_shards(filters: DataFrame, repeated: DataFrame) -> DataFrame:
    """The shards whose filter has less than a tenth of its slots to spare for all ``repeated`` lines."""
    held = repeated.groupBy("shard").agg(F.count("*").alias("held"))
    slots = F.octet_length("slots") / 2  # two bytes each
    return filters.join(held, "shard").where(F.col("held") > 0.9 * slots).select("shard")


def _changed(store: LineStore, lines: DataFrame, sign: int) -> LineStore:
    delta = lines.groupBy("key").agg((F.count("*") * sign).alias("delta"))
    counts = write_once(
        store.counts.select("key", "n_docs")
        .join(delta, "key", "full")
        .select(
            _shard().alias("shard"),
            "key",
            (F.coalesce("n_docs", F.lit(0)) + F.coalesce("delta", F.lit(0))).alias("n_docs"),
            F.coalesce("n_docs", F.lit(0)).alias("before"),
        ),
        "line-counts",
    )
    now, before = F.col("n_docs") >= store.min_docs, F.col("before") >= store.min_docs
    changes = counts.where(now != before).select("shard", "key", now.alias("inserted"))
    # A full filter is built anew from the counts, with twice the room that its lines need.
    repeated = counts.where(now).select("shard", "key", F.lit(True).alias("inserted"))
    full = _full_shards(store.filters, repeated)
    changes = changes.join(full, "shard", "left_anti").unionByName(repeated.join(full, "shard", "left_semi"))
    filters = write_once(_updated_filters(store.filters.join(full, "shard", "left_anti"), changes), "line-filters")
    return LineStore(counts.where("n_docs > 0").drop("before"), filters, store.min_docs, store.min_chars)


def add_documents(store: LineStore, docs: DataFrame) -> LineStore:
    """The store with the lines of ``docs`` (doc_id, text) counted in."""
    return _changed(store, document_lines(docs, store.min_chars), 1)


def remove_documents(store: LineStore, docs: DataFrame) -> LineStore:
    """The store as if ``docs``, which were added before, had never been there."""
    return _changed(store, document_lines(docs, store.min_chars), -1)


def _filtered(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows of ``lines`` (row_key, key) that the filter of their shard lets pass."""
    spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    rows = lines.select(
        _shard().alias("shard"), F.pmod(F.xxhash64("row_key"), F.lit(SPREAD)).cast("int").alias("spread"), "row_key", "key"
    ).unionByName(filters.withColumn("spread", spread), allowMissingColumns=True)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, current = None, None
        for batch in batches:
            starts = np.flatnonzero(batch["key"].is_null().to_numpy(zero_copy_only=False))
            shards = batch["shard"].to_numpy()
            passed = np.zeros(batch.num_rows, dtype=bool)
            for a, b in _runs(starts, batch.num_rows):
                if a in starts:
                    row = batch.slice(a, 1).to_pylist()[0]
                    shard, current = row["shard"], _read_filter(row["slots"], row["spare"])
                    a += 1
                if current is not None and b > a:
                    passed[a:b] = current.may_contain(_halves(batch["key"].slice(a, b - a))) & (shards[a:b] == shard)
            yield batch.select(["row_key", "key"]).filter(pa.array(passed))

    ordered = rows.repartition("shard", "spread").sortWithinPartitions("shard", "spread", F.col("key").isNotNull())
    return ordered.select("shard", "slots", "spare", "row_key", "key").mapInArrow(test, "row_key long, key binary")


def without_repeated_lines(store: LineStore, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """``docs`` with every line left out that the store knows from ``min_docs`` documents.

    Keeps all columns, replaces text, and adds n_lines (before) and n_dropped. Lines end
    at \\n only; a null or empty text is one empty line and becomes an empty text.
    ``lines`` may pass the result of ``document_lines(docs)`` if it is at hand.
    """
    lines = document_lines(docs, store.min_chars) if lines is None else lines
    repeated = store.counts.where(F.col("n_docs") >= store.min_docs).select("key")
    drops = (
        _filtered(lines, store.filters)
        .join(repeated, "key", "left_semi")
        .groupBy(F.col("row_key").alias("_row_key"))
        .agg(F.collect_set("key").alias("_drops"))
    )
    min_chars = store.min_chars

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts, drops, strict=True):
            every = (text.as_py() or "").split("\n")
            gone = set(drop.as_py() or ())
            left = [x for x in every if line_key(x.encode(), min_chars) not in gone] if gone else every
            out.append(("\n".join(left), len(every), len(every) - len(left)))
        names = ["text", "n_lines", "n_dropped"]
        columns = zip(*out, strict=True) if out else ([], [], [])
        types = [pa.string(), pa.int64(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names)

    joined = docs.withColumn("_row_key", _row_key()).join(drops, "_row_key", "left")
    done = joined.withColumn("_kept", kept("text", "_drops"))
    others = [F.col("_kept.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return done.select(*others, F.col("_kept.n_lines").alias("n_lines"), F.col("_kept.n_dropped").alias("n_dropped"))


def deduplicate_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``without_repeated_lines`` over a store of the same ``docs``."""
    lines = write_once(document_lines(docs, min_chars), "document-lines")
    store = _changed(empty_store(docs.sparkSession, min_docs, min_chars), lines, 1)
    return without_repeated_lines(store, docs, lines)
