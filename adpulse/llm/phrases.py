"""Collocations: phrases whose words stand together more often than their parts suggest.

Phrases grow by one word at a time. A phrase can only be frequent if the phrases without
its first and without its last word are, so each pass over the texts counts pairs of
neighbouring frequent phrases that overlap in all but one word. Frequent pairs are ranked
anew and become the units of the next pass.

Inside a task the most frequent units have direct addresses: their ranks split all their
pairs into square tiles. A well-filled tile is counted with one ``bincount`` over its cells;
a sparse tile and pairs of rarer units are sorted and counted as coordinates. Spark adds
up what the tasks counted.

Units are told apart by 64-bit hashes of their words and language. Whether a unit is
frequent is read from a bit table of fixed size, which may let further pairs through to the
count but never drops one. So nothing that is broadcast grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from adpulse.config import write_once
from adpulse.llm.text_arrays import mixed
from adpulse.llm.word_columns import blocks, byte_kinds, words_of

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
TILE = 1024  # units on each side of a tile
TILES = 4  # tiles on each side of the square of units with direct addresses
SIEVE_BITS = 2**25
BLOCK_BYTES = 2_000_000  # bytes of text that a task works on at a time
PAIRS_KEPT = 500_000  # pairs that a task collects before it counts them
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Units:
    """Which units are frequent (one bit for each hash), and the most frequent ones by rank."""

    sieve: np.ndarray
    head: np.ndarray

    def may_be_frequent(self, units: np.ndarray) -> np.ndarray:
        bits = (units % np.uint64(SIEVE_BITS)).astype(np.int64)
        return (self.sieve[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def joined_units(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The unit of a phrase from those without its last and without its first word."""
    return mixed(left * _STEP + right)


def _block_units(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """(languages, words, units, pieces) of the words of a batch, block by block."""
    for first, end in blocks(batch["text"], BLOCK_BYTES):
        found = words_of(batch["text"].slice(first, end - first), KINDS)
        distinct = found.words.dictionary_encode()
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.dictionary.to_pylist()], dtype=np.uint64)
        langs = batch["lang"].slice(first, end - first).dictionary_encode()
        seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in langs.dictionary.to_pylist()], dtype=np.uint64)
        owner = np.repeat(langs.indices.to_numpy(), np.diff(found.offsets))
        units = joined_units(seeds[owner], hashes[distinct.indices.to_numpy()])
        yield langs.dictionary.take(pa.array(owner)), found.words, units, found.pieces


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, unit, n): how often each word stands in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for langs, words, units, _ in _block_units(batch):
                distinct, first, times = np.unique(units, return_index=True, return_counts=True)
                at = pa.array(first)
                columns = [langs.take(at), words.take(at), pa.array(distinct.view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "unit", "n"])

    counted = docs.mapInArrow(count, "lang string, phrase string, unit long, n long")
    return counted.groupBy("lang", "phrase", "unit").agg(F.sum("n").alias("n"))


def frequent_units(phrases: DataFrame) -> Units:
    """The bit table of all ``phrases`` (unit, n), and the ranks of the most frequent ones."""
    bit = F.pmod("unit", F.lit(SIEVE_BITS)) + 1
    filled = (
        phrases.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    sieve = np.zeros(SIEVE_BITS // 8, dtype=np.uint8)
    for part, bits in filled.collect():  # one row for each 4 kB of the table
        sieve[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    head = phrases.orderBy(F.desc("n"), "unit").limit(TILE * TILES).select("unit").collect()
    return Units(sieve, np.array([r[0] for r in head], dtype=np.int64).view(np.uint64))


def counted_pairs(left: np.ndarray, right: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of units and how often each occurs."""
    by_unit = np.argsort(head)
    ranks = []
    for units in (left, right):
        place = np.minimum(np.searchsorted(head[by_unit], units), max(len(head) - 1, 0))
        ranks.append(np.where(head[by_unit][place] == units, by_unit[place], -1) if len(head) else np.full(len(units), -1))
    row, column = ranks
    direct = (row >= 0) & (column >= 0)
    found = []
    tile = np.where(direct, row // TILE * TILES + column // TILE, -1)
    order = np.argsort(tile, kind="stable")
    edges = np.searchsorted(tile[order], np.arange(TILES * TILES + 1))
    for number in range(TILES * TILES):
        inside = order[edges[number] : edges[number + 1]]
        cells = row[inside] % TILE * TILE + column[inside] % TILE
        if len(cells) * 16 > TILE * TILE:
            counts = np.bincount(cells, minlength=TILE * TILE)
            cells = np.flatnonzero(counts)
            counts = counts[cells]
        else:
            cells, counts = np.unique(cells, return_counts=True)
        at, across = divmod(number, TILES)
        found.append((head[at * TILE + cells // TILE], head[across * TILE + cells % TILE], counts))
    rest = order[: edges[0]]
    _, first, counts = np.unique(joined_units(left[rest], right[rest]), return_index=True, return_counts=True)
    found.append((left[rest[first]], right[rest[first]], counts))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def pair_counts(docs: DataFrame, size: int, units: Broadcast) -> DataFrame:
    """(left, right, n): neighbouring frequent phrases of ``size`` words, overlapping in all but one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting = units.value, []

        def rows() -> pa.RecordBatch:
            left, right, times = counted_pairs(*map(np.concatenate, zip(*waiting, strict=True)), known.head)
            waiting.clear()
            columns = [pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(times)]
            return pa.RecordBatch.from_arrays(columns, ["left", "right", "n"])

        for batch in batches:
            for _, _, phrases, pieces in _block_units(batch):
                for _ in range(size - 1):
                    phrases = joined_units(phrases[:-1], phrases[1:])
                may = known.may_be_frequent(phrases)
                pairs = np.flatnonzero(may[:-1] & may[1:] & (pieces[size:] == pieces[: len(pieces) - size])[: len(may)])
                waiting.append((phrases[pairs], phrases[pairs + 1]))
                if sum(len(w[0]) for w in waiting) > PAIRS_KEPT:
                    yield rows()
        if waiting:
            yield rows()

    counted = docs.mapInArrow(count, "left long, right long, n long")
    return counted.groupBy("left", "right").agg(F.sum("n").alias("n"))


@F.arrow_udf(LongType())
def _unit(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(joined_units(left.to_numpy().view(np.uint64), right.to_numpy().view(np.uint64)).view(np.int64))


def frequent_phrases(docs: DataFrame, words: DataFrame, most_words: int, min_count: int) -> DataFrame:
    """(lang, phrase, n, size): every phrase of up to ``most_words`` words that occurs ``min_count`` times."""
    enough = F.col("n") >= min_count
    last_word = F.element_at(F.split("phrase", " "), -1)
    current = words.where(enough)
    found = [current.select("lang", "phrase", "n", F.lit(1).alias("size"))]
    for size in range(1, most_words):
        units = docs.sparkSession.sparkContext.broadcast(frequent_units(current))
        if not len(units.value.head):
            break
        pairs = pair_counts(docs, size, units).where(enough)
        left = current.select(F.col("unit").alias("left"), "lang", F.col("phrase").alias("start"))
        right = current.select(F.col("unit").alias("right"), last_word.alias("end"))
        named = pairs.join(left, "left").join(right, "right")
        current = write_once(
            named.select("lang", F.concat_ws(" ", "start", "end").alias("phrase"), _unit("left", "right").alias("unit"), "n"),
            "phrases",
        )
        found.append(current.select("lang", "phrase", "n", F.lit(size + 1).alias("size")))
    return reduce(DataFrame.unionByName, found)


def _part(first: int | Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def scored_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, n, score) of phrases of two words and more, by their weakest cut.

    Cutting a phrase in two gives ``1000 a n / (l r)``, rounded down, from the counts of
    the phrase, its parts and all words. The products are exact decimals. Of equal cuts
    the first counts.
    """
    counts = phrases.select("lang", "phrase", F.col("n").alias("count"))
    cuts = (
        phrases.where("size > 1")
        .select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", "size", "a", "cut", _part(1, F.col("cut")).alias("head"),
                _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"))
        .join(counts.withColumnsRenamed({"phrase": "head", "count": "l"}), ["lang", "head"])
        .join(counts.withColumnsRenamed({"phrase": "tail", "count": "r"}), ["lang", "tail"])
        .join(totals, "lang")
    )
    exact = "cast(a as decimal(18,0)) * cast(n as decimal(16,0)) * 1000 div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r", "n"))
    return cuts.groupBy("lang", "phrase", "size", "a").agg(weakest.alias("w")).select(
        "lang", "phrase", "size", "a", "w.l", "w.r", "w.n", "w.score"
    )


def without_fragments(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` without phrases inside a longer one that has ``percent`` of their occurrences.

    A phrase inside a much longer one is also inside one that is a single word longer and
    at least as frequent, so only those are compared.
    """
    words = F.split("phrase", " ")
    longer = scored.where("size > 2").select("lang", "a", words.alias("words"), (F.col("size") - 1).alias("rest"))
    inside = longer.select("lang", "a", F.explode(F.array(_part(1, F.col("rest")), _part(2, F.col("rest")))).alias("phrase"))
    most = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))
    return scored.join(most, ["lang", "phrase"], "left").where(kept).drop("longer")


def collocations(
    docs: DataFrame, most_words: int = 5, min_count: int = 100, top: int = 2000, fragment_percent: int = 100
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language of ``docs`` (lang, text).

    Words are lower-cased in A-Z and stand between spaces and tabs; phrases don't cross
    ``. , ; : ! ?`` or a line break. Equal scores go to the more frequent phrase, then to
    the first in byte order. A null text counts as empty, a null language as ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = write_once(word_counts(texts), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = write_once(frequent_phrases(texts, words, most_words, min_count), "frequent-phrases")
    best = without_fragments(scored_phrases(phrases, totals), fragment_percent)
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # A language may hold most phrases: buckets of it are cut down first, then what is left of them.
    best = best.withColumn("bucket", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for group in (["lang", "bucket"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
