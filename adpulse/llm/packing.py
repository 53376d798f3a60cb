"""Packing tokenised documents into training sequences of a fixed size.

Best-fit decreasing takes the pieces from the longest to the shortest and puts each into
the open sequence with the least room that still holds it. Pieces of one length are
interchangeable, and so are sequences with the same room left. The packing is therefore
worked out for lengths and counts alone: a table with a row for each length, at most as
many rows as a sequence has tokens, however large the corpus. The result says which
numbers of each length go to which sequences, and every piece finds its place by its
length and its number.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import write_once
from adpulse.llm.ranks import with_rank
from adpulse.llm.tokens import encoder

END_OF_TEXT = (("<|endoftext|>", 50256),)  # the special token of the byte-level vocabulary

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 0, special: tuple[tuple[str, int], ...] = END_OF_TEXT
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids, cut only if over ``size``.

    ``ranks_file`` is a .tiktoken vocabulary on the machine that starts the job. Every
    document ends with ``end_id``; a null or empty text has only that id. Of a longer
    document the first piece may be shorter, all others have ``size`` ids. ``special``
    lists the texts that are a single token, with their ids.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value, special).encode
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    rows.append((row, piece, a, b - a, zlib.crc32(memoryview(ids)[4 * a : 4 * b])))
            row, piece, *rest = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            columns = [batch["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


class RoomTree:
    """A segment tree over the room left in open sequences: finds the tightest that fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, room: int, sequences: int) -> None:
        at = room + self.leaves
        while at:
            self.open[at] += sequences
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that an open sequence has."""
        at = length + self.leaves
        while not self.open[at]:
            while at & 1:  # a right child: go up until there is a neighbour to the right
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Rows of (length, first number, first sequence, pieces in each sequence, offset): the
    pieces of that length from that number on fill sequence after sequence.
    """
    tree, ranges, placed, sequences = RoomTree(size), defaultdict(list), [], 0

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            ranges[room].append((first, n))
            tree.add(room, n)

    for length in sorted(counts, reverse=True):
        number, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                opened = -(-left // (size // length))
                put(size, sequences, opened)
                sequences += opened
                continue
            first, n = ranges[room].pop()
            tree.add(room, -n)
            each = min(room // length, left)
            used = min(n, left // each)
            placed.append((length, number, first, each, size - room))
            put(room - each * length, first, used)
            put(room, first + used, n - used)
            number, left = number + used * each, left - used * each
    return np.array(placed, dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, ranks_file: str, size: int = 2048) -> DataFrame:
    """``token_pieces`` of ``docs`` with sequence_id and offset, in few sequences of ``size`` ids.

    The pieces of a sequence follow each other from offset 0 without a gap. Rows that
    repeat a doc_id, or have none, are packed like all others. No documents, no rows.
    """
    pieces = write_once(token_pieces(docs, ranks_file, size), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit(counts, size)
    # One sorted key for each row of the plan: the length, then the first number.
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    first_of_length = {int(x): i for i, x in reversed(list(enumerate(plan[:, 0])))}

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        lengths, numbers = length.to_numpy(), number.to_numpy()
        at = np.zeros(len(lengths), dtype=np.int64)
        for x in np.unique(lengths):
            rows = lengths == x
            first = first_of_length[int(x)]
            end = first + int(np.count_nonzero(plan[:, 0] == x))
            at[rows] = first + np.searchsorted(plan[first:end, 1], numbers[rows], "right") - 1
        _, begin, sequence, each, offset = plan[at].T
        inside = numbers - begin
        columns = [pa.array(sequence + inside // each), pa.array(offset + inside % each * lengths)]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    ranked = with_rank(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "number")
    return ranked.withColumn("place", place("length", "number")).select(
        *pieces.columns, F.col("place.sequence_id").alias("sequence_id"), F.col("place.offset").alias("offset")
    )
