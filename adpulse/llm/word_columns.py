"""The words of many texts as one Arrow column, cut out of the UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adpulse.llm.text_arrays import utf8_bytes

BLOCK_BYTES = 4_000_000  # whole texts are taken in blocks of about this size

WORD, SPACE, BREAK = 0, 1, 2  # what a byte is: part of a word, between words, or the end of a piece

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def byte_kinds(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """The kind of each of the 256 byte values; bytes that are not named belong to words."""
    kinds = np.full(256, WORD, dtype=np.uint8)
    kinds[list(spaces)] = SPACE
    kinds[list(breaks)] = BREAK
    return kinds


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts, in order, with A-Z lower-cased.

    Text i has the words from ``offsets[i]`` to ``offsets[i + 1]``. Words that no break
    and no end of a text separates have the same number in ``pieces``.
    """

    words: pa.Array
    offsets: np.ndarray
    pieces: np.ndarray


def words_of(texts: pa.Array, kinds: np.ndarray) -> Words:
    """The words of ``texts``; a null has none."""
    end, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), end, nothing)
    data, bounds = utf8_bytes(ended)
    kind = kinds[data]
    kind[bounds[1:] - 1] = BREAK
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.equal(kind, WORD, out=inside[1:])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(~inside[1:] & inside[:-1])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = _LOWER[data[inside[1:]]]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    pieces = np.searchsorted(np.flatnonzero(kind == BREAK), starts)
    return Words(words, np.searchsorted(starts, bounds), pieces)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """(first, end) of runs of whole texts with about ``size`` bytes each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, end
        first = end
