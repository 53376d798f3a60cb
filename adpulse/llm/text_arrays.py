"""Words of many texts at once, as flat arrays of 64-bit hashes.

The functions work on the UTF-8 bytes of an Arrow string column with numpy, so no
Python object is made per word. A word is a run of bytes outside a table of separators
(by default ``[\\x20\\x09-\\x0D]``), with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 250_000  # texts are hashed in blocks of about this size, cut at white space

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = SPACE.copy()  # white space and ASCII punctuation
PUNCTUATION[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept, as every block needs it."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES * 5 // 4), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's offsets in them; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _block_words(data: np.ndarray, breaks: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of one block; a word also ends at each break."""
    word = ~separators[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    first[breaks] = word[breaks]
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[breaks - 1] = word[breaks - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts]), starts


def word_hashes(texts: pa.Array, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the hash of every word, text after text; text i has those from
    offsets[i] to offsets[i + 1]. Equal words have equal hashes in every run."""
    data, bounds = utf8_bytes(texts)
    hashes, starts, at = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):  # on to the next white space, so that no word is cut
            space = np.flatnonzero(SPACE[data[end : end + BLOCK_BYTES]])
            end = end + int(space[0]) if len(space) else min(end + BLOCK_BYTES, len(data))
            if len(space):
                break
        inside = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end, "left")]
        found, where = _block_words(data[at:end], inside - at, separators)
        hashes.append(found)
        starts.append(where + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds, "left")


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each position; len(words) - n + 1 values, or none."""
    total = max(0, len(words) - n + 1)
    out = np.zeros(total, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words[i : i + total]
    return mixed(out)


def text_blocks(
    texts: pa.Array, separators: np.ndarray = SPACE
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word hashes, offsets) for runs of whole texts of about ``BLOCK_BYTES`` bytes."""
    bounds = np.cumsum([0, *pc.binary_length(texts).fill_null(0).to_pylist()])
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
        yield first, *word_hashes(texts.slice(first, end - first), separators)
        first = end


def long_list(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A column of lists of 64-bit integers from flat values and offsets."""
    flat = pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, type=pa.int64())
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), flat)


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and offsets of a column of lists of 64-bit integers without nulls."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), offsets
