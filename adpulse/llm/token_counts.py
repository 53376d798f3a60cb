"""How many tokens each text has, without keeping the tokens.

Texts are cut where a token always ends: before a space or line break that follows a
visible character, and before a CJK comma or full stop that follows an ideograph. The
tokens of the parts are then those of the text. Equal parts are encoded once per block, in
batches of about equal size in bytes, so that neither a long text nor a full partition
needs more memory than a short one.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.text_arrays import utf8_bytes
from adpulse.llm.word_columns import blocks

BATCH_BYTES = 250_000  # bytes that one call of the tokenizer encodes

_CJK_STOPS = ("、".encode(), "。".encode(), "，".encode())


@cache
def _tokenizer(definition: str) -> tuple[Tokenizer, bool]:
    """The tokenizer, and whether its texts may be cut; one for each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    by_bytes = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    marks = parts["added_tokens"]
    marks_stay_whole = all(m["content"].isascii() and not (m["lstrip"] or m["rstrip"]) for m in marks) and not any(
        c.isspace() for m in marks for c in m["content"]
    )
    return tokenizer, bool(by_bytes and not parts["normalizer"] and marks_stay_whole)


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes before which a new token starts, whatever stands around them.

    A character that could be a white space outside ASCII counts as one.
    """
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[at >= 3]
    one, two, three = data[at - 1], data[at - 2], data[at - 3]
    visible = (one > 0x20) & (one < 0x7F)
    wide = (one >= 0x80) & (two != 0xC2) & ~np.isin(three, (0xE1, 0xE2, 0xE3))
    cuts = [at[visible | wide]]
    for mark in _CJK_STOPS:
        at = np.flatnonzero(data[2:] == mark[2])
        at = at[(data[at] == mark[0]) & (data[at + 1] == mark[1]) & (at >= 3)]
        cuts.append(at[(data[at - 3] >= 0xE4) & (data[at - 3] <= 0xE9)])
    return np.concatenate(cuts)


def _encoded_lengths(tokenizer: Tokenizer, parts: pa.Array) -> np.ndarray:
    """The number of tokens of each part, encoded in batches of about ``BATCH_BYTES``."""
    ends = np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = np.flatnonzero(np.diff(ends // BATCH_BYTES, prepend=0))
    lengths = []
    for first, end in zip([0, *edges], [*edges, len(parts)], strict=True):
        encoded = tokenizer.encode_batch_fast(parts.slice(first, end - first).to_pylist(), add_special_tokens=False)
        lengths.extend(map(len, encoded))
    return np.array(lengths, dtype=np.int64)


def text_lengths(texts: pa.Array, definition: str) -> np.ndarray:
    """The number of tokens of each text; 0 for a null."""
    tokenizer, may_cut = _tokenizer(definition)
    data, bounds = utf8_bytes(texts)
    cuts = np.unique(np.concatenate([bounds, safe_cuts(data)] if may_cut else [bounds]))
    parts = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    distinct = parts.dictionary_encode()
    lengths = _encoded_lengths(tokenizer, distinct.dictionary)[distinct.indices.to_numpy()]
    until = np.concatenate([[0], np.cumsum(lengths)])
    return np.diff(until[np.searchsorted(cuts, bounds)])


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text; 0 for a null or empty one.

    ``tokenizer_file`` is a tokenizer definition in JSON on the machine that starts the
    job. Its special tokens count as one token where a text contains them; none are added.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        runs = [text_lengths(texts.slice(first, end - first), definition) for first, end in blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *runs]))

    return count(text)
