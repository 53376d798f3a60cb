"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from array import array
from functools import cache

import tiktoken

# How the vocabulary's own tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_WORDS_KEPT = 50_000  # about 10 MB for each Python worker


class _NotAlone(Exception):
    """A word whose tokens depend on what follows it."""


class TokenEncoder:
    """Encodes texts to little-endian 32-bit ids, keeping the ids of words it has met.

    A space after a character that is not white space always starts a new token, so the
    text between two such spaces has the same ids wherever it stands. Special tokens are
    pairs of a text without white space and its id; each is one token wherever it stands.
    """

    def __init__(self, ranks: bytes, special: tuple[tuple[str, int], ...] = ()):
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bpe = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens=dict(special))
        self._words = _Words(self._ids)

    def _ids(self, text: str) -> bytes:
        return array("I", self._bpe.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if len(self._words) > MOST_WORDS_KEPT:
            self._words.clear()
        try:
            if rest and (not first or first[-1].isspace()):
                raise _NotAlone
            return self._ids(first) + b"".join(map(self._words.__getitem__, rest))
        except _NotAlone:
            return self._ids(text)


class _Words(dict):
    """Ids of each word with the space before it."""

    def __init__(self, ids):
        self._ids = ids

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _NotAlone
        self[word] = found = self._ids(" " + word)
        return found


@cache
def encoder(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> TokenEncoder:
    """One encoder for each Python process and vocabulary."""
    return TokenEncoder(ranks, special)
