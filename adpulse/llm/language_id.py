"""The language of a text, by interpolated Kneser-Ney models of its characters.

One model of four-character sequences is trained for each language (Kneser and Ney,
"Improved Backing-off for M-gram Language Modeling", ICASSP 1995; interpolated form of
Chen and Goodman, 1998). A text gets the language whose model gives it the lowest
cross-entropy for each character. Characters become one of 64 symbols: 0 for everything
but letters, 1 to 26 for a to z, and 27 to 63 for all other letters by their code point,
so a sequence is a 24-bit number and every model has at most 2**24 of them. The models
are arrays sorted by that number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
BITS = 6
BLOCK = 1_000_000  # characters scored or counted at once
SURE_AT = 50  # characters after which more text does not make the score more certain


@cache
def _symbols() -> np.ndarray:
    letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    code = np.arange(0x110000)
    table = np.where(letters, 27 + code % 37, 0).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


def sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, sequence) for every character, in blocks: the character and the three before it."""
    at = 0
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    while at < len(texts):
        end = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:]), BLOCK)))
        lowered = [(t or "").lower() for t in texts.slice(at, end - at).to_pylist()]
        for first in range(0, max(1, max(map(len, lowered))), BLOCK):
            parts = [t[max(0, first - ORDER + 1) : first + BLOCK] for t in lowered]
            known = ORDER - 1 if first else 0  # characters before the block, kept as context
            gap = "\0" * (ORDER - 1)
            joined = gap + gap.join(parts)
            symbols = _symbols()[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)].astype(np.uint32)
            value = np.zeros(len(symbols) - ORDER + 1, dtype=np.uint32)
            for i in range(ORDER):
                value = (value << np.uint32(BITS)) | symbols[i : i + len(value)]
            lengths = np.array([max(0, len(p) - known) for p in parts])
            starts = np.cumsum([0, *(len(p) + ORDER - 1 for p in parts[:-1])]) + known
            text = np.repeat(np.arange(len(parts)), lengths)
            place = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            yield at + text, value[starts[text] + place]
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, sequence, n) over a whole partition."""
    langs: dict[str, int] = {}
    keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        lang = np.array([langs.setdefault(x, len(langs)) for x in batch["lang"].to_pylist()], dtype=np.uint64)
        for text, value in sequences(batch["text"]):
            found, n = np.unique((lang[text] << np.uint64(24)) | value, return_counts=True)
            keys, where = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, n]), len(keys)).astype(np.int64)
    names = pa.array(list(langs), type=pa.string())
    yield pa.RecordBatch.from_arrays(
        [names.take(pa.array((keys >> np.uint64(24)).astype(np.int64))), pa.array((keys & np.uint64(2**24 - 1)).astype(np.int64)), pa.array(counts)],
        ["lang", "sequence", "n"],
    )


@dataclass(frozen=True)
class CharacterModel:
    """Log-probability of each seen sequence, and what any other gets from the shorter model."""

    keys: np.ndarray  # sorted sequences
    log_p: np.ndarray
    log_backoff: np.ndarray  # by the three characters before
    log_lower: np.ndarray  # by the last three characters

    def score(self, value: np.ndarray) -> np.ndarray:
        unseen = self.log_backoff[value >> BITS] + self.log_lower[value & (2 ** (BITS * (ORDER - 1)) - 1)]
        at = np.minimum(np.searchsorted(self.keys, value), len(self.keys) - 1)
        return np.where(self.keys[at] == value, self.log_p[at], unseen)


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """An interpolated Kneser-Ney model from the counts of sorted sequences.

    The longest order uses the counts; each shorter one counts in how many different
    contexts its sequence occurs.
    """
    levels = [(keys, counts)]
    for order in range(ORDER - 1, 0, -1):
        seen = np.bincount(levels[-1][0] & (2 ** (BITS * order) - 1), minlength=2 ** (BITS * order))
        levels.append((np.flatnonzero(seen), seen[seen > 0]))
    lower = np.full(1, 1 / 2**BITS)  # every symbol alike
    for order, (seen, n) in zip(range(1, ORDER + 1), reversed(levels), strict=True):
        once, twice = np.count_nonzero(n == 1), np.count_nonzero(n == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        context = seen >> BITS
        contexts = 2 ** (BITS * (order - 1))
        total = np.bincount(context, n, contexts)
        backoff = np.where(total > 0, discount * np.bincount(context, minlength=contexts) / np.maximum(total, 1), 1.0)
        direct = (n - discount) / total[context]
        if order == ORDER:
            p = direct + backoff[context] * lower[seen & (len(lower) - 1)]
            return CharacterModel(seen, *(np.log(x).astype(np.float32) for x in (p, backoff, lower)))
        every = np.arange(contexts * 2**BITS)
        probability = backoff[every >> BITS] * lower[every & (len(lower) - 1)]
        probability[seen] += direct
        lower = probability
    raise AssertionError


@dataclass(frozen=True)
class LanguageModels:
    """All languages' log-probabilities side by side, for the sequences that any of them knows.

    ``limits`` is the cross-entropy above which a text is taken for none of the languages.
    """

    langs: list[str]
    keys: np.ndarray
    log_p: np.ndarray  # a column for each language
    log_backoff: np.ndarray
    log_lower: np.ndarray
    limits: np.ndarray

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: nats for each character by language, its characters, and whether it has letters."""
        row = np.full(2 ** (BITS * ORDER), -1, dtype=np.int32) if not hasattr(self, "_row") else self._row
        if not hasattr(self, "_row"):
            row[self.keys] = np.arange(len(self.keys))
            object.__setattr__(self, "_row", row)  # where a sequence stands in the sorted arrays
        total, size = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), dtype=np.int64)
        letters = np.zeros(len(texts), dtype=np.int64)
        for text, value in sequences(texts):
            if not len(text):
                continue
            first = text[0]
            n = text[-1] - first + 1
            text, at = text - first, row[value]
            new = np.flatnonzero(at < 0)
            before, last = value[new] >> BITS, value[new] & (2 ** (BITS * (ORDER - 1)) - 1)
            for lang in range(len(self.langs)):
                log_p = self.log_p[lang][at]
                log_p[new] = self.log_backoff[lang][before] + self.log_lower[lang][last]
                total[first : first + n, lang] -= np.bincount(text, log_p, n)
            size[first : first + n] += np.bincount(text, minlength=n)
            letters[first : first + n] += np.bincount(text[(value & (2**BITS - 1)) > 0], minlength=n)
        return total / np.maximum(size, 1)[:, None], size, letters > 0


def fit_languages(docs: DataFrame) -> LanguageModels:
    """Models of every lang in ``docs`` (text, lang), counted over all whole texts.

    Rows without a lang or text are left out. The limits for rejection leave out one in a
    thousand of a language's own documents, measured on all of them.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    rows = (
        known.mapInArrow(_count, "lang string, sequence long, n long")
        .groupBy("lang", "sequence")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    models = {}
    for lang, part in rows.sort_values("sequence").groupby("lang"):
        models[lang] = kneser_ney(part["sequence"].to_numpy(), part["n"].to_numpy())
    keys = np.unique(rows["sequence"].to_numpy(dtype=np.int64))
    stacked = [np.stack([f(m) for m in models.values()]) if models else np.zeros((0, 1)) for f in (
        lambda m: m.score(keys), lambda m: m.log_backoff, lambda m: m.log_lower)]
    free = LanguageModels(list(models), keys, *stacked, np.full(len(models), np.inf))
    if not models:
        return free
    own = known.select("lang", language(F.col("text"), free).alias("found")).where("found.lang = lang")
    limits = {r["lang"]: r["limit"] for r in own.groupBy("lang").agg(F.percentile_approx("found.entropy", 0.999).alias("limit")).collect()}
    return LanguageModels(free.langs, keys, *stacked, np.array([limits.get(x, np.inf) for x in free.langs]))


def language(text: Column, models: LanguageModels) -> Column:
    """A struct of lang, score (0 to 1), entropy and accepted for a whole text.

    lang is the best language even where accepted is false, which says that the text is
    unlike all of them. Texts that are null or have no letter are ``und`` with score 0.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(models)

    @F.arrow_udf("lang string, score double, entropy double, accepted boolean")
    def identify(texts: pa.Array) -> pa.Array:
        m = shared.value
        entropy, size, letters = m.entropies(texts)
        if not m.langs:
            entropy, letters = np.zeros((len(texts), 1)), np.zeros(len(texts), dtype=bool)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(texts)), best]
        score = 1 / np.exp((lowest[:, None] - entropy) * np.minimum(size, SURE_AT)[:, None]).sum(1)
        names = pa.array([m.langs[b] if ok else "und" for b, ok in zip(best, letters, strict=True)], type=pa.string())
        accepted = letters & (lowest <= m.limits[best]) if m.langs else letters
        return pa.StructArray.from_arrays(
            [names, pa.array(np.where(letters, score, 0.0)), pa.array(lowest), pa.array(accepted)],
            ["lang", "score", "entropy", "accepted"],
        )

    return identify(text)
