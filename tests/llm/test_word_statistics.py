"""Token counts, resampling and phrases against plain Python versions, on small invented texts with odd rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import phrases
from adpulse.llm.importance_sampling import resample
from adpulse.llm.packing import token_pieces
from adpulse.llm.phrases import collocations, counted_pairs
from adpulse.llm.token_counts import text_lengths, token_count

COLUMNS = "doc_id long, text string, lang string, n long, rank string, words string"  # the last three clash with names used inside


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    texts = [" ".join(f"w{min(r.randrange(1, 40), r.randrange(1, 40))}" for _ in range(r.randrange(0, 60))) for _ in range(120)]
    texts += ["New York City, new york\tcity; NEW YORK CITY!\nnew york"] * 12
    texts += ["é, Été été.été 中文 中文 中文", "the the the the the the the", " \t ", "", None, None, "x" * 70 + " one"]
    texts += [" ".join(texts[:120])]
    return [(i, t, ("en", "fr", None)[i % 3], None, "", "y") for i, t in enumerate(texts)] + [(3, "again w1 w2", "en", 1, "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made-up texts for the test, with marks and white space that a tokenizer treats in its own way.
ODD_TEXTS = [
    "", None, " ", "\n\n  a  b\n c", "end<|endoftext|>of text <|endoftext|>", "it's  don't 'll", "中文，中文。 中文、文", "a　 b  c \n d",
    "é é́ x", "tab\t\tx \r\n y", "12 3456 7.8,9", "\x1c a\x85 b", "word " * 3000, "x" * 5000, "🙂 🙂\n🙂", "</s> <s>[INST]", "​ ​ a",
]


def test_token_counts_equal_those_of_whole_texts(spark, rows, docs, no_docs, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    r = random.Random(1)
    pieces = [" ", "\n", "  ", "a", "B1", "é", "。", "，", "中", "'s", "<|endoftext|>", "\t", " ", "　", ".", "٣"]
    texts = ODD_TEXTS + ["".join(r.choice(pieces) for _ in range(r.randrange(30))) for _ in range(3000)]
    with open(tokenizer_file, encoding="utf-8") as file:
        got = text_lengths(pa.array(texts), file.read())
    assert got.tolist() == [len(whole.encode(t or "", add_special_tokens=False)) for t in texts]

    counted = docs.withColumn("tokens", token_count(F.col("text"), tokenizer_file)).select("text", "tokens").collect()
    assert len(counted) == len(rows)
    assert all(n == len(whole.encode(t or "", add_special_tokens=False)) for t, n in counted)
    assert no_docs.select(token_count(F.col("text"), tokenizer_file)).count() == 0


def test_packed_ids_equal_those_of_whole_texts(spark, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    pieces = token_pieces(docs, tokenizer_file.replace(".json", ".tiktoken"), size=2048).collect()
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(p for p in pieces if p.doc_id == doc_id)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == len(ids)
        for p in own:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], dtype="<u4").tobytes())


def test_texts_stay_whole_for_a_tokenizer_that_joins_words(tokenizer_file):
    other = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    whole = Tokenizer.from_file(other)
    with open(other, encoding="utf-8") as file:
        got = text_lengths(pa.array(ODD_TEXTS), file.read())
    assert got.tolist() == [len(whole.encode(t or "", add_special_tokens=False)) for t in ODD_TEXTS]


def resampled(rows, target, percent, min_words, max_words, buckets, seed):
    """The definition of the drawing, one document after the other."""

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        runs = [" ".join(w[i : i + k]) for k in range(1, max_words + 1) for i in range(len(w) - k + 1)]
        return len(w), [zlib.crc32(f.encode()) % buckets for f in runs]

    found = [(r[0], *features(r[1])) for r in rows]
    source = Counter(b for _, _, f in found for b in f)
    wanted = Counter(b for t in target for b in features(t)[1])
    gains = [
        math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (wanted.total() + buckets))))
        for b in range(buckets)
    ]
    scored = []
    for doc_id, n, f in found:
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in f)
        scored.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    long_enough = sorted((s for s in scored if s[5] >= min_words), key=lambda s: (-s[3], s[0]))
    for rank, s in enumerate(long_enough[: percent * len(long_enough) // 100], 1):
        s[4] = rank
    return sorted((tuple(s[:5]) for s in scored), key=repr)


@pytest.mark.parametrize("max_words", [1, 2])
def test_resampling_follows_its_definition(spark, rows, docs, max_words):
    target = ["w1 w2 w3 new york", None, "", "New York W1-w2"]
    settings = {"percent": 30, "min_words": 5, "max_words": max_words, "buckets": 500, "seed": 7}
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), **settings)
    assert sorted(map(tuple, got.collect()), key=repr) == resampled(rows, target, **settings)


def test_rare_features_find_the_same_buckets(spark, rows, docs, monkeypatch):
    monkeypatch.setattr("adpulse.llm.importance_sampling.HEAD_FEATURES", 5)
    target = spark.createDataFrame([("w1 w2",)], "text string")
    got = resample(docs, target, percent=10, min_words=1, buckets=100)
    assert sorted(map(tuple, got.collect()), key=repr) == resampled(rows, ["w1 w2"], 10, 1, 2, 100, 0)


def test_resampling_of_nothing(docs, no_docs):
    assert resample(no_docs, docs).count() == 0
    assert resample(docs, no_docs, percent=100, min_words=0).where("rank is null").count() == 0


def strongest(rows, most_words, min_count, top, percent):
    """The phrases by their definition, from a count of every run of words."""
    total, counts = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            w = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, most_words + 1) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        frequent = [p for p in f if len(p) > 1 and f[p] >= min_count]
        for p in frequent:
            longer = [q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * f[q] < percent * f[p] for q in longer):
                score, cut = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top,percent", [(1000, 100), (7, 60)])
def test_phrases_follow_their_definition(rows, docs, top, percent):
    got = collocations(docs, most_words=4, min_count=4, top=top, fragment_percent=percent)
    want = strongest(rows, 4, 4, top, percent)
    assert any(p[2] == "new york city" for p in want)
    assert sorted(map(tuple, got.collect())) == want


def test_no_phrases(no_docs, docs):
    assert collocations(no_docs).count() == 0
    assert collocations(docs, min_count=10**6).count() == 0


def test_scores_of_counts_beyond_64_bits(spark):
    n = 9 * 10**14
    counts = [("en", "a", n // 3, 1), ("en", "b", n // 7, 1), ("en", "a b", n // 11, 2)]
    found = phrases.scored_phrases(
        spark.createDataFrame(counts, "lang string, phrase string, n long, size int"), spark.createDataFrame([("en", n)], "lang string, n long")
    )
    assert found.first()["score"] == 1000 * (n // 11) * n // ((n // 3) * (n // 7))


def test_tiles_and_coordinates_count_alike(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 8)
    r = np.random.default_rng(3)
    units = r.integers(0, 2**63, 60).astype(np.uint64)
    left, right = (units[np.minimum(r.integers(0, 60, 4000), r.integers(0, 60, 4000))] for _ in range(2))
    got = zip(*(x.tolist() for x in counted_pairs(left, right, units[:20])), strict=True)
    want = Counter(zip(left.tolist(), right.tolist(), strict=True))
    assert sorted(got) == sorted((a, b, n) for (a, b), n in want.items())
