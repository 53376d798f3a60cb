"""The queries over stored tables against plain Python versions, on tables with nulls and repeated rows."""

import hashlib
import os
import re
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from adpulse.llm import queries
from adpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark):
    folder = os.environ["TEST_DATA_DIR"].rstrip("/") + "/odd"
    return folder, [(r.doc_id, r.text or "") for r in read_table(spark, folder, "documents").collect()]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_lines_of_ten_documents_are_left_out(spark, documents):
    folder, rows = documents
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[key(line)].add(i)
    expected = Counter()
    for i, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < 10]
        expected[i, len(lines), len(lines) - len(kept), digest("\n".join(kept))] += 1
    assert Counter(tuple(r) for r in queries.documents_without_repeated_lines(spark, folder).collect()) == expected


def test_the_longest_of_equal_texts_stays(spark, documents):
    folder, rows = documents
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text)
    groups = defaultdict(list)
    for i, text in rows:
        groups[plain(text)].append((-len(text), i))
    expected = Counter()
    for i, text in rows:
        group = groups[plain(text)]
        expected[i, min(group)[1], len(group), i == min(group)[1], digest(plain(text))] += 1
    assert Counter(tuple(r) for r in queries.exact_copy_groups(spark, folder).collect()) == expected


def test_shards_hold_equal_counts_and_number_their_rows(spark, documents):
    folder, rows = documents
    got = queries.document_shards(spark, folder).collect()
    expected = Counter((i, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows", None) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32, r.law, r.grown_shard) for r in got) == expected
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_tokens_are_counted_and_packed_whole(spark, documents):
    folder, rows = documents
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for _, t in rows]
    counted = Counter((i, len(t.encode()), len(x), len(x) > 512) for (i, t), x in zip(rows, ids, strict=True))
    assert Counter(tuple(r) for r in queries.document_token_counts(spark, folder).collect()) == counted

    pieces = queries.packed_sequences(spark, folder).collect()
    whole = Counter((i, len(x) + 1, zlib.crc32(array("I", [*x, 0]).tobytes())) for (i, _), x in zip(rows, ids, strict=True) if len(x) < 2048)
    # Pieces of cut documents have a number or a start above 0, or are followed by such a piece.
    cut = {r.doc_id for r in pieces if r.piece}
    assert Counter((r.doc_id, r.length, r.ids_crc32) for r in pieces if r.doc_id not in cut) == Counter(
        {k: n for k, n in whole.items() if k[0] not in cut}
    )
    assert sum(r.length for r in pieces) == sum(len(x) + 1 for x in ids)
    filled = defaultdict(list)
    for r in pieces:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
