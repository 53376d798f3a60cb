"""Stores that grow, short benchmark items, and shard moves that take many rounds."""

import random
from collections import Counter

import pyspark.sql.functions as F

from adpulse.llm.decontamination import benchmark_overlaps
from adpulse.llm.exact_copies import exact_copies
from adpulse.llm.line_store import add_documents, empty_store, remove_documents, without_repeated_lines
from adpulse.llm.sharding import balanced_labels


def pages(spark, first, n_lines):
    """Two documents with the same ``n_lines`` lines."""
    text = "\n".join(f"line {first + i}" for i in range(n_lines))
    return spark.createDataFrame([(first, text), (first + 1, text)], "doc_id long, text string")


def test_line_filters_grow_with_the_store(spark):
    few, many = pages(spark, 0, 500), pages(spark, 10_000, 20_000)
    small = add_documents(empty_store(spark, min_docs=2), few)
    store = add_documents(small, many)
    assert store.filters.agg(F.sum(F.size("spare"))).first()[0] == 0
    assert store.filters.count() == small.filters.count() == 64
    both = few.unionByName(many)
    assert [r.text for r in without_repeated_lines(store, both).collect()] == [""] * 4
    back = remove_documents(store, many)
    kept = {r.doc_id: r.n_dropped for r in without_repeated_lines(back, both).collect()}
    assert kept == {0: 500, 1: 500, 10_000: 0, 10_001: 0}


def test_short_benchmark_items_are_found_word_for_word(spark):
    r = random.Random(3)
    texts = [[r.choice("abcdefgh") for _ in range(r.randrange(30))] for _ in range(60)]
    items = [[r.choice("abcdefgh") for _ in range(n)] for n in (1, 2, 3, 3, 4, 4, 5, 5)]
    expected = Counter(
        (d, i, at, len(item), len(item))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        for at in range(len(text) - len(item) + 1)
        if text[at : at + len(item)] == item
    )
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert Counter(tuple(row) for row in benchmark_overlaps(docs, benchmark).collect()) == expected


def test_moves_go_on_while_they_bring_groups_together(spark):
    # Groups fill nearly all shards and few documents are free to make room, so moves take many rounds.
    groups = [g for g in range(70) for _ in range(12)] + [None] * 40
    random.Random(2).shuffle(groups)
    first = {}
    links = [(i, first[g]) for i, g in enumerate(groups) if g is not None and first.setdefault(g, i) != i]
    nodes = spark.range(len(groups)).select(F.col("id").alias("node"))
    links = spark.createDataFrame(links, "node long, other long")

    def split_links(labels):
        shard = {r.node: r.shard for r in labels.collect()}
        counts = Counter(shard.values())
        assert max(counts.values()) - min(counts.values()) <= 1
        return sum(shard[r.node] != shard[r.other] for r in links.collect())

    assert split_links(balanced_labels(nodes, links, 8)) < split_links(balanced_labels(nodes, links, 8, rounds=6))


def test_digests_only_where_texts_repeat(spark):
    long = "x" * 300
    rows = [(1, "a b"), (2, "ab"), (3, "c"), (4, long + "1"), (5, long + "2"), (6, None), (7, " ")]
    got = {r.doc_id: r for r in exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in got.items() if r.text_sha256} == {1, 2, 6, 7}
    assert {i for i, r in got.items() if r.kept} == {1, 3, 4, 5, 7}
