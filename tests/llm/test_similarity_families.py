"""Linked documents among many that share much of their text, against a comparison of all pairs."""

import random

import pytest

from adpulse.llm import jaccard_join
from adpulse.llm.jaccard_join import jaccard_components, least_shared_outside


def fresh(r, n):
    return [f"u{r.getrandbits(60)}" for _ in range(n)]


def filled_template(r, template, every):
    """The template with a word of its own in place of every so many words."""
    return [w if i % every else f"u{r.getrandbits(60)}" for i, w in enumerate(template)]


def shingles(text, n):
    w = text.split()
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def components(texts, n, percent):
    sets, label = [shingles(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if label[i] != label[j] and 100 * shared >= percent * (len(a) + len(sets[j]) - shared) and a:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return dict(enumerate(label))


def family_texts(seed):
    """Made-up texts: filled templates, cut and extended copies, and chains of small changes."""
    r = random.Random(seed)
    texts = []
    for _ in range(3):
        template, shared = fresh(r, 150), fresh(r, 25)
        texts += [filled_template(r, template, r.choice([25, 40, 60, 90])) for _ in range(25)]
        texts += [filled_template(r, template, 50) + shared for _ in range(10)]
        texts += [template[r.randrange(30) : 150 - r.randrange(30)] + fresh(r, r.randrange(20)) for _ in range(25)]
        step = list(template)
        for _ in range(15):
            at = r.randrange(len(step) - 6)
            step = step[:at] + fresh(r, r.randrange(6)) + step[at + r.randrange(6) :]
            texts.append(step)
    r.shuffle(texts)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("seed,n,percent", [(1, 3, 90), (2, 5, 80), (3, 1, 80)])
def test_families_equal_all_pairs(spark, seed, n, percent):
    texts = family_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.component_id for row in jaccard_components(docs, n, percent).collect()}
    assert got == components(texts, n, percent)


def test_template_texts_are_not_compared_in_all_pairs(spark, monkeypatch):
    compared = []
    original = jaccard_join._compared

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return original(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_compared", counted)

    def comparisons(n):
        r = random.Random(5)
        template = fresh(r, 200)
        rows = [(i, " ".join(filled_template(r, template, 30))) for i in range(n)]
        compared.clear()
        result = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
        assert all(row.doc_id == row.component_id for row in result)
        return sum(compared)

    assert 0 < comparisons(800) <= 6 * max(200, comparisons(200))


def test_nearly_linked_texts_take_few_rounds(spark, monkeypatch):
    rounds = []
    original = jaccard_join._next_groups
    monkeypatch.setattr(jaccard_join, "_next_groups", lambda *args: rounds.append(1) or original(*args))
    monkeypatch.setattr(jaccard_join, "TILE", 20)
    r = random.Random(11)
    template = fresh(r, 200)
    texts = []
    for _ in range(110):  # any two of them share about 89 % of their words
        own = set(r.sample(range(200), r.choice([5, 6, 6, 7])))
        texts.append(" ".join(f"u{r.getrandbits(60)}" if i in own else w for i, w in enumerate(template)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.component_id for row in jaccard_components(docs, 1, 90).collect()}
    assert got == components(texts, 1, 90)
    assert 0 < len(rounds) <= 3


def test_texts_that_share_many_signatures_have_few_hubs(spark, monkeypatch):
    hubs = []
    original = jaccard_join._compared

    def counted(pairs, sets, percent, common=None):
        if common:
            hubs.append((pairs.count(), pairs.select("set_id").distinct().count()))
        return original(pairs, sets, percent, common)

    monkeypatch.setattr(jaccard_join, "_compared", counted)
    r = random.Random(3)
    template = fresh(r, 200)
    texts = [" ".join(filled_template(r, template, 25) + fresh(r, r.randrange(12))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(row.doc_id == row.component_id for row in jaccard_components(docs, 5, 80).collect())
    pairs, sets = hubs[0]
    assert 0 < pairs <= 2 * sets


def test_frequent_elements_come_from_compared_sets_only(spark):
    sets = spark.createDataFrame([(1, [5, 6]), (2, [5, 7]), (3, [8, 9]), (4, [8, 9])], "set_id long, elements array<long>")
    pairs = spark.createDataFrame([(1, 3), (2, 3), (2, 4)], "set_id long, hub long")
    elements, times = jaccard_join._common_elements(pairs, sets)
    assert (elements[:-1].tolist(), times[:-1].tolist()) == ([5], [2])


def test_sketches_rule_out_most_hubs_of_texts_that_are_not_linked(spark, monkeypatch):
    found, compared = [], []
    hub_pairs, comparison = jaccard_join._hub_pairs, jaccard_join._compared
    monkeypatch.setattr(jaccard_join, "_hub_pairs", lambda members: found.append(hub_pairs(members)) or found[-1])
    monkeypatch.setattr(jaccard_join, "_compared", lambda pairs, *rest: compared.append(pairs) or comparison(pairs, *rest))
    r = random.Random(9)
    template = fresh(r, 200)
    texts = [" ".join(filled_template(r, template, 25)) for _ in range(60)]
    texts += [texts[0] + " more", texts[1] + " more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    linked = {row.doc_id: row.component_id for row in jaccard_components(docs, 5, 80).collect()}
    assert linked == {**{i: i for i in range(60)}, 60: 0, 61: 1}
    assert compared[0].count() * 2 < found[0].count()


def test_linked_sets_share_elements_outside_the_smallest():
    r = random.Random(7)
    tried = 0
    for _ in range(20_000):
        a, b, h = (set(r.sample(range(24), r.randrange(10, 24))) for _ in range(3))
        hub, a, b = sorted((a, b, h), key=len)
        like = lambda x, y: 100 * len(x & y) >= 80 * len(x | y)
        if like(a, b) and not (like(a, hub) and like(b, hub)):
            tried += 1
            outside = len((a & b) - hub)
            assert outside >= least_shared_outside(len(a), len(hub), len(a & hub), 80)
            assert outside >= least_shared_outside(len(b), len(hub), len(b & hub), 80)
    assert tried > 100
