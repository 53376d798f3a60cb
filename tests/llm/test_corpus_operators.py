"""Each operator against a brute-force version, on small invented texts with odd rows among them."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import chat, packing
from adpulse.llm.cuckoo import CuckooFilter
from adpulse.llm.decontamination import MASKS, benchmark_overlaps, longest_overlap
from adpulse.llm.exact_copies import exact_copies
from adpulse.llm.jaccard_join import jaccard_components, shared_signatures
from adpulse.llm.language_id import fit_languages, language
from adpulse.llm.line_store import add_documents, deduplicate_lines, document_lines, empty_store, remove_documents
from adpulse.llm.repeated_passages import repeated_passages
from adpulse.llm.sharding import shard_documents
from adpulse.llm.toxicity import fit_toxicity, toxicity_score

COLUMNS = "doc_id long, text string, keep_id long, n string"  # the last two clash with names used inside


def words(seed, n, kinds=5000):
    r = random.Random(seed)
    return [f"w{r.randrange(kinds)}" for _ in range(n)]


def changed(text, seed, times):
    r = random.Random(seed)
    out = list(text)
    for i in range(times):
        out[r.randrange(len(out))] = f"x{seed}-{i}"
    return out


@pytest.fixture(scope="module")
def rows():
    base, passage = words(1, 200), words(2, 60)
    texts = [" ".join(changed(base, i, i % 8)) for i in range(30)]  # near copies, closer and less close
    texts += [" ".join(words(100 + i, 80)) for i in range(20)]
    texts += [" ".join(words(200 + i, 40) + passage + words(300 + i, 40)) for i in range(3)]
    texts += ["same Text\nFooter", "sametext footer", "same Text\nFooter", "a b", "a b", " \n ", "", None, None]
    texts += [f"line {i}\n FOOTER line\t\nrest {i}" for i in range(11)] + [" ".join(words(9, 6000))]
    return [(i, t, None, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, None), (None, None, 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(docs, rows, n, percent):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    label = {i: i for i in sets if i is not None}
    for _ in range(len(label)):
        before = dict(label)
        for a in label:
            for b in label:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
        if before == label:
            break
    got = jaccard_components(docs, n, percent).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in got} == label
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_exact_copies_match_brute_force(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), i is None, i))
    expected = Counter()
    for plain, members in groups.items():
        best = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        digest = hashlib.sha256(plain.encode()).hexdigest()
        expected.update((i, best, len(members), i == best, digest) for _, _, i in members)
    assert Counter(tuple(r) for r in exact_copies(docs, digest_all=True).collect()) == expected


def test_repeated_lines_leave_every_document(docs, rows):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    held = Counter(k for _, t, *_ in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    expected = Counter()
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if held[key(x)] < 10]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = deduplicate_lines(docs, min_docs=10).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(tuple(r) for r in got) == expected
    assert sum(r.n_dropped for r in got) == 11


def test_line_store_forgets_removed_documents(spark, docs):
    first, second = docs.where("doc_id < 58"), docs.where("doc_id >= 58")
    once = add_documents(empty_store(spark, min_docs=3), first)
    back = remove_documents(add_documents(once, second), second)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, once.counts.collect()))
    assert document_lines(docs).count() > 0


def test_cuckoo_filter_has_no_false_negatives_and_forgets():
    keys = np.random.default_rng(1).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    held = CuckooFilter.for_keys(800)  # too small on purpose
    held.insert(keys[:2000])
    assert held.may_contain(keys[:2000]).all()
    held.remove(keys[:1000])
    assert held.may_contain(keys[1000:2000]).all()
    assert held.may_contain(keys[2000:]).mean() < 0.05


def test_shards_are_even_and_keep_copies_together(docs, rows):
    got = shard_documents(docs, shards=4).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    by_text = defaultdict(set)
    for r in got:
        by_text[r.text_crc32, r.size].add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())


def test_rare_languages_of_a_large_table_can_reject_texts(spark):
    common = spark.range(60_000).selectExpr("concat('the house number ', id) AS text", "'en' AS lang")
    rare = spark.createDataFrame([("дом у реки", "ru"), ("το σπίτι", "el"), ("בית ליד הנהר", "he")], "text string, lang string")
    models = fit_languages(common.unionByName(rare))
    assert models.langs == ["el", "en", "he", "ru"] and np.isfinite(models.limits).all()


def test_copies_share_a_shard_beside_a_group_too_large_for_one(spark):
    texts = ["large group"] * 300 + [f"group {i % 90}" for i in range(270)] + [f"single {i}" for i in range(30)]
    random.Random(5).shuffle(texts)
    got = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=8).collect()
    assert set(Counter(r.shard for r in got).values()) == {75}
    by_text = defaultdict(set)
    for r in got:
        by_text[texts[r.doc_id]].add(r.shard)
    assert [t for t, shards in by_text.items() if len(shards) > 1] == ["large group"]


def test_passages_shared_by_documents_are_found(docs, rows):
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert {50, 51, 52} <= set(found) and not set(range(30, 50)) & set(found)
    assert all(found[i].start_word == 40 and 60 <= found[i].n_words <= 61 for i in (50, 51, 52))


def test_benchmark_passages_are_found_despite_replaced_words(spark, docs):
    item = words(200, 40)[5:35]
    item[10] = item[20] = "other"
    items = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlaps(docs, items).collect()] == [(50, 7, 5, 30, 28)]


def test_benchmark_passages_are_found_wherever_a_word_is_replaced(spark, docs):
    items = []
    for n in (10, 13, 17):
        for place in range(n) if n > 10 else (0, 1, 8, 9):
            item = words(200, 40)[5 : 5 + n]
            item[place] = "other"
            items.append((100 * n + place, " ".join(item)))
    found = benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(50, i, 5, i // 100, i // 100 - 1) for i, _ in items]


def test_longest_overlap_equals_trying_all_stretches():
    r = random.Random(4)
    for _ in range(300):
        equal = np.array([r.random() < 0.75 for _ in range(r.randrange(1, 40))])
        stretches = itertools.combinations(range(len(equal) + 1), 2)
        longest = max((b - a for a, b in stretches if 5 * equal[a:b].sum() >= 4 * (b - a)), default=0)
        a, b = longest_overlap(equal, 0.8)
        assert b - a == longest and 5 * equal[a:b].sum() >= 4 * (b - a)


def test_every_way_to_replace_a_fifth_of_the_words_leaves_a_seed():
    # Longer passages, and those of lengths between these, hold one of these that is as similar.
    for n in (13, 15, 20, 25):
        replaced = np.array(list(itertools.combinations(range(n), n // 5)))
        equal = np.ones((len(replaced), n), dtype=bool)
        equal[np.arange(len(replaced))[:, None], replaced] = False
        seeds = [equal[:, [i + at for i in mask]].all(1) for mask in MASKS for at in range(n - mask[-1])]
        assert np.any(seeds, axis=0).all()


def test_shared_signatures_need_no_window(spark):
    signed = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 12), (3, 13), (3, 14)], "signature long, set_id long")
    got = shared_signatures(signed)
    assert sorted(map(tuple, got.collect())) == [(1, 10), (1, 11), (3, 12), (3, 13), (3, 14)]
    assert "Window" not in got._jdf.queryExecution().toString()


def test_unshared_signatures_are_shuffled_once_and_not_sorted(spark):
    signed = spark.range(4000).select((F.col("id") % 1900).alias("signature"), (F.col("id") % 950).alias("set_id"))
    signed = signed.where("signature != 7").unionByName(spark.createDataFrame([(7, 1), (7, 2), (7, 2)], "signature long, set_id long"))
    got = shared_signatures(signed.repartition("signature"))
    assert sorted(map(tuple, got.collect())) == [(7, 1), (7, 2)]
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and "ShuffledHashJoin" in plan and "Sort " not in plan


def test_rare_toxic_words_are_learned(spark):
    # Made-up texts: one in ten is marked and holds some of ten words that no other text has.
    r = random.Random(9)
    texts = [(i, " ".join(words(i, 60, 800) + [f"rude{r.randrange(10)}" for _ in range(3)] * (i % 10 == 0))) for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.where("doc_id < 2000").select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    unseen = docs.where("doc_id >= 2000").select("doc_id", toxicity_score(F.col("text"), fit_toxicity(docs, labels)).alias("s")).collect()
    found = [x.s >= 0.5 for x in unseen if x.doc_id % 10 == 0]
    wrong = [x.s >= 0.5 for x in unseen if x.doc_id % 10]
    assert sum(found) >= 0.9 * len(found) and sum(wrong) <= 0.01 * len(wrong)


def test_copies_and_leaks_are_dropped_row_by_row(spark, scratch):
    a, b, c, leak = (" ".join(words(seed, 40)) for seed in (41, 42, 43, 44))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, a), (2, a), (1, a), (1, a), (2, b), (None, c), (None, c), (3, ""), (None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (None, c), (3, ""), (None, None)])
    rows = [(1, a), (1, leak), (None, leak), (None, b)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b)])


def test_best_fit_equals_packing_piece_by_piece():
    r = random.Random(3)
    lengths = sorted((r.randrange(1, 101) for _ in range(700)), reverse=True)
    rooms = []
    for n in lengths:
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(100 - n)
    plan = packing.best_fit(dict(Counter(lengths)), 100)
    assert len({row[2] for row in plan.tolist() if row[4] == 0}) <= len(rooms)
    counts, used = Counter(lengths), Counter()
    ends = {}
    for length, number, first, each, _ in sorted(plan.tolist(), key=lambda x: (x[0], -x[1])):
        for i in range(number, ends.get(length, counts[length])):
            used[first + (i - number) // each] += length
        ends[length] = number
    assert sorted(used.values()) == sorted(100 - room for room in rooms)


def test_packed_tokens_leave_no_gaps(docs, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    placed = defaultdict(list)
    for r in packing.pack_documents(docs, ranks, 512).collect():
        placed[r.sequence_id].append((r.offset, r.length))
    for pieces in placed.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 512


def test_languages_and_toxic_words_are_learned(spark):
    r = random.Random(5)
    texts = [(i, " ".join(r.choice(["tha", "ing", "wer"] if i % 2 else ["oui", "eau", "que"]) for _ in range(40))) for i in range(200)]
    texts = [(i, t + (" awful" if i % 4 == 0 else ""), "ab"[i % 2]) for i, t in texts] + [(900, None, None), (901, "12 !", "a")]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    models = fit_languages(table.where("doc_id < 150"))
    found = {x.doc_id: x for x in table.select("doc_id", "lang", language(F.col("text"), models).alias("found")).collect()}
    assert all(found[i].found.lang == found[i].lang for i in range(200))
    assert found[900].found.lang == found[901].found.lang == "und"
    labels = table.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(table, labels, epochs=8)
    scores = {x.doc_id: x.s for x in table.select("doc_id", toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200)) and 0 <= scores[900] < 0.5


def test_roles_are_repaired_at_the_lowest_cost(spark):
    # Invented conversations.
    turns = [(1, 0, "User", "a"), (1, 1, "user", "b"), (1, 2, None, "c"), (2, 0, "assistant", None), (3, 2000, "user", "<|x")]
    got = defaultdict(str)
    for r in chat.repaired_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).orderBy("conv_id", "block", "place").collect():
        got[r.conv_id] += r.rendered
    turn = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert got[1] == turn("user", "a\nb") + turn("assistant", "c")
    assert got[2] == turn("user", "") + turn("assistant", "")
    assert got[3] == turn("user", "< |x") + turn("assistant", "")


@pytest.mark.parametrize("block_turns", [3, 1000])
def test_repaired_roles_cost_no_more_than_any_other_choice(spark, block_turns):
    r = random.Random(11)
    talks = {i: [r.choice(["system", "user", "assistant", "tool"]) for _ in range(r.randrange(1, 8))] for i in range(40)}
    talks[None] = ["user", "tool"]
    turns = [(i, t, role, f"{t}") for i, roles in talks.items() for t, role in enumerate(roles)]  # invented turns
    turns[5] = (*turns[5][:1], None, *turns[5][2:])

    def cost(roles, chosen):
        state, total = chat.START, 0.0
        for role, to in zip(roles, chosen, strict=True):
            total += chat.step_costs(role if role in chat.ROLES else None)[state, to]
            state = to
        return total + chat.INSERT * len(chat.AT_END[state])

    got = defaultdict(list)
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    result = chat.repaired_conversations(table, block_turns)
    for row in sorted(result.collect(), key=lambda x: (x.block, x.place)):
        got[row.conv_id].append((row.turn, row.new_role))
    given = defaultdict(list)
    for conversation, turn, role, _ in sorted(turns, key=lambda x: (x[0] is None, x[0] or 0, x[1] is None, x[1] or 0)):
        given[conversation].append((turn, role))
    assert set(got) == set(given)
    for conversation, rows in given.items():
        assert [t for t, _ in got[conversation]] == [t for t, _ in rows]
        roles = [role for _, role in rows]
        lowest = min(cost(roles, c) for c in itertools.product(range(3), repeat=len(roles)))
        assert cost(roles, [chat.ROLES.index(role) for _, role in got[conversation]]) == lowest


def test_empty_tables_give_no_rows(spark, no_docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    langs = no_docs.withColumn("lang", F.lit("x"))
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for result in (
        chat.repaired_conversations(turns), jaccard_components(no_docs), exact_copies(no_docs), deduplicate_lines(no_docs), shard_documents(no_docs),
        repeated_passages(no_docs), benchmark_overlaps(no_docs, items), packing.pack_documents(no_docs, ranks),
        no_docs.select(toxicity_score(F.col("text"), fit_toxicity(no_docs, labels))),
        no_docs.select(language(F.col("text"), fit_languages(langs))),
    ):
        assert result.count() == 0
