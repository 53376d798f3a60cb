"""Documents linked by the Jaccard similarity of their word n-grams, found with PartEnum.

Method (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006):
sets of similar size fall into one band. For each band the domain of n-grams is cut
into partitions, and a set's signatures are hashes of what it holds in single
partitions. Two sets of a and b elements with a similarity of at least p percent differ
in at most k = (a + b) * (100 - p) / (100 + p) elements, so at most k partitions differ.
Each set signs for its k + 1 fullest partitions. The fullest one that is the same in both
comes after differing ones only, so both sign for it; and sets that merely share a passage
seldom agree in a full partition. A set near the upper end of its band also signs for the
next one.

Large groups of equal signatures are not expanded into pairs:

1. Every set in a group is compared with one hub, the set that shares most signatures.
   Linked sets merge into components, which settles every group that is now in one.
2. In each other group, every set is compared with one that is no larger than any of them;
   groups with many sets in common have the same one. If two sets are linked, but not both
   of them with that smallest set, they share elements that it lacks.
   A prefix filter over those elements, rarest first, deals the sets into new groups. Texts
   that differ from a template in words of their own share no such element and part here.
3. Step 2 is repeated until no group is left. Groups of a few sets are compared in pairs.
   Sets that are all nearly linked with each other hardly part in step 2, so "a few" grows
   with every round: the number of rounds grows with the logarithm of the largest group.

The result is exact: no pair above the threshold is lost, none below it is linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import write_once
from adpulse.llm.text_arrays import list_values, long_list, mixed, ngram_hashes, text_blocks
from adpulse.operators.components import connected_components

BAND_WIDTH = 1.5  # the largest set of a band is about this many times its smallest
WANTED_BITS = 2**22
SAMPLED_SETS = 20_000  # sets, about, that tell which elements are frequent; this only affects speed
FREQUENT_ELEMENTS = 2**20  # so many of them are told apart by how frequent they are; likewise
SMALL_GROUP = 32  # sets of a group that are compared in pairs at first
GROUP_GROWTH = 4  # each round compares groups in pairs that are so many times as large
HUB_DOUBLINGS = 2  # a group's hub is looked for over 2 to the power of this many smaller and smaller sets
TILE = 1_000  # sets of a group, about, that one task compares with as many others


def _band_edges() -> np.ndarray:
    edges = [1]
    while edges[-1] < 2**40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_WIDTH)))
    return np.array(edges)


EDGES = _band_edges()


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct n-grams of a text, as sorted hashes; a shorter text is one n-gram."""
    if not len(words):
        return words
    hashes = np.sort(ngram_hashes(words, min(n, len(words))))  # several times as fast as np.unique
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def set_signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures: any two sets of at least ``percent`` similarity share one."""
    size = len(elements)
    band = int(np.searchsorted(EDGES, size, "right")) - 1
    bands = [band, band + 1] if 100 * size >= percent * EDGES[band + 1] else [band]
    values, out = mixed(elements), []
    for b in bands:
        largest = int(EDGES[b + 1]) - 1
        parts = largest * (100 - percent) // percent + 2
        partner = min(largest, 100 * size // percent)
        needed = (size + partner) * (100 - percent) // (100 + percent) + 1
        part = (elements % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, dtype=np.uint64)
        np.add.at(sums, part, values)
        counts = np.bincount(part, minlength=parts)
        filled = np.count_nonzero(counts)
        chosen = np.argsort(-counts, kind="stable")[: min(needed, filled)].astype(np.uint64)
        salt = mixed(np.array([b + 1], dtype=np.uint64))
        out.append(mixed(sums[chosen] + mixed(chosen + salt)))
        if filled < needed:  # two such sets may only have empty partitions in common
            out.append(salt)
    return np.concatenate(out)


def _set_ids(n: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, at in text_blocks(batch["text"]):
                sets = [shingle_set(words[at[i] : at[i + 1]], n) for i in range(len(at) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(sets)),
                        pa.array([len(s) for s in sets], type=pa.int64()),
                        pa.array([_set_id(s) for s in sets], type=pa.int64()),
                    ],
                    ["doc_id", "n_shingles", "set_id"],
                )

    return name


def _signatures(n: int, percent: int):
    """The signatures of all texts; a task signs once for texts that have the same set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = set()
        for batch in batches:
            for _, words, at in text_blocks(batch["text"]):
                ids, signatures = [0], [np.zeros(0, dtype=np.uint64)]
                for i in np.flatnonzero(np.diff(at)):
                    s = shingle_set(words[at[i] : at[i + 1]], n)
                    if (name := _set_id(s)) not in signed:
                        signed.add(name)
                        ids.append(name)
                        signatures.append(set_signatures(s, percent))
                owners = np.repeat(np.array(ids, dtype=np.int64), [len(x) for x in signatures])
                flat = np.concatenate(signatures).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(owners)], ["signature", "set_id"])

    return sign


def _set_id(elements: np.ndarray) -> int:
    total = np.array([len(elements)], dtype=np.uint64) + mixed(elements).sum(dtype=np.uint64)
    return int(mixed(total).view(np.int64)[0])


def sketch(elements: np.ndarray) -> np.ndarray:
    """How many elements fall into each of about a third as many cells, at most 255."""
    cells = 1 << max(3, int(len(elements) // 3).bit_length())
    return np.minimum(np.bincount((elements % np.uint64(cells)).astype(np.int64), minlength=cells), 255).astype(np.uint8)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """A lower bound, from their sketches, of how many elements only one of two sets has."""
    a, b = sorted((a.astype(np.int64), b.astype(np.int64)), key=len)
    if len(a) < len(b):
        if b.max() == 255:  # a full cell may hold more, so it can't be added up
            return 0
        b = np.minimum(b.reshape(-1, len(a)).sum(0), 255)
    return int(np.abs(a - b).sum())


def _whole_sets(n: int, wanted):
    """The sets whose id falls on a wanted bit."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, at in text_blocks(batch["text"]):
                ids, sets = [], [np.zeros(0, dtype=np.uint64)]
                for i in range(len(at) - 1):
                    s = shingle_set(words[at[i] : at[i + 1]], n)
                    if wanted.value[(name := _set_id(s)) % WANTED_BITS]:
                        ids.append(name)
                        sets.append(s)
                offsets = np.cumsum([len(x) for x in sets])
                sizes = pa.array(np.diff(offsets), type=pa.int64())
                sketches = pa.array([sketch(x).tobytes() for x in sets[1:]], type=pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, type=pa.int64()), sizes, long_list(np.concatenate(sets), offsets), sketches],
                    ["set_id", "size", "elements", "sketch"],
                )

    return build


def least_shared_outside(size: int, hub_size: int, inside: int, percent: int) -> int:
    """How many elements outside its hub a set shares with any set that it is linked with.

    ``inside`` is how many it shares with the hub. This holds for partners that are no smaller
    than the hub, unless both are linked with the hub.
    """
    whole = 100 + percent
    partner = max(100 * hub_size, percent * size)  # the smallest possible one, times 100
    least = -((100 * whole * inside - percent * (100 * size + partner)) // (100 * whole))
    if whole * inside >= percent * (size + hub_size):  # linked with the hub, so the partner isn't
        least = max(least, percent * (size - hub_size) // whole + 1)
    return max(1, least)


def _comparison(percent: int, common=None):
    """For pairs of a set and its hub: whether they are linked, and how many elements they share.

    With ``common``, ``prefix`` has elements that the hub lacks, the rarest first, as far as
    a set linked with this one must have one of them in its own prefix.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, i), (right, j) = list_values(batch["elements"]), list_values(batch["hub_elements"])
            linked, inside, prefix = [], [], [np.zeros(0, dtype=np.int64)]
            for k in range(batch.num_rows):
                elements, hub = left[i[k] : i[k + 1]], right[j[k] : j[k + 1]]
                at = np.searchsorted(hub.view(np.uint64), elements.view(np.uint64))
                held = hub[np.minimum(at, len(hub) - 1)] == elements
                shared = int(np.count_nonzero(held))
                inside.append(shared)
                linked.append(100 * shared >= percent * (len(elements) + len(hub) - shared))
                if common is None:
                    continue
                own = elements[~held]
                keep = len(own) - least_shared_outside(len(elements), len(hub), shared, percent) + 1
                if keep > 0:
                    frequent, times = common.value
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    prefix.append(own[np.lexsort((own, np.where(frequent[at] == own, times[at], 0)))[:keep]])
                else:
                    prefix.append(own[:0])
            offsets = np.cumsum([len(x) for x in prefix]) if common else np.zeros(batch.num_rows + 1, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["set_id"],
                    batch["hub"],
                    pa.array(linked, type=pa.bool_()),
                    pa.array(np.diff(i), type=pa.int64()),
                    pa.array(inside, type=pa.int64()),
                    long_list(np.concatenate(prefix), offsets),
                ],
                ["set_id", "hub", "linked", "size", "inside", "prefix"],
            )

    return compare


def shared_signatures(signed: DataFrame) -> DataFrame:
    """The different rows of ``signed`` (signature, set_id) whose signature several sets have.

    Most signatures belong to one set. Its smallest and largest owner tell whether a signature is
    shared, and the few shared ones are kept in a hash table, so the others are neither made
    distinct nor sorted. No task gathers all rows of a frequent signature, as a window would.
    """
    owners = signed.groupBy("signature").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
    shared = owners.where("first < last").select("signature")
    # A semi join would move below the shuffle of ``signed``, which then ran twice.
    return signed.join(shared.hint("shuffle_hash"), "signature").distinct()


def _common_elements(pairs: DataFrame, sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent elements of a sample of the sets of ``pairs``, sorted, and how many of these hold them."""
    compared = pairs.select("set_id").distinct()
    step = max(1, compared.count() // SAMPLED_SETS)
    sampled = compared.where(F.pmod("set_id", F.lit(step)) == 0)  # at most about twice SAMPLED_SETS, so it can be broadcast
    rows = (
        sets.join(F.broadcast(sampled), "set_id", "left_semi")
        .select(F.explode("elements").alias("element"))
        .groupBy("element")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .orderBy(F.desc("n"), "element")
        .limit(FREQUENT_ELEMENTS)
        .toArrow()
        .sort_by("element")
    )
    # The last entry is there so that the arrays are never empty.
    return np.append(rows["element"].to_numpy(), 2**63 - 1), np.append(rows["n"].to_numpy(), 0)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int, common=None) -> DataFrame:
    """``pairs`` (set_id, hub), a written table, with the exact comparison of their sets."""
    sets = sets.select("set_id", "elements")
    hubs = sets.select(F.col("set_id").alias("hub"), F.col("elements").alias("hub_elements"))
    hubs = hubs.join(pairs.select("hub"), "hub", "left_semi")  # other sets needn't be moved
    return (
        pairs.join(sets, "set_id")
        .join(hubs, "hub")
        .select("set_id", "hub", "elements", "hub_elements")
        .mapInArrow(
            _comparison(percent, common),
            "set_id long, hub long, linked boolean, size long, inside long, prefix array<long>",
        )
    )


def _hub_pairs(members: DataFrame) -> DataFrame:
    """(set_id, hub): every set with the hub of each signature it shares.

    A hub is the set with the most fellow members over all its signatures: the text that
    others were copied from is closest to all of them and so shares the most.
    """
    groups = members.groupBy("signature").agg(F.count("*").alias("fellows"))
    rank = members.join(groups, "signature").groupBy("set_id").agg(F.sum("fellows").alias("rank"))
    hubs = (
        members.join(rank, "set_id")
        .groupBy("signature")
        .agg(F.max(F.struct("rank", "set_id")).alias("top"))
        .select("signature", F.col("top.set_id").alias("hub"))
    )
    return members.join(hubs, "signature").where("set_id != hub").select("set_id", "hub").distinct()


def _unsettled(rows: DataFrame, labels: DataFrame, least: int = 2) -> DataFrame:
    """``rows`` (family, set_id, size, ...) of families of ``least`` or more sets in several components.

    Each row gets its component as label, its family's number of sets, and its smallest set as hub,
    with that set's size.
    """
    named = rows.join(labels.select(F.col("node").alias("set_id"), F.col("component").alias("label")), "set_id", "left")
    named = named.withColumn("label", F.coalesce("label", "set_id"))
    families = (
        named.groupBy("family")
        .agg(
            F.count("*").alias("members"),
            F.min(F.struct("size", "set_id")).alias("smallest"),
            F.min("label").alias("low"),
            F.max("label").alias("high"),
        )
        .where((F.col("low") < F.col("high")) & (F.col("members") >= least))
        .select("family", "members", F.col("smallest.set_id").alias("hub"), F.col("smallest.size").alias("hub_size"))
    )
    return named.join(families, "family")


def _with_few_hubs(groups: DataFrame) -> DataFrame:
    """(set_id, hub): every set with a hub for each of its families, no larger than any set there.

    A family's smallest set mostly lies in other families too, and some of these have a smaller
    one. That one serves this family as well, and so on. So sets that share many signatures are
    compared with one or two hubs, not with another one for each signature.
    """
    lowest = groups.groupBy("set_id").agg(F.min(F.struct("hub_size", "hub")).alias("lowest"))
    hubs = (
        groups.select("hub")
        .distinct()
        .join(lowest.select(F.col("set_id").alias("hub"), F.col("lowest.hub").alias("lowest")), "hub")
    )
    hubs = write_once(hubs, "jaccard-hubs")
    for _ in range(HUB_DOUBLINGS):
        further = hubs.select(F.col("hub").alias("lowest"), F.col("lowest").alias("further"))
        hubs = hubs.join(further, "lowest").select("hub", F.col("further").alias("lowest"))
    return (
        groups.select("set_id", "hub")
        .distinct()
        .join(hubs, "hub")
        .where("set_id != lowest")
        .select("set_id", F.col("lowest").alias("hub"))
        .distinct()
    )


def _pairs_of_small(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (set_id, hub) of different components in one family that share enough to be linked.

    Both have at most ``left`` elements in common outside the family's hub, and inside it
    at most what each has there. A family is dealt into tiles, and each two tiles meet apart
    from the others, so that no task compares all of a large family.
    """
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    dealt = groups.withColumn("tile", F.pmod(F.xxhash64("set_id"), tiles).cast("int"))
    partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a = dealt.select("*", F.col("tile").alias("row"), F.explode(F.sequence("tile", tiles - 1)).alias("column"))
    b = dealt.select("*", F.explode(F.sequence(F.lit(0), "tile")).alias("row"), F.col("tile").alias("column"))
    a, b = a.repartition(partitions, "family", "row", "column").alias("a"), b.alias("b")
    outside = F.least("a.left", "b.left") + F.least("a.inside", "b.inside")
    return (
        a.join(
            b,
            (F.col("a.family") == F.col("b.family"))
            & (F.col("a.row") == F.col("b.row"))
            & (F.col("a.column") == F.col("b.column"))
            & ((F.col("a.row") < F.col("a.column")) | (F.col("a.set_id") > F.col("b.set_id")))
            & (F.col("a.label") != F.col("b.label"))
            & (outside * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent),
        )
        .select(F.greatest("a.set_id", "b.set_id").alias("set_id"), F.least("a.set_id", "b.set_id").alias("hub"))
        .distinct()
    )


def _next_groups(stars: DataFrame, labels: DataFrame) -> DataFrame:
    """Sets compared with one hub, dealt into a family for each element of their prefixes."""
    rows = _unsettled(stars.withColumnRenamed("hub", "family"), labels)
    return rows.select(
        "family", "set_id", "size", "inside", F.posexplode("prefix").alias("place", "element")
    ).select(
        F.xxhash64("family", "element").alias("family"),
        "set_id",
        "size",
        "inside",
        (F.col("size") - F.col("inside") - F.col("place")).alias("left"),
    )


def _within_reach(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose sketches rule a link out; much less to move than whole sets."""

    @F.arrow_udf("boolean")
    def reach(a: pa.Array, n: pa.Array, b: pa.Array, m: pa.Array) -> pa.Array:
        rows = zip(a.to_pylist(), n.to_pylist(), b.to_pylist(), m.to_pylist(), strict=True)
        return pa.array(
            [
                least_difference(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)) * (100 + percent)
                <= (i + j) * (100 - percent)
                for x, i, y, j in rows
            ],
            type=pa.bool_(),
        )

    small = sets.select("set_id", "size", "sketch")
    hubs = small.select(F.col("set_id").alias("hub"), F.col("size").alias("hub_size"), F.col("sketch").alias("hub_sketch"))
    joined = pairs.join(small, "set_id").join(hubs, "hub")
    return joined.where(reach("sketch", "size", "hub_sketch", "hub_size")).select(pairs.columns)


def _edges(compared: DataFrame) -> DataFrame:
    return (
        compared.where("linked")
        .select(F.greatest("set_id", "hub").alias("hi"), F.least("set_id", "hub").alias("lo"))
        .distinct()
    )


def _components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the linked sets among ``members`` (signature, set_id)."""
    pairs = write_once(_within_reach(_hub_pairs(members), sets, percent), "jaccard-pairs")
    labels = connected_components(_edges(write_once(_compared(pairs, sets, percent), "jaccard-stars")))
    sizes = sets.select("set_id", "size", F.lit(0).cast("long").alias("inside"), F.col("size").alias("left"))
    groups = members.withColumnRenamed("signature", "family").join(sizes, "set_id")
    # Of two sets with a signature, one is the other's hub, so it is known whether they are linked.
    groups = write_once(_unsettled(groups, labels, least=3), "jaccard-groups")
    common, few = None, SMALL_GROUP
    while not groups.isEmpty():
        small = _pairs_of_small(groups.where(F.col("members") <= few), percent)
        small = write_once(_within_reach(small, sets, percent), "jaccard-pairs")
        large = write_once(_with_few_hubs(groups.where(F.col("members") > few)), "jaccard-pairs")
        # Only these sets are dealt out by their elements, now and in later rounds.
        common = common or sets.sparkSession.sparkContext.broadcast(_common_elements(large, sets))
        stars = write_once(_compared(large, sets, percent, common), "jaccard-stars")
        found = _edges(stars).unionByName(_edges(_compared(small, sets, percent)))
        known = labels.select(F.col("node").alias("hi"), F.col("component").alias("lo"))
        labels = connected_components(known.unionByName(found).distinct())
        groups = write_once(_unsettled(_next_groups(stars, labels), labels), "jaccard-groups")
        few *= GROUP_GROWTH
    return labels


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs`` (doc_id, text, ...).

    Documents are linked when their sets of ``words``-word n-grams have a Jaccard
    similarity of at least ``percent`` percent; component_id is the smallest doc_id
    reachable over links. A text with fewer words is one n-gram. A null, empty or blank
    text has no n-grams and is its own component. Rows without a doc_id link like
    others but never name a component, unless it has no other rows: then it is null.
    Rows that repeat a doc_id stay separate rows. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    named_sets = write_once(
        texts.mapInArrow(_set_ids(words), "doc_id long, n_shingles long, set_id long"), "jaccard-set-ids"
    )
    # Dealt out by signature once, rows are grouped, joined and made distinct without another shuffle.
    signed = texts.mapInArrow(_signatures(words, percent), "signature long, set_id long").repartition("signature")
    members = write_once(shared_signatures(signed), "jaccard-members")
    # Only sets that share a signature are built in full. The bit table has a fixed size; it
    # lets few others pass, and the joins below leave those out.
    context = docs.sparkSession.sparkContext
    bits = members.select(F.pmod("set_id", F.lit(WANTED_BITS)).cast("int").alias("bit")).distinct().toArrow()
    wanted = np.zeros(WANTED_BITS, dtype=bool)
    wanted[bits["bit"].to_numpy()] = True
    sets = write_once(
        texts.mapInArrow(_whole_sets(words, context.broadcast(wanted)), "set_id long, size long, elements array<long>, sketch binary")
        .dropDuplicates(["set_id"]),
        "jaccard-sets",
    )
    labels = _components(members, sets, percent)
    named = (
        named_sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    linked = named.where("n_shingles > 0")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        linked.join(smallest, "component")
        .select("doc_id", "n_shingles", "component_id")
        .unionByName(named.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )
