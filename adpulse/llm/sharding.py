"""Even shards that keep linked documents together, by balanced label propagation.

Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs"
(WSDM 2013). Documents start dealt out evenly. In each round a document wishes to move to
the shard where most of its neighbours are, and wishes are granted under quotas: a move
from one shard to another needs a move back, either another document's wish or a
document without links, which is as well placed anywhere. Shard sizes thus never change.

Two linked documents never chase each other: in one round only the later of them follows
the earlier, in the next only the earlier follows the later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import write_once
from adpulse.llm.ranks import with_rank


def _wishes(labels: DataFrame, links: DataFrame) -> DataFrame:
    """(node, source, target) of every document that has more neighbours elsewhere."""
    votes = (
        links.join(labels.select(F.col("node").alias("other"), "shard"), "other")
        .groupBy("node", "shard")
        .agg(F.count("*").alias("votes"))
    )
    best = votes.groupBy("node").agg(
        F.max(F.struct("votes", -F.col("shard"))).alias("top"), F.map_from_entries(F.collect_list(F.struct("shard", "votes"))).alias("by_shard")
    )
    wished = best.join(labels, "node").select(
        "node", F.col("shard").alias("source"), (-F.col("top.col2")).alias("target"), "top.votes",
        F.coalesce(F.col("by_shard")[F.col("shard")], F.lit(0)).alias("here"),
    )
    return wished.where("votes > here").select("node", "source", "target")


def _quotas(wishes: DataFrame, free: DataFrame) -> DataFrame:
    """For each pair of shards, how many wishes are granted and which free documents move back.

    Both tables have at most a row for each pair of shards.
    """
    wanted = wishes.groupBy("source", "target").agg(F.count("*").alias("wanted"))
    back = wanted.select(F.col("source").alias("target"), F.col("target").alias("source"), F.col("wanted").alias("returned"))
    room = free.groupBy(F.col("shard").alias("target")).agg(F.count("*").alias("room"))
    earlier = Window.partitionBy("target").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    return (
        wanted.join(back, ["source", "target"], "left")
        .join(room, "target", "left")
        .na.fill(0, ["returned", "room"])
        .withColumn("excess", F.greatest(F.col("wanted") - F.col("returned"), F.lit(0)))
        .withColumn("begin", F.least("room", F.coalesce(F.sum("excess").over(earlier), F.lit(0))))
        .withColumn("end", F.least("room", F.col("begin") + F.col("excess")))
        .withColumn("granted", F.least("wanted", "returned") + F.col("end") - F.col("begin"))
    )


def balanced_labels(nodes: DataFrame, links: DataFrame, shards: int, rounds: int | None = None) -> DataFrame:
    """(node, shard) for ``nodes`` (node numbered from 0 without gaps), counts at most one apart.

    ``links`` (node, other) name linked nodes, node > other. Rounds go on until two in a row
    move nothing, or up to ``rounds``. Where every document is linked with the first of its
    group only, each move puts more links inside shards, so this ends; with other links,
    documents may follow each other in circles and ``rounds`` should be set.
    """
    linked = links.select("node").unionByName(links.select(F.col("other").alias("node"))).distinct()
    labels = write_once(
        nodes.select("node", (F.col("node") % shards).cast("int").alias("shard"))
        .join(linked.withColumn("linked", F.lit(True)), "node", "left")
        .na.fill(False, ["linked"]),
        "shard-labels",
    )
    idle = step = 0
    while idle < 2 and (rounds is None or step < rounds):
        ways = links if step % 2 == 0 else links.select(F.col("other").alias("node"), F.col("node").alias("other"))
        step += 1
        wishes = write_once(_wishes(labels, ways), "shard-wishes")
        free = labels.where("not linked")
        quotas = write_once(_quotas(wishes, free), "shard-quotas")
        if quotas.where("granted > 0").isEmpty():
            idle += 1
            continue
        idle = 0
        granted = (
            with_rank(wishes, ["source", "target"], ["node"], "number")
            .join(quotas.select("source", "target", "granted"), ["source", "target"])
            .where("number < granted")
            .select("node", F.col("target").alias("moved"))
        )
        spans = quotas.where("end > begin").select(F.col("target").alias("shard"), F.col("source").alias("moved"), "begin", "end")
        returned = (
            with_rank(free.select("node", "shard"), ["shard"], ["node"], "number")
            .join(spans, "shard")
            .where("number >= begin and number < end")
            .select("node", "moved")
        )
        labels = write_once(
            labels.join(granted.unionByName(returned), "node", "left").select(
                "node", F.coalesce("moved", "shard").alias("shard"), "linked"
            ),
            "shard-labels",
        )
    return labels.select("node", "shard")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): ``docs`` (doc_id, text) in shards of equal counts.

    Documents with equal texts are linked, each to the first of them, and share a shard
    unless they are too many for one; then they are placed like documents without copies,
    and make room for others. Counts differ by one at most. slot numbers the rows
    of a shard from 0. size is the UTF-8 length plus one; a null text has size 1 and the
    checksum of an empty text. Rows that repeat a doc_id or have none are rows like all others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    rows = write_once(rows, "shard-rows")
    nodes = write_once(with_rank(rows, [], ["doc_id", "text_hash", "text_crc32", "size"], "node"), "shard-nodes")
    key = ["text_hash", "text_crc32", "size"]
    largest = -(-nodes.count() // shards)  # rows of a shard
    groups = nodes.groupBy(*key).agg(F.min("node").alias("other"), F.count("*").alias("n"))
    first = groups.where(F.col("n").between(2, largest)).drop("n")
    links = write_once(nodes.join(first, key).where("node != other").select("node", "other"), "shard-links")
    placed = nodes.join(balanced_labels(nodes, links, shards), "node")
    return with_rank(placed, ["shard"], ["node"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
