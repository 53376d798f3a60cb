"""Merging device identifiers into identities.

Two normalised identifiers are linked when one event lists both; an identity is a
connected component, named by its smallest identifier (code-point order). Each event
contributes a star (every identifier linked to the event's smallest), never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import ensure_checkpoint_dir
from adpulse.functions.identity import device_ids
from adpulse.operators.components import connected_components
from adpulse.operators.joins import lookup_join


def identifier_sets(events: DataFrame) -> DataFrame:
    """(ids): the non-empty normalised identifier list of every identified event."""
    return events.select(device_ids().alias("ids")).where(F.size("ids") > 0)


def identity_components(events: DataFrame) -> DataFrame:
    """(identifier, identity): the identifiers of all events, merged transitively.

    The events are read once: each identifier is paired with its event's smallest
    identifier, the distinct pairs are checkpointed, and both the links and the
    node list come from that table.
    """
    ensure_checkpoint_dir(events.sparkSession)
    pairs = (
        identifier_sets(events)
        .select(F.array_min("ids").alias("lo"), F.explode("ids").alias("hi"))
        .distinct()
        .checkpoint()
    )
    members = connected_components(pairs.where(F.col("hi") != F.col("lo")))
    # Every event's smallest identifier is paired with itself; all others are linked to a smaller one.
    own = pairs.where(F.col("hi") == F.col("lo")).select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.unionByName(own).groupBy(F.col("node").alias("identifier")).agg(F.min("component").alias("identity"))


def updated_identities(known: DataFrame, events: DataFrame) -> DataFrame:
    """(identifier, previous_identity, identity): ``known`` identities with the identifiers of new ``events`` merged in.

    ``known`` (identifier, identity) comes from earlier events, which are not needed again.
    Only the identities that new events mention form a graph, whose components say which
    of them are one; everything else keeps its identity. ``previous_identity`` is null for
    an identifier that was not known.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    before = known.select("identifier", F.col("identity").alias("previous_identity"))
    pairs = identifier_sets(events).select(F.array_min("ids").alias("first"), F.explode("ids").alias("identifier")).distinct()
    pairs = pairs.checkpoint()
    seen = lookup_join(pairs.select("identifier").distinct(), before, ["identifier"])
    seen = seen.withColumn("node", F.coalesce("previous_identity", "identifier")).checkpoint()
    nodes = seen.select("identifier", "node")
    linked = pairs.join(nodes, "identifier").join(nodes.withColumnsRenamed({"identifier": "first", "node": "other"}), "first")
    edges = linked.where("node != other").select(F.greatest("node", "other").alias("hi"), F.least("node", "other").alias("lo"))
    merged = connected_components(edges.distinct())

    new = seen.where("previous_identity is null").select("identifier", "previous_identity", "node")
    every = before.withColumn("node", F.col("previous_identity")).unionByName(new)
    return lookup_join(every, merged, ["node"]).select(
        "identifier", "previous_identity", F.coalesce("component", "node").alias("identity")
    )


def unified_profiles(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """(identity, tag, weight): user profiles re-keyed by identity and summed.

    Profiles are already aggregated per (user_key, tag), so the join moves one row
    per user and tag instead of one per event.
    """
    keyed = profiles.join(components.withColumnRenamed("identifier", "user_key"), "user_key")
    return keyed.groupBy("identity", "tag").agg(F.sum("weight").alias("weight"))
