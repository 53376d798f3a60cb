"""User tag profiles: how many of a device user's events carry each tag.

Anonymous events are dropped; every other event is keyed by its highest-priority
normalised device identifier. The aggregation is on (user_key, tag), so a hot user
(a placeholder identifier shared by many devices) is spread over its tags, and
map-side combining collapses repeats before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.identity import has_device_id, user_key
from adpulse.operators.tagging import Tagger, event_tag_rows, tagger_columns
from adpulse.schema import DEVICE_ID_PREFIXES


def identifiable_events(
    events: DataFrame, extra_columns: Sequence[str] = (), prefixes=DEVICE_ID_PREFIXES
) -> DataFrame:
    """Events with at least one device identifier, with their ``user_key``.

    ``prefixes`` is the (column, prefix) priority table. The identifier test is on
    bare columns, so it is pushed into the Parquet scan.
    """
    return events.where(has_device_id(prefixes)).select(user_key(prefixes).alias("user_key"), *extra_columns)


def user_tag_profiles(
    events: DataFrame,
    dictionary: DataFrame,
    stop_words: DataFrame,
    districts: DataFrame | None = None,
    taggers: Sequence[Tagger] = (),
    tagger_inputs: Sequence[str] = (),
    prefixes=DEVICE_ID_PREFIXES,
) -> DataFrame:
    """(user_key, tag, weight): weight is the number of the user's events with the tag.

    ``taggers`` are caller-supplied tag expressions added to the standard ones;
    ``tagger_inputs`` names the extra event columns they read; ``prefixes`` is the
    device-identifier priority table that picks the user key.
    """
    needed = list(dict.fromkeys(tagger_columns(districts is not None) + list(tagger_inputs)))
    keyed = identifiable_events(events, needed, prefixes)
    rows = event_tag_rows(keyed, dictionary, stop_words, carry=("user_key",), districts=districts, taggers=taggers)
    return rows.groupBy("user_key", "tag").agg(F.count(F.lit(1)).alias("weight"))


def profile_maps(profiles: DataFrame) -> DataFrame:
    """(user_key, tags): each user's whole profile as one tag -> weight map.

    A user's map holds one entry per distinct tag, so its size is bounded by the tag
    vocabulary, not by the user's event count.
    """
    entries = F.collect_list(F.struct("tag", "weight"))
    return profiles.groupBy("user_key").agg(F.map_from_entries(entries).alias("tags"))


def profile_lines(profiles: DataFrame) -> DataFrame:
    """One text line per user: ``(user,List((tag,n), (tag,n)))``, tags in ascending order."""
    entries = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    pairs = F.transform(entries, lambda e: F.format_string("(%s,%d)", e["tag"], e["weight"]))
    line = F.format_string("(%s,List(%s))", F.col("user_key"), F.array_join(pairs, ", "))
    return profiles.groupBy("user_key").agg(line.alias("value"))


def tag_user_counts(profiles: DataFrame) -> DataFrame:
    """(tag, users, events): users carrying each tag and the events behind them."""
    return profiles.groupBy("tag").agg(F.count(F.lit(1)).alias("users"), F.sum("weight").alias("events"))

