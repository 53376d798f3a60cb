"""Joins against lookup tables whose key is unique.

Spark decides by the lookup's size in bytes (``spark.sql.autoBroadcastJoinThreshold``)
whether to broadcast it. Otherwise both sides are shuffled once. Hot keys are then split
by adaptive execution's skew-join handling. Fact rows with a null key match nothing, but a
shuffle would send them all to one task. Where there may be many, ``unkeyed_by`` names the
columns by which they are dealt out instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left", unkeyed_by: Sequence[str] = ()
) -> DataFrame:
    """``facts`` joined to ``lookup`` on ``keys`` (unique in ``lookup``), reading each side once.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``left`` preserves the
    rows of ``facts``. With ``unkeyed_by``, the keys have the same types on both sides.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if not unkeyed_by:
        return facts.join(lookup, keys, how)
    # Both sides are dealt by a hash of the key, too; only rows without a key have another one there.
    dealt = F.xxhash64(*keys)
    unkeyed = reduce(or_, [F.col(k).isNull() for k in keys])
    apart = F.xxhash64(*[F.col(f"`{c}`") for c in unkeyed_by])
    return (
        facts.withColumn("_dealt", F.when(unkeyed, apart).otherwise(dealt))
        .join(lookup.withColumn("_dealt", dealt), ["_dealt", *keys], how)
        .drop("_dealt")
    )


def anti_join(facts: DataFrame, exclude: DataFrame, keys: list[str], unkeyed_by: Sequence[str] = ()) -> DataFrame:
    """Fact rows whose key is absent from ``exclude``; rows with a null key are kept."""
    return lookup_join(facts, exclude.select(*keys).distinct(), keys, "left_anti", unkeyed_by)
