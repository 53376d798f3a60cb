"""Device identity of an event.

An event may carry up to fifteen device identifiers. Each non-empty one is
normalised as prefix + upper-cased value (full Unicode, no trimming). The list of
all of them, in priority order, identifies the device; the first one is the
event's user key. Null counts as "".
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.schema import DEVICE_ID_PREFIXES


def _entry(column: str, prefix: str) -> Column:
    value = F.col(column)
    return F.when(F.coalesce(value, F.lit("")) != "", F.concat(F.lit(prefix), F.upper(value)))


def device_id_entries(prefixes=DEVICE_ID_PREFIXES) -> list[Column]:
    """One nullable normalised identifier per identifier column, in priority order."""
    return [_entry(c, p) for c, p in prefixes]


def device_ids(prefixes=DEVICE_ID_PREFIXES) -> Column:
    """All normalised identifiers of the event in priority order; empty when anonymous."""
    return F.array_compact(F.array(*device_id_entries(prefixes)))


def user_key(prefixes=DEVICE_ID_PREFIXES) -> Column:
    """The highest-priority normalised identifier; null for an anonymous event."""
    return F.coalesce(*device_id_entries(prefixes))


def has_device_id(prefixes=DEVICE_ID_PREFIXES) -> Column:
    """True when any identifier column is non-empty.

    Written on the bare columns so the predicate reaches the Parquet scan;
    a null column compares as null, which the OR treats like "".
    """
    return reduce(or_, [F.col(c) != "" for c, _ in prefixes])
