"""Values along the timeline of each key: what came last, running totals, and sessions.

A key may hold a large part of all events, such as a placeholder device or the busiest
order. Events of one key and second are summed up first, so a day of a key has at most
86,400 rows, which one task sorts. What passes from day to day is a single row for each
day. No task ever sees all events of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.times import day_number

DAY = "_day"


def _with_earlier_days(moments: DataFrame, keys: list[str], of_day: Column, earlier, inside: Column, name: str) -> DataFrame:
    """``moments`` with ``_inside`` their own day and ``name`` of the days before it."""
    dated = moments.withColumn(DAY, day_number(F.col("second")))
    before = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(*keys, DAY).agg(of_day.alias("_of_day")).select(*keys, DAY, earlier("_of_day").over(before).alias(name))
    return dated.withColumn("_inside", inside).join(days, [*keys, DAY]).drop(DAY)


def latest_earlier(moments: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``moments`` with ``name``: the latest ``value`` of the same keys from before its second.

    ``moments`` has one row for each of ``keys`` and ``second``; rows without a ``value``
    only ask for one. ``name`` is null where nothing came before.
    """
    until = Window.partitionBy(*keys, DAY).orderBy("second").rowsBetween(Window.unboundedPreceding, -1)

    def last(column: str) -> Column:
        return F.last(column, ignorenulls=True)

    of_day = F.max_by(value, F.when(F.col(value).isNotNull(), F.col("second")))
    found = _with_earlier_days(moments, keys, of_day, last, last(value).over(until), name)
    return found.withColumn(name, F.coalesce("_inside", name)).drop("_inside")


def running_total(moments: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``moments`` with ``name``: the sum of ``value`` of the same keys up to and including its second."""
    until = Window.partitionBy(*keys, DAY).orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    found = _with_earlier_days(moments, keys, F.sum(value), F.sum, F.sum(value).over(until), name)
    return found.withColumn(name, F.col("_inside") + F.coalesce(name, F.lit(0))).drop("_inside")


def sessions(moments: DataFrame, key: str, counts: list[str], pause: int) -> DataFrame:
    """(key, first, last, *counts): the moments of each key, cut wherever more than ``pause`` seconds pass.

    ``moments`` has one row for each key and ``second``. Each day is cut on its own; then
    the sessions of a key, a bounded number for each day, are joined across midnight.
    """
    day = day_number(F.col("second")).alias(DAY)
    parts = moments.select(key, day, F.col("second").alias("first"), F.col("second").alias("last"), *counts)
    for group in ([key, DAY], [key]):
        along = Window.partitionBy(*group).orderBy("first")
        apart = F.col("first") - F.lag("last").over(along) > pause
        parts = (
            parts.withColumn("_new", F.when(apart, 1).otherwise(0))
            .withColumn("_session", F.sum("_new").over(along))
            .groupBy(*group, "_session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in counts])
            .drop("_session")
        )
    return parts
