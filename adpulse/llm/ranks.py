"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def with_rank(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with a number from 0 for each row of a group, without gaps.

    One window over a group would pass all of it through one task. Here rows are dealt
    into ``BUCKETS`` buckets by a hash of ``order``; each bucket is numbered on its own,
    and starts where the buckets before it end. ``order`` must name columns that tell
    rows apart, or else rows that it does not tell apart must be equal. ``df`` is read
    twice and must give the same rows both times.
    """
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*group, "_bucket")
        .agg(F.count("*").alias("_n"))
        .select(*group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return (
        rows.withColumn("_row", F.row_number().over(inside) - 1)
        .join(starts, [*group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_row"))
        .drop("_bucket", "_row", "_start")
    )
