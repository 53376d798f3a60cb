"""Event counts by region and their orderings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.config import ensure_checkpoint_dir

REGION_KEYS = ("provincename", "cityname")

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def count_by(events: DataFrame, keys=REGION_KEYS, name: str = "pccount") -> DataFrame:
    """Rows per distinct key; "" and null are groups like any other. One shuffle, combined map-side."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct_values(events: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the number of distinct values of ``column``, null counted as one value."""
    return events.select(column).distinct().agg(F.count(F.lit(1)).alias(name))


def rank_within(counts: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of each ``group`` 1, 2, 3 ... along ``order``.

    The window holds one group's rows (the cities of one province), never the table.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn(name, F.row_number().over(w))


def number_rows(df: DataFrame, order: list[Column], name: str = "position", dtype: str = "long") -> DataFrame:
    """Number all rows 1, 2, 3 ... along ``order`` without moving them into one task.

    The numbers are 64-bit by default; ``dtype="int"`` suits bounded tables.

    The rows are range-partitioned and sorted along ``order``; each row's index within
    its partition comes from ``monotonically_increasing_id``. The per-partition row
    counts, one small row per partition, give each partition its offset, and that
    table, bounded by the partition count, is broadcast back. The sorted rows are
    checkpointed first so both uses see the same partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    local = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rowid", mid)
        .withColumn("_part", F.shiftright(F.col("_rowid"), _ROW_BITS))
        .withColumn("_local", F.col("_rowid").bitwiseAND((1 << _ROW_BITS) - 1))
        .drop("_rowid")
        .checkpoint(eager=True)
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast(dtype)).drop(
        "_part", "_local", "_offset"
    )
