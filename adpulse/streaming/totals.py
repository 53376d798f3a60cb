"""Running totals per key from a stream, kept in Spark's state store.

A streaming aggregation in update mode emits, for every micro-batch, the keys whose
totals changed, with their full new totals. ``foreachBatch`` writes those rows into
a folder named after the batch id, replacing it if the batch is re-run after a
failure, so every batch is applied exactly once. The state store and the source
offsets live in the checkpoint folder, so a restarted query resumes where it
stopped. The current table is the newest row of every key across batch folders.

``compact_totals`` folds everything written so far into a snapshot folder named
after the last batch it covers; later reads start from the newest snapshot and
only merge the batch folders after it, which the ``batch_id`` partition filter
prunes. Old folders are left in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.sinks.finished import finished_numbers

UPDATES = "updates"
SNAPSHOTS = "snapshots"
UPTO = "upto"
CHECKPOINT = "_checkpoint"
BATCH = "batch_id"


def start_batches(
    rows: DataFrame,
    root: str,
    mode: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing what each micro-batch of a streaming DataFrame gives, in output ``mode``, under ``root``."""
    target = f"{root.rstrip('/')}/{UPDATES}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")

    writer = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{root.rstrip('/')}/{CHECKPOINT}")
    )
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_totals(totals: DataFrame, root: str, **options) -> StreamingQuery:
    """Start writing the changed rows of a streaming aggregation under ``root``; options as in ``start_batches``."""
    return start_batches(totals, root, "update", **options)


def latest_snapshot(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """(rows, last batch covered) of the newest finished snapshot under ``root``; (None, -1) if there is none.

    A snapshot whose write was cut off doesn't count; the next compaction replaces it.
    """
    snapshots = f"{root.rstrip('/')}/{SNAPSHOTS}"
    finished = finished_numbers(spark, snapshots, UPTO)
    if not finished:
        return None, -1
    return spark.read.parquet(f"{snapshots}/{UPTO}={finished[-1]}"), finished[-1]


def _newest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in set(keys) | {BATCH}]
    latest = F.max_by(F.struct(*values), BATCH)
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_updates(spark: SparkSession, root: str) -> DataFrame:
    """All batch folders written under ``root``; an error naming ``root`` if there are none yet."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{UPDATES}")
    except AnalysisException as err:
        raise FileNotFoundError(f"no streaming batch has been written under {root} yet") from err


def current_totals(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The latest totals of every key written so far under ``root``."""
    updates = read_updates(spark, root)
    snapshot, upto = latest_snapshot(spark, root)
    if snapshot is not None:
        updates = updates.where(F.col(BATCH) > upto).unionByName(snapshot.withColumn(BATCH, F.lit(upto)))
    return _newest_per_key(updates, keys)


def compact_totals(spark: SparkSession, root: str, keys: Sequence[str]) -> int:
    """Write the current totals as a snapshot covering every batch so far; returns that batch id."""
    updates = read_updates(spark, root)
    upto = updates.agg(F.max(BATCH)).first()[0]
    snapshot, previous = latest_snapshot(spark, root)
    if previous >= upto:  # nothing new; the snapshot must not be written over while it is read
        return previous
    covered = updates.where(F.col(BATCH) <= upto)
    if snapshot is not None:
        covered = covered.where(F.col(BATCH) > previous).unionByName(snapshot.withColumn(BATCH, F.lit(previous)))
    _newest_per_key(covered, keys).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{SNAPSHOTS}/{UPTO}={upto}")
    return int(upto)
