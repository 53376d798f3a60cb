"""Streaming versions of the regional reports, the profiles and the store upsert.

Each job reads its table as a stream of Parquet files, keeps its state across
restarts in a checkpoint folder under ``root``, and can be stopped and started
again without losing or double-counting a row. Run once with ``available_now``
(the default) they process everything present and stop; the functions then
return the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import ensure_checkpoint_dir, new_run_dir
from adpulse.functions.kpi import kpi_aggregations
from adpulse.operators.counts import REGION_KEYS, count_by
from adpulse.operators.profiles import user_tag_profiles
from adpulse.schema import AD_EVENTS, AD_LOG_LINES, APP_DICT_LINES, APP_STORE, STOP_WORDS
from adpulse.sinks import kv_store
from adpulse.sources import app_dict, raw_log
from adpulse.sources.stop_words import scan_stop_words
from adpulse.sources.tables import read_table
from adpulse.streaming.source import read_table_stream
from adpulse.streaming.totals import BATCH, SNAPSHOTS, UPTO, current_totals, latest_snapshot, start_totals

PARTIALS = "partials"


def region_kpi_totals(events: DataFrame) -> DataFrame:
    """Streaming aggregation: the eleven KPIs per province and city."""
    return events.groupBy(*REGION_KEYS).agg(*kpi_aggregations())


def stream_region_kpi(spark: SparkSession, data_dir: str, root: str | None = None, **source) -> DataFrame:
    """Regional KPIs kept up to date from a stream of ad events; returns the current totals."""
    root = root or new_run_dir(spark, "stream_region_kpi")
    events = read_table_stream(spark, data_dir, AD_EVENTS, **source)
    start_totals(region_kpi_totals(events), root).awaitTermination()
    return current_totals(spark, root, REGION_KEYS)


def stream_city_counts(spark: SparkSession, data_dir: str, root: str | None = None, **source) -> DataFrame:
    """City counts kept up to date from a stream of raw log lines; returns the current counts."""
    root = root or new_run_dir(spark, "stream_city_counts")
    lines = read_table_stream(spark, data_dir, AD_LOG_LINES, **source)
    start_totals(count_by(raw_log.raw_region_fields(lines)), root).awaitTermination()
    return current_totals(spark, root, REGION_KEYS)


def start_profile_partials(events: DataFrame, dictionary: DataFrame, stop_words: DataFrame, root: str):
    """Per-batch profile partials, each written once under ``root/partials/batch_id=<n>``.

    Each micro-batch is a static DataFrame, so the whole batch profile job (lookup
    joins included) runs on it; its (user_key, tag, weight) rows are partial sums.
    """
    target = f"{root.rstrip('/')}/{PARTIALS}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = user_tag_profiles(batch, dictionary, stop_words)
        partial.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")

    return (
        events.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _profile_rows_since_snapshot(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    partials = spark.read.parquet(f"{root.rstrip('/')}/{PARTIALS}")
    snapshot, upto = latest_snapshot(spark, root)
    rows = partials.where(F.col(BATCH) > upto).select("user_key", "tag", "weight", BATCH)
    if snapshot is not None:
        rows = rows.unionByName(snapshot.withColumn(BATCH, F.lit(upto)))
    return rows, upto


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles so far: the newest snapshot plus the partials of later batches, summed per (user_key, tag)."""
    rows, _ = _profile_rows_since_snapshot(spark, root)
    return rows.groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))


def compact_profiles(spark: SparkSession, root: str) -> int:
    """Fold all partials so far into a snapshot; returns the last batch id it covers."""
    upto = spark.read.parquet(f"{root.rstrip('/')}/{PARTIALS}").agg(F.max(BATCH)).first()[0]
    rows, previous = _profile_rows_since_snapshot(spark, root)
    if previous >= upto:  # nothing new; the snapshot must not be written over while it is read
        return previous
    summed = rows.where(F.col(BATCH) <= upto).groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))
    summed.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{SNAPSHOTS}/{UPTO}={upto}")
    return int(upto)


def stream_user_tag_profiles(spark: SparkSession, data_dir: str, root: str | None = None, **source) -> DataFrame:
    """User tag profiles maintained incrementally from a stream of ad events."""
    root = root or new_run_dir(spark, "stream_user_tag_profiles")
    # The lookups are static: derive them once, not in every micro-batch.
    ensure_checkpoint_dir(spark)
    dictionary = app_dict.app_dictionary(read_table(spark, data_dir, APP_DICT_LINES)).checkpoint(eager=True)
    stop_words = scan_stop_words(read_table(spark, data_dir, STOP_WORDS)).checkpoint(eager=True)
    events = read_table_stream(spark, data_dir, AD_EVENTS, **source)
    start_profile_partials(events, dictionary, stop_words, root).awaitTermination()
    return current_profiles(spark, root)


def start_store_upserts(lines: DataFrame, root: str):
    """Upsert every micro-batch of dictionary lines into the versioned store at ``root``.

    Batch ``n`` writes its own changes as version ``n + 1`` and never reads the store, so a
    re-run batch rewrites the same version and small batches stay cheap. Line numbers
    decide every conflict when the store is read.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kv_store.write_changes(app_dict.dict_updates(app_dict.scan_app_dict(batch)), root, batch_id + 1)

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_app_dict_to_store(spark: SparkSession, data_dir: str, root: str | None = None, **source) -> DataFrame:
    """Dictionary lines applied to the key-value store batch by batch; returns the final store.

    A new ``root`` starts from the app_store table as version 0; an existing one resumes.
    """
    root = root or new_run_dir(spark, "stream_app_dict_to_store")
    if not kv_store.has_versions(spark, root):
        kv_store.write_version(kv_store.initial_snapshot(read_table(spark, data_dir, APP_STORE)), root, 0)
    lines = read_table_stream(spark, data_dir, APP_DICT_LINES, **source)
    start_store_upserts(lines, root).awaitTermination()
    return kv_store.read_store(spark, root)
