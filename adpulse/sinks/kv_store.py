"""The app-name key-value store, kept as a versioned Parquet table.

A version is either a complete snapshot (appid, appname, line_no) in the folder
``<root>/version=<n>``, or only the rows that it changes, in ``<root>/changes=<n>``. Reading
version n takes the newest snapshot up to n and the changes since. So a small upsert
writes little however large the store is, and ``compact`` folds the changes into a new
snapshot from time to time.

Only folders whose write has ended count, so a reader never sees a half-written version
and a retried write replaces the one that it was writing. ``line_no`` records which
dictionary line set a value (null for values that came from the original snapshot); a
value is only ever replaced by one from a later line, so replaying old lines cannot undo
newer ones.

For a live external store, ``apply_to_client`` pushes rows from each partition
through a caller-supplied client factory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sinks.finished import finished_numbers

VERSION = "version"
CHANGES = "changes"
COLUMNS = ("appid", "appname", "line_no")


def version_path(root: str, version: int, kind: str = VERSION) -> str:
    return f"{root.rstrip('/')}/{kind}={version}"


def write_version(snapshot: DataFrame, root: str, version: int) -> None:
    """Write the whole store as ``version``."""
    snapshot.select(*COLUMNS).write.mode("overwrite").parquet(version_path(root, version))


def write_changes(updates: DataFrame, root: str, version: int) -> None:
    """Write ``version`` as the one before it with ``updates`` upserted: only these rows are stored."""
    updates.select(*COLUMNS).write.mode("overwrite").parquet(version_path(root, version, CHANGES))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The whole store as of ``version``."""
    snapshot = max(v for v in finished_numbers(spark, root, VERSION) if v <= version)
    stored = spark.read.parquet(version_path(root, snapshot))
    later = [v for v in finished_numbers(spark, root, CHANGES) if snapshot < v <= version]
    if not later:
        return stored
    return merge(stored, spark.read.schema(stored.schema).parquet(*[version_path(root, v, CHANGES) for v in later]))


def finished_versions(spark: SparkSession, root: str) -> list[int]:
    """The versions under ``root`` whose write has ended; none before the first snapshot."""
    snapshots = finished_numbers(spark, root, VERSION)
    changes = [v for v in finished_numbers(spark, root, CHANGES) if snapshots and v > snapshots[0]]
    return sorted({*snapshots, *changes})


def compact(spark: SparkSession, root: str) -> int:
    """Write the latest version as a snapshot, unless it is one; returns its number."""
    version = latest_version(spark, root)
    if version not in finished_numbers(spark, root, VERSION):
        write_version(read_version(spark, root, version), root, version)
    return version


def latest_version(spark: SparkSession, root: str) -> int:
    """Highest finished version under ``root``."""
    return finished_versions(spark, root)[-1]


def has_versions(spark: SparkSession, root: str) -> bool:
    """True when ``root`` already holds at least one finished store version."""
    return bool(finished_versions(spark, root))


def initial_snapshot(store: DataFrame) -> DataFrame:
    """A store table (appid, appname) as version data: no dictionary line set it."""
    return store.select("appid", "appname", F.lit(None).cast("long").alias("line_no"))


def merge(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (appid, appname, line_no) into ``current``.

    Per id the entry from the latest dictionary line wins; original values
    (line_no null) lose to any line; ids absent from ``updates`` are kept as they are.
    """
    both = current.select(*COLUMNS).unionByName(updates.select(*COLUMNS))
    rank = F.coalesce(F.col("line_no"), F.lit(-1))
    winner = F.max_by(F.struct("appname", "line_no"), rank)
    return both.groupBy("appid").agg(winner.alias("w")).select("appid", "w.appname", "w.line_no")


def upsert(spark: SparkSession, root: str, from_version: int, updates: DataFrame, new_file: bool = False) -> int:
    """Write version ``from_version + 1`` = version ``from_version`` upserted with ``updates``.

    With ``new_file`` the updates come from another dictionary file than the stored
    values; its line numbers don't compare with theirs, so it wins over all of them.
    """
    stored = read_version(spark, root, from_version)
    if new_file:
        stored = initial_snapshot(stored)
    write_version(merge(stored, updates), root, from_version + 1)
    return from_version + 1


def read_store(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """(appid, appname) of one version, the latest by default."""
    version = latest_version(spark, root) if version is None else version
    return read_version(spark, root, version).select("appid", "appname")


def apply_to_client(updates: DataFrame, client_factory: Callable[[], object]) -> None:
    """SET appid appname for every row through a store client, one client per partition.

    ``client_factory`` returns an object with ``set(key, value)`` and optionally ``close()``.
    """

    def push(rows):
        client = client_factory()
        try:
            for row in rows:
                client.set(row["appid"], row["appname"])
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    updates.select("appid", "appname").foreachPartition(push)
