"""Device identities kept in a stored table and brought up to date day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import new_run_dir
from adpulse.operators.identity_graph import identity_components, updated_identities
from adpulse.plans.kpi import request_day
from adpulse.schema import AD_EVENTS
from adpulse.sinks.finished import finished_numbers
from adpulse.sources.tables import read_table

VERSION = "version"


def store_identities(events: DataFrame, root: str) -> int:
    """Write the identities of ``events`` as the first version of the table under ``root``."""
    found = identity_components(events)
    found.select("identifier", F.lit(None).cast("string").alias("previous_identity"), "identity").write.mode(
        "overwrite"
    ).parquet(f"{root.rstrip('/')}/{VERSION}=0")
    return 0


def read_identities(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """(identifier, previous_identity, identity) of one version of the table, the latest by default."""
    version = finished_numbers(spark, root, VERSION)[-1] if version is None else version
    return spark.read.parquet(f"{root.rstrip('/')}/{VERSION}={version}")


def merge_events(spark: SparkSession, events: DataFrame, root: str) -> int:
    """Merge new ``events`` into the latest stored identities and write them as the next version."""
    version = finished_numbers(spark, root, VERSION)[-1]
    known = read_identities(spark, root, version).select("identifier", "identity")
    updated_identities(known, events).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{VERSION}={version + 1}")
    return version + 1


def identity_daily_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every identifier's identity before and after the latest day's events.

    A ``root`` that holds identities already is taken as the state before that day, and
    only the day's events are read. A new one starts from all other events; events
    without a day are among them.
    """
    root = root or new_run_dir(spark, "identities")
    events = read_table(spark, data_dir, AD_EVENTS)
    latest = F.lit(events.agg(F.max(request_day())).first()[0]).cast("date")
    is_new = F.coalesce(request_day() == latest, F.lit(False))
    if not finished_numbers(spark, root, VERSION):
        store_identities(events.where(~is_new), root)
    return read_identities(spark, root, merge_events(spark, events.where(is_new), root))
