"""Filling blank app names from a lookup, and the reports keyed by app name.

Three fill policies exist, each with its own idea of "blank" and its own default:

* dictionary (``DICTIONARY_FILL``): "" or one space is blank; a miss gives 不知道,
  an empty dictionary name is kept as "";
* key-value store (``STORE_FILL``): same blanks; a miss or an empty stored value
  gives 不确定;
* app tag (``TAG_FILL``): only "" is blank; a miss gives 不明确.

Null names count as "". Only blank rows carry a lookup key, so on the shuffle path
the rows that need no lookup are dealt out evenly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.kpi import METRICS, kpi_aggregations, kpi_merge_aggregations
from adpulse.operators.joins import lookup_join
from adpulse.schema import APP_NAME_UNCERTAIN, APP_NAME_UNCLEAR, APP_NAME_UNKNOWN


@dataclass(frozen=True)
class FillPolicy:
    blanks: tuple[str, ...]
    default: str
    empty_is_missing: bool


DICTIONARY_FILL = FillPolicy(blanks=("", " "), default=APP_NAME_UNKNOWN, empty_is_missing=False)
STORE_FILL = FillPolicy(blanks=("", " "), default=APP_NAME_UNCERTAIN, empty_is_missing=True)
TAG_FILL = FillPolicy(blanks=("",), default=APP_NAME_UNCLEAR, empty_is_missing=False)


def fill_app_names(
    df: DataFrame,
    names: DataFrame,
    policy: FillPolicy = DICTIONARY_FILL,
    out: str = "appname_filled",
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """``df`` plus ``out``: its appname, or the looked-up name when the appname is blank.

    ``names`` is (appid, appname) and unique on appid; ids match exactly.
    The row count of ``df`` is preserved. If names are looked up by a shuffle, rows that
    need none come together by ``dealt_by``, or by all their columns.
    """
    blank = F.coalesce(F.col("appname"), F.lit("")).isin(*policy.blanks)
    keyed = df.withColumn("_fill_key", F.when(blank, F.col("appid")))
    lookup = names.select(F.col("appid").alias("_fill_key"), F.col("appname").alias("_fill_name"))
    joined = lookup_join(keyed, lookup, ["_fill_key"], "left", dealt_by or df.columns)
    found = F.col("_fill_name")
    if policy.empty_is_missing:
        found = F.nullif(found, F.lit(""))
    filled = F.when(blank, F.coalesce(found, F.lit(policy.default))).otherwise(F.col("appname"))
    return joined.withColumn(out, filled).drop("_fill_key", "_fill_name")


def app_kpi_report(
    events: DataFrame,
    names: DataFrame,
    policy: FillPolicy = DICTIONARY_FILL,
    rules: str = "sql",
    metrics: tuple[str, ...] = METRICS,
) -> DataFrame:
    """KPIs per resolved app name for events with a non-empty appid.

    Events are first reduced to partial metrics per (appid, appname), which is far
    smaller than the event table; names are resolved on that, and the partials are
    summed per resolved name, so ids sharing a name merge.
    """
    partial = events.where(F.col("appid") != "").groupBy("appid", "appname").agg(*kpi_aggregations(rules, metrics))
    filled = fill_app_names(partial, names, policy)
    return filled.groupBy(F.col("appname_filled").alias("appname")).agg(*kpi_merge_aggregations(metrics))


def dictionary_coverage(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """App ids used by events but absent from the dictionary, with event and blank-name counts."""
    blank = F.coalesce(F.col("appname"), F.lit("")).isin("", " ")
    per_app = (
        events.where(F.col("appid") != "")
        .groupBy("appid")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(blank).alias("blank_name_events"))
    )
    return lookup_join(per_app, dictionary.select("appid"), ["appid"], "left_anti")
