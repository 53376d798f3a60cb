"""Business districts of events, looked up by their exact coordinate text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.kpi import METRICS, kpi_aggregations, kpi_merge_aggregations
from adpulse.functions.tags import text
from adpulse.operators.joins import lookup_join


def has_coordinates() -> Column:
    return (text("lat") != "") & (text("long") != "")


def attach_district(events: DataFrame, districts: DataFrame, out: str = "business") -> DataFrame:
    """``events`` plus ``out``: the district of its (lat, long), "" when unresolved.

    Only events with both coordinates carry a lookup key. The row count is preserved.
    """
    located = has_coordinates()
    keyed = events.withColumn("_geo_lat", F.when(located, F.col("lat"))).withColumn(
        "_geo_long", F.when(located, F.col("long"))
    )
    lookup = districts.select(
        F.col("lat").alias("_geo_lat"), F.col("long").alias("_geo_long"), F.col("business").alias("_geo_business")
    )
    joined = lookup_join(keyed, lookup, ["_geo_lat", "_geo_long"], "left", events.columns)
    return joined.withColumn(out, F.coalesce(F.col("_geo_business"), F.lit(""))).drop(
        "_geo_lat", "_geo_long", "_geo_business"
    )


def unresolved_coordinates(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Event coordinates without any stored reply, with their event counts.

    Events are counted per coordinate before the anti join, so the join sees one
    row per coordinate instead of one per event.
    """
    used = events.where(has_coordinates()).groupBy("lat", "long").agg(F.count(F.lit(1)).alias("events"))
    answered = responses.select("lat", "long").distinct()
    return lookup_join(used, answered, ["lat", "long"], "left_anti")


def district_kpi_report(events: DataFrame, districts: DataFrame, rules: str = "sql") -> DataFrame:
    """KPIs per business district: partial metrics per coordinate, resolved, then summed."""
    partial = events.groupBy("lat", "long").agg(*kpi_aggregations(rules, METRICS))
    resolved = attach_district(partial, districts)
    return resolved.groupBy("business").agg(*kpi_merge_aggregations(METRICS))
