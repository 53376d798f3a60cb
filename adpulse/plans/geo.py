"""Business districts from stored reverse-geocoder replies, and what uses them."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import new_run_dir
from adpulse.functions.tags import district_tag
from adpulse.operators import districts as geo
from adpulse.operators import profiles
from adpulse.plans.apps import dictionary
from adpulse.plans.sql_parts import DISTRICT_TABLE_SQL, KPI_SQL_RULES, user_profiles_sql
from adpulse.schema import AD_EVENTS, GEO_RESPONSES, STOP_WORDS
from adpulse.sources.geocoder import district_table as build_district_table
from adpulse.sources.stop_words import scan_stop_words
from adpulse.sources.tables import read_table


def district_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lat, long, business) per coordinate from the stored replies."""
    return build_district_table(read_table(spark, data_dir, GEO_RESPONSES))





def join_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its business district ("" when unresolved)."""
    ev = read_table(spark, data_dir, AD_EVENTS).select(
        "sessionid", F.coalesce("lat", F.lit("")).alias("lat"), F.coalesce("long", F.lit("")).alias("long")
    )
    return geo.attach_district(ev, district_table(spark, data_dir)).select("sessionid", "lat", "long", "business")


JOIN_DISTRICT_SQL = f"""
SELECT e.sessionid, coalesce(e.lat, '') AS lat, coalesce(e.long, '') AS long, coalesce(d.business, '') AS business
FROM ad_events e LEFT JOIN ({DISTRICT_TABLE_SQL}) d
  ON d.lat = e.lat AND d.long = e.long AND e.lat <> '' AND e.long <> ''"""


def tag_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """District tag (BD..) of events whose coordinates resolve to a district."""
    joined = join_district(spark, data_dir)
    return joined.where(F.col("business") != "").select("sessionid", district_tag(F.col("business")).alias("tag"))


TAG_DISTRICT_SQL = f"SELECT sessionid, 'BD' || business AS tag FROM ({JOIN_DISTRICT_SQL}) WHERE business <> ''"


def unresolved_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event coordinates with no stored reply, and how many events use each."""
    return geo.unresolved_coordinates(
        read_table(spark, data_dir, AD_EVENTS), read_table(spark, data_dir, GEO_RESPONSES)
    )


UNRESOLVED_COORDINATES_SQL = """
SELECT lat, long, count(*) AS events FROM ad_events
WHERE coalesce(lat, '') <> '' AND coalesce(long, '') <> ''
  AND NOT EXISTS (SELECT 1 FROM geo_responses g WHERE g.lat = ad_events.lat AND g.long = ad_events.long)
GROUP BY lat, long"""


def district_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs per business district."""
    return geo.district_kpi_report(read_table(spark, data_dir, AD_EVENTS), district_table(spark, data_dir))


DISTRICT_KPI_SQL = f"""
SELECT business, {KPI_SQL_RULES}
FROM (SELECT e.*, coalesce(d.business, '') AS business FROM ad_events e LEFT JOIN ({DISTRICT_TABLE_SQL}) d
      ON d.lat = e.lat AND d.long = e.long AND e.lat <> '' AND e.long <> '')
GROUP BY business"""


def user_tag_profiles_with_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User tag profiles that also carry district tags."""
    return profiles.user_tag_profiles(
        read_table(spark, data_dir, AD_EVENTS),
        dictionary(spark, data_dir),
        scan_stop_words(read_table(spark, data_dir, STOP_WORDS)),
        districts=district_table(spark, data_dir),
    )


USER_TAG_PROFILES_WITH_DISTRICTS_SQL = user_profiles_sql(with_districts=True)

Geocoder = Callable[[str, str], str]


def geocode_coordinates(coordinates: DataFrame, geocoder: Geocoder) -> DataFrame:
    """(lat, long, body): one geocoder call per coordinate, made by the executors.

    ``geocoder(lat, long)`` returns the reply text. Calls run in Arrow batches inside
    ``mapInPandas``, spread over the partitions of ``coordinates``.
    """

    def call(batches):
        for pdf in batches:
            bodies = [geocoder(lat, lon) for lat, lon in zip(pdf["lat"], pdf["long"])]
            yield pd.DataFrame({"lat": pdf["lat"], "long": pdf["long"], "body": bodies})

    return coordinates.select("lat", "long").mapInPandas(call, "lat string, long string, body string")


def geocode_new_coordinates(
    spark: SparkSession, data_dir: str, geocoder: Geocoder, out: str | None = None
) -> DataFrame:
    """Ask ``geocoder`` about every unresolved event coordinate and store the replies.

    The replies are appended as Parquet under ``out`` in the shape of the stored
    replies table, so the next district table picks them up.
    """
    out = out or new_run_dir(spark, "geo_responses")
    todo = unresolved_coordinates(spark, data_dir).select("lat", "long")
    geocode_coordinates(todo, geocoder).write.mode("append").parquet(out)
    return spark.read.parquet(out)
