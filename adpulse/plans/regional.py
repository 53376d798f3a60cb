"""Regional event counts, their orderings and their exports (typed event table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.config import new_run_dir
from adpulse.operators.counts import REGION_KEYS, count_by, count_distinct_values, number_rows, rank_within
from adpulse.schema import AD_EVENTS
from adpulse.sinks import files
from adpulse.sinks.jdbc import overwrite_if_configured
from adpulse.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_EVENTS)


def count_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ad events per province."""
    return count_by(_events(spark, data_dir), ["provincename"])


COUNT_BY_PROVINCE_SQL = "SELECT provincename, count(*) AS pccount FROM ad_events GROUP BY provincename"


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ad events per province and city."""
    return count_by(_events(spark, data_dir))


COUNT_BY_CITY_SQL = (
    "SELECT provincename, cityname, count(*) AS pccount FROM ad_events GROUP BY provincename, cityname"
)


def count_distinct_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct provinces ("" and null included), which sizes per-province exports."""
    return count_distinct_values(_events(spark, data_dir), "provincename", "provinces")


COUNT_DISTINCT_PROVINCES_SQL = (
    "SELECT count(*) AS provinces FROM (SELECT provincename FROM ad_events GROUP BY provincename)"
)


def sort_cities_in_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities of each province numbered by ascending event count."""
    counts = count_by(_events(spark, data_dir))
    return rank_within(counts, "provincename", [F.col("pccount"), F.col("cityname")])


def sort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """All province/city pairs numbered from the busiest down."""
    counts = count_by(_events(spark, data_dir))
    order = [F.col("pccount").desc(), F.col("provincename").asc_nulls_first(), F.col("cityname").asc_nulls_first()]
    return number_rows(counts, order, dtype="int")


PROVINCE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("provincename", T.StringType()), T.StructField("pccount", T.LongType())]
)
CITY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("provincename", T.StringType()),
        T.StructField("cityname", T.StringType()),
        T.StructField("pccount", T.LongType()),
    ]
)


def province_counts_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Province counts published as one JSON-lines file, largest count first; returns the file's rows."""
    out = out or new_run_dir(spark, "province_counts_json")
    counts = count_by(_events(spark, data_dir), ["provincename"])
    files.write_single_json(counts, out, [F.col("pccount").desc(), F.col("provincename")])
    return files.read_json(spark, out, PROVINCE_COUNTS_SCHEMA)


def city_counts_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """City counts published as one JSON-lines file; returns the file's rows."""
    out = out or new_run_dir(spark, "city_counts_json")
    counts = count_by(_events(spark, data_dir))
    files.write_single_json(counts, out, [F.col("provincename"), F.col("cityname")])
    return files.read_json(spark, out, CITY_COUNTS_SCHEMA)


def sort_distribution_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """City counts published as one JSON-lines file, the busiest city first; returns the file's rows."""
    out = out or new_run_dir(spark, "sort_distribution_json")
    files.write_single_json(count_by(_events(spark, data_dir)), out, [F.col("pccount").desc(), *REGION_KEYS])
    return files.read_json(spark, out, CITY_COUNTS_SCHEMA)


def city_counts_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """City counts that replace the database table ``log`` (when a database is configured)."""
    counts = count_by(_events(spark, data_dir).select(*REGION_KEYS).fillna(""))
    return overwrite_if_configured(counts, "log")
