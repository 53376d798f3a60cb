"""Jobs over the raw comma-delimited log: scanning, typed ingest and raw-log city counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import ensure_checkpoint_dir, new_run_dir
from adpulse.operators.counts import count_by
from adpulse.plans.sql_parts import RAW_FIELDS_SQL, double_field_sql, int_field_sql
from adpulse.schema import AD_LOG_LINES, LOG_FIELDS
from adpulse.sinks import files
from adpulse.sources import raw_log
from adpulse.sources.tables import read_table
from adpulse.sources.text_files import read_raw_log_text


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_LOG_LINES)


def scan_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line split into its comma-separated fields, with the field count."""
    return raw_log.scan_raw_log(_lines(spark, data_dir))


SCAN_RAW_LOG_SQL = (
    "SELECT string_split(line, ',') AS fields, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields"
    " FROM ad_log_lines"
)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that typed ingest drops for having fewer than 85 fields."""
    return raw_log.rejected_lines(_lines(spark, data_dir))


REJECTED_LINES_SQL = (
    "SELECT line, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields FROM ad_log_lines"
    " WHERE len(string_split(line, ',')) < 85"
)


def log_to_parquet(
    spark: SparkSession, data_dir: str, out: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Typed 85-column events from the raw log, written as Parquet; returns the written table.

    One narrow stage: text scan, split, width filter, typed projection, Parquet write.
    ``partition_by`` (say ``["provincename"]``) lays the table out in folders so later
    reports that filter on those columns read only the matching folders.
    """
    return _write_typed(_lines(spark, data_dir), out, partition_by)


def log_text_to_parquet(
    spark: SparkSession, path: str, out: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """The same as ``log_to_parquet`` for the raw log as text files at ``path``."""
    return _write_typed(read_raw_log_text(spark, path), out, partition_by)


def _write_typed(lines: DataFrame, out: str | None, partition_by: list[str] | None) -> DataFrame:
    spark = lines.sparkSession
    out = out or new_run_dir(spark, "log_to_parquet")
    typed = raw_log.typed_events(lines)
    if partition_by:
        typed = typed.hint("rebalance", *partition_by)  # splits the folders of busy values over several tasks
    files.write_parquet(typed, out, partition_by=partition_by)
    return files.read_partitioned(spark, out, typed.schema, partition_by or [])


def _typed_field_sql(position: int, kind: str) -> str:
    field = f"f[{position + 1}]"
    if kind == "int":
        return int_field_sql(field)
    if kind == "double":
        return double_field_sql(field)
    return field


TYPED_EVENTS_SQL = (
    "SELECT "
    + ",\n  ".join(f'{_typed_field_sql(i, kind)} AS "{name}"' for i, (name, kind) in enumerate(LOG_FIELDS))
    + f"\nFROM ({RAW_FIELDS_SQL})"
)


def raw_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted raw lines counted per (province, city) as raw text."""
    return count_by(raw_log.raw_region_fields(_lines(spark, data_dir)))


RAW_CITY_COUNTS_SQL = (
    "SELECT f[25] AS provincename, f[26] AS cityname, count(*) AS pccount FROM ("
    + RAW_FIELDS_SQL
    + ") GROUP BY 1, 2"
)

_PER_PROVINCE_LINE = r"\A\(\(([^,]*),([^,]*)\),(-?[0-9]+)\)\z"
_BUCKET_LINE = r"\A\(([^,]*),\(([^,]*),(-?[0-9]+)\)\)\z"


def _parse_lines(lines: DataFrame, pattern: str) -> DataFrame:
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("provincename"),
        F.regexp_extract("value", pattern, 2).alias("cityname"),
        F.regexp_extract("value", pattern, 3).cast("bigint").alias("pccount"),
        "file",
    )


def city_counts_by_province_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw-log city counts written as one file per province, cities in ascending count.

    Returns the rows read back from the files, with the file each came from.
    """
    out = out or new_run_dir(spark, "city_counts_by_province_files")
    files.write_per_province(raw_city_counts(spark, data_dir), out)
    return _parse_lines(files.read_text_lines(spark, out), _PER_PROVINCE_LINE).drop("file")


def city_counts_hash_buckets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw-log city counts exported as text, one file per province.

    The raw log is read once: the city counts are checkpointed, and the provinces are
    numbered from them. Returns the rows read back from the files.
    """
    out = out or new_run_dir(spark, "city_counts_hash_buckets")
    ensure_checkpoint_dir(spark)
    counts = raw_city_counts(spark, data_dir).checkpoint(eager=True)
    files.write_province_buckets(counts, out)
    return _parse_lines(files.read_text_lines(spark, out), _BUCKET_LINE).drop("file")
