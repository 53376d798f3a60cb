"""File sinks for reports, each followed by a read-back of what was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.counts import number_rows


def write_parquet(df: DataFrame, out: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Typed table to Parquet; by default an existing path is an error."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)


def read_partitioned(spark: SparkSession, out: str, schema: T.StructType, partition_by: list[str]) -> DataFrame:
    """Read a table written with ``partition_by`` back with its own schema and column order.

    The schema stops partition values from being re-typed by inference, and a string
    partition value "" (stored as the default partition, read as null) is restored.
    """
    df = spark.read.schema(schema).parquet(out)
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    for column in partition_by:
        if column in strings:
            df = df.withColumn(column, F.coalesce(F.col(column), F.lit("")))
    return df.select(*schema.fieldNames())


def write_single_json(df: DataFrame, out: str, order: list[Column] | None = None) -> None:
    """One JSON-lines part file at ``out``, replacing earlier output.

    The report is computed in parallel; only the final, already aggregated rows
    meet in one task to be sorted and written.
    """
    single = df.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    single.write.mode("overwrite").json(out)


def read_json(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(out)


def city_bucket_lines(counts: DataFrame) -> Column:
    """``(province,(city,n))``."""
    return F.format_string("(%s,(%s,%d))", counts["provincename"], counts["cityname"], counts["pccount"])


def write_province_buckets(counts: DataFrame, out: str) -> None:
    """City counts as text, one part file for each distinct province, null and "" included."""
    provinces = number_rows(counts.select("provincename").distinct(), [F.col("provincename")], name="bucket")
    same = counts["provincename"].eqNullSafe(provinces["provincename"])
    (
        counts.join(provinces, same)
        .select(city_bucket_lines(counts).alias("value"), (F.col("bucket") - 1).cast("int").alias("bucket"))
        .repartitionById(max(1, provinces.count()), "bucket")
        .select("value")
        .write.mode("overwrite")
        .text(out)
    )


def city_file_lines(counts: DataFrame) -> Column:
    """``((province,city),n)``."""
    return F.format_string("((%s,%s),%d)", F.col("provincename"), F.col("cityname"), F.col("pccount"))


PROVINCE_DIR = "province"


def write_per_province(counts: DataFrame, out: str) -> None:
    """One text file per province under ``out/province=<name>``, lines in ascending count.

    Rows are hash-partitioned by province, so each province is written by one task
    into one file, and sorted within the partition with the province first, which
    the partitioned writer keeps.
    """
    (
        counts.repartition("provincename")
        .sortWithinPartitions("provincename", "pccount", "cityname")
        .select(city_file_lines(counts).alias("value"), F.col("provincename").alias(PROVINCE_DIR))
        .write.mode("overwrite")
        .partitionBy(PROVINCE_DIR)
        .text(out)
    )


def read_text_lines(spark: SparkSession, out: str) -> DataFrame:
    """(value, file) of every line under ``out``, partition folders included."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(out)
        .select("value", F.col("_metadata.file_path").alias("file"))
    )


def write_text(lines: DataFrame, out: str) -> None:
    lines.select("value").write.mode("overwrite").text(out)
