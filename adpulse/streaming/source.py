"""Streaming file sources for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(
    spark: SparkSession,
    directory: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``directory`` as a stream.

    ``file_glob`` restricts the stream to matching file names (for a folder that holds
    several tables); ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """One table of a data folder, ``<name>.parquet``, read as a stream.

    The table may be a folder of part files (new files are picked up as they
    arrive) or a single Parquet file, which is streamed from its folder through a
    file-name filter.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    static = spark.read.parquet(path)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return read_stream(spark, data_dir, static.schema, file_glob=f"{name}.parquet", **options)
    return read_stream(spark, path, static.schema, **options)
