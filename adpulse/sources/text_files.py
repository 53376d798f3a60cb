"""Plain text inputs: the raw log, the app dictionary and the stop list as files.

Each reader returns the same columns as the stored tables, so every job runs on
either form. ``spark.read.text`` keeps every line as it is (no trimming, an empty
line is a row), unlike the CSV reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.counts import number_rows


def read_raw_log_text(spark: SparkSession, path: str) -> DataFrame:
    """(line) for every line of the raw log files at ``path``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line): every line of the files at ``path`` with its position, from 1.

    Lines are ordered by file path, then by position in the file: the block offset
    of the split that read the line and the line's order within that split. The
    numbering itself is distributed (range partitions plus per-partition offsets).
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = number_rows(lines, [F.col("_file"), F.col("_block"), F.col("_seq")], name="line_no")
    return numbered.select("line_no", "line")


def read_app_dict_text(spark: SparkSession, path: str) -> DataFrame:
    """The app dictionary files as (line_no, line), ready for ``scan_app_dict``."""
    return read_numbered_lines(spark, path)


def read_stop_words_text(spark: SparkSession, path: str) -> DataFrame:
    """(word): one untrimmed stop word per line."""
    return spark.read.text(path).select(F.col("value").alias("word"))
