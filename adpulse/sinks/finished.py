"""Numbered folders ``<root>/<name>=<n>`` whose write has ended."""

from __future__ import annotations

from pyspark.sql import SparkSession


def finished_numbers(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers of finished folders in ascending order, by the marker file that Spark leaves at the end of a write."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}=*/_SUCCESS")
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in system.globStatus(pattern) or [])
