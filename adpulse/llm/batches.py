"""How much text a Python worker gets at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession


def limit_text_batches(spark: SparkSession, size: str = "4m") -> None:
    """Have this session hand texts to Python workers in batches of at most ``size``.

    By default a batch holds 10,000 rows or 64 MB, and a worker and its executor keep
    several copies of it. The setting stays, as Spark reads it when a query runs.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
