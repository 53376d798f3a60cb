"""Relational sink: replace a database table with a report.

Spark's JDBC writer batches inserts per partition; ``overwrite`` drops and
recreates the table (or truncates it with ``truncate=True``). The connection comes
from the caller or from the session settings ``spark.adpulse.jdbc.*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.config import JDBC_DRIVER_CONF, JDBC_PASSWORD_CONF, JDBC_URL_CONF, JDBC_USER_CONF, write_once


def connection_from_session(spark: SparkSession) -> tuple[str | None, dict[str, str]]:
    """(url, properties) from the session settings; url is None when unset."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    props = {}
    for key, conf in (("user", JDBC_USER_CONF), ("password", JDBC_PASSWORD_CONF), ("driver", JDBC_DRIVER_CONF)):
        value = spark.conf.get(conf, None)
        if value:
            props[key] = value
    return url, props


def overwrite_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    truncate: bool = False,
    max_connections: int = 8,
    batch_size: int = 1000,
) -> None:
    """Replace ``table`` at ``url`` with the rows of ``df``.

    At most ``max_connections`` tasks write at once (Spark coalesces beyond that),
    each inserting ``batch_size`` rows per round trip.
    """
    writer = (
        df.write.mode("overwrite")
        .option("numPartitions", str(max_connections))
        .option("batchsize", str(batch_size))
    )
    if truncate:
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=properties)


def overwrite_if_configured(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` over ``table`` when the session names a database; returns the same rows.

    The rows are worked out once, for the database and for the caller.
    """
    url, props = connection_from_session(df.sparkSession)
    if not url:
        return df
    rows = write_once(df, f"report-{table}")
    overwrite_table(rows, url, table, props)
    return rows
