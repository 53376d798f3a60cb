"""Reports written as Spark SQL over the event table registered as a temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.schema import AD_EVENTS
from adpulse.sources.tables import read_table

# Where each operating system's clicks come from: its provinces by their share of them.
CLICK_SHARE_SQL = """
WITH clicks AS (
  SELECT client, provincename, count(*) AS clicks, count(DISTINCT sessionid) AS sessions
  FROM log
  WHERE requestmode = 3
  GROUP BY client, provincename
)
SELECT client, provincename, clicks, sessions,
  clicks * 1.0D / sum(clicks) OVER (PARTITION BY client) AS share,
  rank() OVER (PARTITION BY client ORDER BY clicks DESC) AS place
FROM clicks
"""


def sql_over_events(spark: SparkSession, events: DataFrame, sql: str, view: str = "log") -> DataFrame:
    """Run ``sql`` with ``events`` registered as the temporary view ``view``."""
    events.createOrReplaceTempView(view)
    return spark.sql(sql)


def sql_over_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """(client, provincename, clicks, sessions, share, place): clicks by operating system and province."""
    return sql_over_events(spark, read_table(spark, data_dir, AD_EVENTS), CLICK_SHARE_SQL)


# DuckDB reference for ``sql_over_log``.
CLICK_SHARE_REFERENCE_SQL = """
SELECT client, provincename, n AS clicks, sessions,
  n / (SELECT count(*) FROM ad_events o WHERE o.client = c.client AND o.requestmode = 3) AS share,
  1 + (SELECT count(*) FROM (SELECT client, provincename, count(*) AS m FROM ad_events WHERE requestmode = 3
       GROUP BY ALL) o WHERE o.client = c.client AND o.m > c.n) AS place
FROM (SELECT client, provincename, count(*) AS n, count(DISTINCT sessionid) AS sessions
      FROM ad_events WHERE requestmode = 3 GROUP BY ALL) c
"""
