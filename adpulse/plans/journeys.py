"""What single users do over time: the impressions behind their clicks, and their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import identity
from adpulse.functions.kpi import metric_conditions
from adpulse.functions.times import EVENT_TIME_SQL, event_second, time_text, time_text_sql
from adpulse.operators.joins import lookup_join
from adpulse.operators.timelines import latest_earlier, sessions
from adpulse.plans.tags import USER_KEY_EXPRESSION_SQL
from adpulse.schema import AD_EVENTS
from adpulse.sources.tables import read_table

SESSION_PAUSE = 30 * 60  # seconds without an event after which a new session starts


def attributed_clicks(events: DataFrame) -> DataFrame:
    """Every effective click on an ad order by a known user, with the impression it is credited to.

    That is the latest effective impression of the same user and order from before the
    click; of several in that second, the one with the largest session id.
    """
    rules = metric_conditions()
    keys = ["user_key", "adorderid"]
    seen = events.where(
        identity.has_device_id() & (F.col("adorderid") != 0) & (rules["impressions"] | rules["clicks"])
    ).select(
        "sessionid", identity.user_key().alias("user_key"), "adorderid", event_second().alias("second"),
        rules["clicks"].alias("clicked"),
    )
    moments = (
        seen.where("second is not null")
        .groupBy(*keys, "second")
        .agg(F.max(F.when(~F.col("clicked"), F.col("sessionid"))).alias("shown"), F.bool_or("clicked").alias("clicked"))
        .withColumn("shown", F.when(F.col("shown").isNotNull(), F.struct("second", F.col("shown").alias("sessionid"))))
    )
    credits = latest_earlier(moments, keys, "shown", "credit").where("clicked").select(*keys, "second", "credit")
    return lookup_join(seen.where("clicked"), credits, [*keys, "second"]).select(
        "sessionid",
        *keys,
        time_text(F.col("second")).alias("click_time"),
        F.col("credit.sessionid").alias("impression_sessionid"),
        time_text(F.col("credit.second")).alias("impression_time"),
        (F.col("second") - F.col("credit.second")).alias("delay_seconds"),
    )


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impression that each click is credited to, and how long it took to earn the click."""
    return attributed_clicks(read_table(spark, data_dir, AD_EVENTS))


CLICK_ATTRIBUTION_SQL = f"""
WITH seen AS (
  SELECT sessionid, {USER_KEY_EXPRESSION_SQL} AS user_key, adorderid, {EVENT_TIME_SQL} AS moment, requestmode
  FROM ad_events WHERE adorderid <> 0 AND iseffective = 1 AND requestmode IN (2, 3)),
impressions AS (
  SELECT user_key, adorderid, moment, max(sessionid) AS sessionid FROM seen WHERE requestmode = 2 AND moment IS NOT NULL GROUP BY ALL)
SELECT c.sessionid, c.user_key, c.adorderid, {time_text_sql("c.moment")} AS click_time, i.sessionid AS impression_sessionid,
  {time_text_sql("i.moment")} AS impression_time, date_diff('second', i.moment, c.moment) AS delay_seconds
FROM (SELECT * FROM seen WHERE requestmode = 3 AND user_key IS NOT NULL) c
ASOF LEFT JOIN impressions i ON c.user_key = i.user_key AND c.adorderid = i.adorderid AND c.moment > i.moment"""


def user_sessions(events: DataFrame, pause: int = SESSION_PAUSE) -> DataFrame:
    """The sessions of every user: start, length, and what happened in them."""
    rules = metric_conditions()
    moments = (
        events.where(identity.has_device_id())
        .groupBy(identity.user_key().alias("user_key"), event_second().alias("second"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(rules["impressions"]).alias("impressions"),
            F.count_if(rules["clicks"]).alias("clicks"),
        )
        .where("second is not null")
    )
    counts = ["events", "impressions", "clicks"]
    return sessions(moments, "user_key", counts, pause).select(
        "user_key", time_text(F.col("first")).alias("session_start"), (F.col("last") - F.col("first")).alias("duration_seconds"), *counts
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events, cut into sessions at pauses of more than half an hour."""
    return user_sessions(read_table(spark, data_dir, AD_EVENTS))


DEVICE_SESSIONS_SQL = f"""
WITH seen AS (
  SELECT {USER_KEY_EXPRESSION_SQL} AS user_key, {EVENT_TIME_SQL} AS moment, requestmode, iseffective FROM ad_events),
marked AS (
  SELECT *, moment - lag(moment) OVER w > INTERVAL 30 MINUTE AS apart
  FROM seen WHERE user_key IS NOT NULL AND moment IS NOT NULL WINDOW w AS (PARTITION BY user_key ORDER BY moment)),
numbered AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY user_key ORDER BY moment) AS number FROM marked)
SELECT user_key, {time_text_sql("min(moment)")} AS session_start, date_diff('second', min(moment), max(moment)) AS duration_seconds,
  count(*) AS events, count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks
FROM numbered GROUP BY user_key, number"""
