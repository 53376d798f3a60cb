"""Reports for campaign planning: click audits, reach, shared identifiers and keyword affinity."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.config import write_once
from adpulse.functions import identity
from adpulse.functions.kpi import metric_conditions
from adpulse.plans.tags import DEVICE_IDS_SQL, USER_KEY_EXPRESSION_SQL, USER_TAG_PROFILES_SQL, user_tag_profiles
from adpulse.schema import AD_EVENTS, TAG_APP, TAG_KEYWORD
from adpulse.sources.tables import read_table


def click_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, the effective clicks without an effective impression in their session, and their cost.

    Events are first summed per session and channel, so a session with very many events
    is a few rows when its impressions are looked up.
    """
    rules = metric_conditions()
    cost = F.when(rules["clicks"] & rules["cost"], F.col("adpayment") / 1000).otherwise(0.0)
    per_session = (
        read_table(spark, data_dir, AD_EVENTS)
        .groupBy("sessionid", "adplatformproviderid")
        .agg(
            F.count_if(rules["clicks"]).alias("clicks"),
            F.count_if(rules["billed_clicks"]).alias("billed_clicks"),
            F.count_if(rules["impressions"]).alias("impressions"),
            F.sum(cost).alias("cost"),
        )
        .withColumn("seen", F.expr("sum(impressions) OVER (PARTITION BY sessionid) > 0"))
        .where("clicks > 0")
    )

    def unmatched(column: str) -> Column:
        return F.sum(F.when(~F.col("seen"), F.col(column)).otherwise(F.lit(0)))

    return per_session.groupBy("adplatformproviderid").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("billed_clicks").alias("billed_clicks"),
        unmatched("clicks").alias("unmatched_clicks"),
        unmatched("billed_clicks").alias("unmatched_billed_clicks"),
        unmatched("cost").alias("unmatched_cost"),
    )


CLICK_AUDIT_SQL = """
WITH clicks AS (
  SELECT *, sessionid NOT IN (SELECT sessionid FROM ad_events WHERE requestmode = 2 AND iseffective = 1) AS unmatched
  FROM ad_events WHERE requestmode = 3 AND iseffective = 1)
SELECT adplatformproviderid, count(*) AS clicks, count(*) FILTER (WHERE isbilling = 1) AS billed_clicks,
  count(*) FILTER (WHERE unmatched) AS unmatched_clicks,
  count(*) FILTER (WHERE unmatched AND isbilling = 1) AS unmatched_billed_clicks,
  coalesce(sum(adpayment / 1000) FILTER (WHERE unmatched AND adplatformproviderid >= 100000 AND isbilling = 1
    AND iswin = 1 AND adorderid > 200000 AND adcreativeid > 200000), 0.0) AS unmatched_cost
FROM clicks GROUP BY adplatformproviderid"""


def order_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ad order, how many users saw it n times and how many of those clicked it."""
    rules = metric_conditions()
    per_user = (
        read_table(spark, data_dir, AD_EVENTS)
        .where(identity.has_device_id() & (F.col("adorderid") != 0) & (rules["impressions"] | rules["clicks"]))
        .groupBy("adorderid", identity.user_key().alias("user_key"))
        .agg(F.count_if(rules["impressions"]).alias("frequency"), F.count_if(rules["clicks"]).alias("clicks"))
    )
    return (
        per_user.where("frequency > 0")
        .groupBy("adorderid", "frequency")
        .agg(F.count("*").alias("users"), F.count_if(F.col("clicks") > 0).alias("clickers"))
    )


ORDER_REACH_FREQUENCY_SQL = f"""
SELECT adorderid, frequency, count(*) AS users, count(*) FILTER (WHERE clicks > 0) AS clickers
FROM (
  SELECT adorderid, {USER_KEY_EXPRESSION_SQL} AS user_key,
    count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS frequency,
    count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks
  FROM ad_events WHERE adorderid <> 0 GROUP BY 1, 2)
WHERE user_key IS NOT NULL AND frequency > 0 GROUP BY adorderid, frequency"""


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device identifier with its events and the number of other identifiers seen beside it.

    Events with the same identifiers are counted first. The pairs of one event include
    each identifier with itself, and those pairs carry its event count.
    """
    ids = F.array_sort(F.array_distinct(identity.device_ids()))
    devices = read_table(spark, data_dir, AD_EVENTS).groupBy(ids.alias("ids")).agg(F.count("*").alias("events"))
    pairs = (
        devices.select(F.explode("ids").alias("identifier"), "ids", "events")
        .select("identifier", F.explode("ids").alias("other"), "events")
        .groupBy("identifier", "other")
        .agg(F.sum("events").alias("events"))
    )
    itself = F.col("identifier") == F.col("other")
    return pairs.groupBy("identifier").agg(
        F.sum(F.when(itself, F.col("events"))).alias("events"), F.count_if(~itself).alias("companions")
    )


SHARED_IDENTIFIERS_SQL = f"""
WITH devices AS (SELECT row_number() OVER () AS event, list_distinct(device_ids) AS ids FROM ({DEVICE_IDS_SQL})),
  listed AS (SELECT event, ids, unnest(ids) AS identifier FROM devices),
  pairs AS (SELECT DISTINCT identifier, unnest(ids) AS other FROM listed)
SELECT identifier, events, companions
FROM (SELECT identifier, count(*) AS events FROM listed GROUP BY identifier)
JOIN (SELECT identifier, count(*) - 1 AS companions FROM pairs GROUP BY identifier) USING (identifier)"""


def keyword_app_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each interest keyword, the apps of its users, with the lift over users at large.

    A lift above 1 means that users with the keyword have the app more often than others.
    """
    tag = F.col("tag")
    is_keyword, is_app = tag.startswith(TAG_KEYWORD), tag.startswith(TAG_APP)
    # Every event has an app tag, so no user is lost here, and one row stands for each user and tag.
    profiles = user_tag_profiles(spark, data_dir).where(is_keyword | is_app).select("user_key", "tag")
    profiles = write_once(profiles, "affinity-profiles")
    totals = write_once(profiles.groupBy("tag").agg(F.count("*").alias("users")), "affinity-totals")

    def name(prefix: str) -> Column:
        return F.substring("tag", len(prefix) + 1, 2**31 - 1)

    keywords = profiles.where(is_keyword).select("user_key", name(TAG_KEYWORD).alias("keyword"))
    apps = profiles.where(is_app).select("user_key", name(TAG_APP).alias("appname"))
    both = keywords.join(apps, "user_key").groupBy("keyword", "appname").agg(F.count("*").alias("users"))
    keyword_totals = totals.where(is_keyword).select(name(TAG_KEYWORD).alias("keyword"), F.col("users").alias("keyword_users"))
    app_totals = totals.where(is_app).select(name(TAG_APP).alias("appname"), F.col("users").alias("app_users"))
    everyone = apps.select("user_key").distinct().count()
    lift = F.col("users") * F.lit(float(everyone)) / (F.col("keyword_users") * F.col("app_users"))
    return (
        both.join(keyword_totals, "keyword")
        .join(app_totals, "appname")
        .select("keyword", "appname", "users", "keyword_users", "app_users", lift.alias("lift"))
    )


KEYWORD_APP_AFFINITY_SQL = f"""
WITH profiles AS MATERIALIZED ({USER_TAG_PROFILES_SQL}),
  keywords AS (SELECT DISTINCT user_key, tag[2:] AS keyword FROM profiles WHERE starts_with(tag, 'K')),
  apps AS (SELECT DISTINCT user_key, tag[4:] AS appname FROM profiles WHERE starts_with(tag, 'APP'))
SELECT keyword, appname, users, keyword_users, app_users,
  users * (SELECT count(DISTINCT user_key) FROM profiles)::DOUBLE / (keyword_users * app_users) AS lift
FROM (SELECT keyword, appname, count(*) AS users FROM keywords JOIN apps USING (user_key) GROUP BY ALL)
JOIN (SELECT keyword, count(*) AS keyword_users FROM keywords GROUP BY keyword) USING (keyword)
JOIN (SELECT appname, count(*) AS app_users FROM apps GROUP BY appname) USING (appname)"""


def keyword_sets(profiles: DataFrame, least_percent: int = 1, least_words: int = 3) -> DataFrame:
    """(keywords, size, users): the sets of keywords that ``least_percent`` of all users have in full.

    Every user counts towards the total, also without keywords. Frequent sets are mined by
    parallel FP-growth, which deals users out by their frequent keywords.
    """
    keyword = F.when(F.col("tag").startswith(TAG_KEYWORD), F.substring("tag", len(TAG_KEYWORD) + 1, 2**31 - 1))
    users = write_once(profiles.groupBy("user_key").agg(F.collect_set(keyword).alias("items")).select("items"), "user-keywords")
    total = max(users.count(), 1)
    # Half a user below the exact limit, so that rounding can't ask for one user more.
    least_share = (-(-total * least_percent // 100) - 0.5) / total
    found = FPGrowth(itemsCol="items", minSupport=least_share).fit(users).freqItemsets
    return found.where(F.size("items") >= least_words).select(
        F.array_join(F.array_sort("items"), "|").alias("keywords"), F.size("items").alias("size"), F.col("freq").alias("users")
    )


def keyword_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three and more interest keywords that at least 1 % of all users share."""
    return keyword_sets(user_tag_profiles(spark, data_dir))
