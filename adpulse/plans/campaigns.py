"""How ad orders spend and whom they reach, and what channels charge, from summaries that combine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.config import write_once
from adpulse.functions import identity
from adpulse.functions.kpi import metric_conditions
from adpulse.functions.times import EVENT_TIME_SQL, event_second, time_text, time_text_sql
from adpulse.operators.timelines import running_total
from adpulse.plans.kpi import request_day
from adpulse.schema import AD_EVENTS
from adpulse.sources.tables import read_table

PACING_SHARES = (25, 50, 75, 90)
REACH_LOG_ENTRIES = 13  # a reach summary keeps up to 2**13 user hashes: standard error 1.1 %
PRICE_SUMMARY_SIZE = 800  # the k of a price summary: rank error about 0.4 %


def order_pacing(events: DataFrame, shares: tuple[int, ...] = PACING_SHARES) -> DataFrame:
    """For every ad order, the first second by which it had spent each of ``shares`` percent of its money."""
    price = F.col("winprice")
    spends = (
        events.where(metric_conditions()["spend"] & (price > 0) & (price < float("inf")))
        .groupBy("adorderid", event_second().alias("second"))
        .agg(F.sum(price / 1000).alias("spend"))
        .where("second is not null")
    )
    running = running_total(spends, ["adorderid"], "spend", "running_spend")
    totals = spends.groupBy("adorderid").agg(F.sum("spend").alias("order_spend"))

    def first_past(percent: int) -> Column:
        # A sum of doubles depends a little on its order, so a billionth less counts too.
        reached = F.col("running_spend") > F.col("order_spend") * (percent / 100 - 1e-9)
        return F.min(F.when(reached, F.struct("second", "running_spend")))

    reached = F.array(*[F.struct(F.lit(p).alias("share_percent"), first_past(p).alias("at")) for p in shares])
    return (
        running.join(totals, "adorderid")
        .groupBy("adorderid", "order_spend")
        .agg(reached.alias("reached"))
        .select("adorderid", F.inline("reached"), "order_spend")
        .select("adorderid", "share_percent", time_text(F.col("at.second")).alias("reached_at"), "at.running_spend", "order_spend")
    )


def order_budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each ad order had spent a quarter, half, three quarters and nine tenths of its money."""
    return order_pacing(read_table(spark, data_dir, AD_EVENTS))


ORDER_BUDGET_PACING_SQL = f"""
WITH spends AS (
  SELECT adorderid, {EVENT_TIME_SQL} AS moment, sum(winprice / 1000) AS spend FROM ad_events
  WHERE adplatformproviderid >= 100000 AND iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid > 200000
    AND adcreativeid > 200000 AND isfinite(winprice) AND winprice > 0 GROUP BY ALL HAVING moment IS NOT NULL),
running AS (
  SELECT *, sum(spend) OVER (PARTITION BY adorderid ORDER BY moment) AS so_far, sum(spend) OVER (PARTITION BY adorderid) AS whole FROM spends)
SELECT adorderid, share_percent, {time_text_sql("min(moment)")} AS reached_at, min(so_far) AS running_spend, any_value(whole) AS order_spend
FROM running CROSS JOIN (SELECT unnest([25, 50, 75, 90]) AS share_percent)
WHERE so_far > whole * (share_percent / 100 - 1e-9) GROUP BY adorderid, share_percent"""


def daily_reach(events: DataFrame) -> DataFrame:
    """(adorderid, request_day, users): a summary of the users that each ad order reached on each day."""
    shown = events.where(identity.has_device_id() & (F.col("adorderid") != 0) & metric_conditions()["impressions"])
    return (
        shown.groupBy("adorderid", request_day().alias("request_day"))
        .agg(F.theta_sketch_agg(identity.user_key(), REACH_LOG_ENTRIES).alias("users"))
        .where("request_day is not null")
    )


def reach_to_date(daily: DataFrame) -> DataFrame:
    """Users per order on each day, since its start, and those it had reached before, from ``daily_reach`` rows alone.

    Several rows for one order and day, as from separate loads, count together. The figures
    are estimates; below some thousands of users they are exact.
    """
    days = daily.groupBy("adorderid", "request_day").agg(F.theta_union_agg("users", REACH_LOG_ENTRIES).alias("users"))
    along = Window.partitionBy("adorderid").orderBy("request_day")
    before = F.theta_union_agg("users", REACH_LOG_ENTRIES).over(along.rowsBetween(Window.unboundedPreceding, -1))
    both = F.theta_sketch_estimate(F.theta_intersection("users", "before"))
    to_date = F.theta_sketch_estimate(F.theta_union("users", "before", REACH_LOG_ENTRIES))
    first = F.row_number().over(along) == 1
    today = F.theta_sketch_estimate("users").cast("double")
    return days.select("*", before.alias("before"), first.alias("first")).select(
        "adorderid",
        "request_day",
        today.alias("day_users"),
        F.when(F.col("first"), today).otherwise(to_date).alias("users_to_date"),
        F.when(F.col("first"), 0.0).otherwise(both).alias("returning_users"),
    )


def order_reach_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reached per ad order on each day and since its start, from stored daily summaries."""
    return reach_to_date(write_once(daily_reach(read_table(spark, data_dir, AD_EVENTS)), "daily-reach"))


def daily_prices(events: DataFrame) -> DataFrame:
    """(adplatformproviderid, request_day, wins, prices): a summary of each channel's winning prices on each day."""
    won = events.where(metric_conditions()["wins"] & ~F.isnan("winprice"))
    return (
        won.groupBy("adplatformproviderid", request_day().alias("request_day"))
        .agg(F.count("winprice").alias("wins"), F.kll_sketch_agg_double("winprice", PRICE_SUMMARY_SIZE).alias("prices"))
        .where("request_day is not null")
    )


def price_percentiles(daily: DataFrame, days: int = 7) -> DataFrame:
    """Percentiles of each channel's prices per day and over the ``days`` up to it, from ``daily_prices`` rows alone."""
    keys = ["adplatformproviderid", "request_day"]

    def percentiles(suffix: str) -> list[Column]:
        points = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
        found = [F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name + suffix) for name, share in points.items()]
        return [*keys, F.col("wins").alias("wins" + suffix), *found]

    merged = [F.sum("wins").alias("wins"), F.kll_merge_agg_double("prices", PRICE_SUMMARY_SIZE).alias("prices")]
    by_day = daily.groupBy(*keys).agg(*merged)
    counted_on = F.explode(F.sequence("request_day", F.date_add("request_day", days - 1))).alias("request_day")
    by_period = daily.select("adplatformproviderid", counted_on, "wins", "prices").groupBy(*keys).agg(*merged)
    return by_day.select(percentiles("")).join(by_period.select(percentiles(f"_{days}d")), keys)


def win_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and high winning prices per channel for each day and the week up to it, from stored daily summaries."""
    return price_percentiles(write_once(daily_prices(read_table(spark, data_dir, AD_EVENTS)), "daily-prices"))
