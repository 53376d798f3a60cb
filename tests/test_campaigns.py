"""Reach, prices, keyword bundles and daily identities against exact counts."""

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.functions.identity import has_device_id, user_key
from adpulse.functions.kpi import metric_conditions
from adpulse.operators.identity_graph import identity_components
from adpulse.plans import audience, campaigns, identities
from adpulse.plans.kpi import request_day
from helpers import make_events


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_close_to_the_true_number_of_users(spark, data_root, folder):
    events = spark.read.parquet(f"{data_root}/{folder}/ad_events.parquet")
    seen = events.where(has_device_id() & metric_conditions()["impressions"] & (F.col("adorderid") != 0))
    users = defaultdict(lambda: defaultdict(set))
    for order, day, user in seen.select("adorderid", request_day(), user_key()).where(request_day().isNotNull()).collect():
        users[order][day].add(user)
    got = {(r.adorderid, r.request_day): r for r in campaigns.order_reach_to_date(spark, f"{data_root}/{folder}").collect()}
    assert len(got) == sum(map(len, users.values()))
    for order, days in users.items():
        before = set()
        for day in sorted(days):
            row, to_date = got[order, day], before | days[day]
            assert row.day_users == pytest.approx(len(days[day]), rel=0.05)
            assert row.users_to_date == pytest.approx(len(to_date), rel=0.05)
            assert abs(row.returning_users - len(before & days[day])) <= 0.05 * len(to_date)
            before = to_date


def test_reach_of_many_users_from_separate_loads(spark):
    def load(first, users, day):  # made-up users, half of them known from the day before
        ids = spark.range(first, first + users).select(F.lit(1).alias("adorderid"), F.lit(day).cast("date").alias("request_day"), "id")
        return ids.groupBy("adorderid", "request_day").agg(F.theta_sketch_agg("id", campaigns.REACH_LOG_ENTRIES).alias("users"))

    daily = load(0, 60_000, "2026-11-01").unionByName(load(40_000, 60_000, "2026-11-01")).unionByName(load(50_000, 100_000, "2026-11-02"))
    first, second = campaigns.reach_to_date(daily).orderBy("request_day").collect()
    assert first.day_users == first.users_to_date == pytest.approx(100_000, rel=0.05) and first.returning_users == 0
    assert second.users_to_date == pytest.approx(150_000, rel=0.05) and abs(second.returning_users - 50_000) < 7_500


def within_a_percent(prices, price, percent):
    at_or_below, below = (100 * sum(x <= price for x in prices) / len(prices), 100 * sum(x < price for x in prices) / len(prices))
    return at_or_below >= percent - 1 and below <= percent + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_percentiles_are_right_to_a_percent(spark, data_root, folder):
    events = spark.read.parquet(f"{data_root}/{folder}/ad_events.parquet")
    prices = defaultdict(list)
    for channel, day, price in events.where(metric_conditions()["wins"]).select("adplatformproviderid", request_day(), "winprice").collect():
        if day and not math.isnan(price):
            prices[channel, day].append(price)
    rows = campaigns.win_price_percentiles(spark, f"{data_root}/{folder}").collect()
    assert {(r.adplatformproviderid, r.request_day) for r in rows} == set(prices)
    for r in rows:
        day = prices[r.adplatformproviderid, r.request_day]
        week = [p for (c, d), ps in prices.items() if c == r.adplatformproviderid and 0 <= (r.request_day - d).days < 7 for p in ps]
        assert (r.wins, r.wins_7d) == (len(day), len(week))
        for percent in (50, 90, 99):
            assert within_a_percent(day, r[f"p{percent}"], percent) and within_a_percent(week, r[f"p{percent}_7d"], percent)
        assert r.p50 <= r.p90 <= r.p99 and r.p50_7d <= r.p90_7d <= r.p99_7d


def test_price_percentiles_of_many_prices(spark):
    prices = spark.range(300_000).select(
        F.lit(100_000).alias("adplatformproviderid"), F.lit("2026-11-01").cast("date").alias("request_day"), (F.col("id") % 100_000).cast("double").alias("p")
    )
    daily = prices.groupBy("adplatformproviderid", "request_day").agg(
        F.count("*").alias("wins"), F.kll_sketch_agg_double("p", campaigns.PRICE_SUMMARY_SIZE).alias("prices")
    )
    row = campaigns.price_percentiles(daily).first()
    assert row.wins == row.wins_7d == 300_000
    assert row.p50 == pytest.approx(50_000, abs=1_000) and row.p99 == pytest.approx(99_000, abs=1_000)


def test_keyword_sets_equal_those_of_all_combinations(spark):
    r = random.Random(2)
    users = {f"u{i}": {w for w in ["car", "Car", "a b", "é", "é", "x|y", "zoo"] if r.random() < 0.6} for i in range(70)}
    rows = [(u, tag, 1) for u, words in users.items() for tag in ["CN1", *("K" + w for w in words)]]
    want = set()
    for size in range(3, 8):
        for combination in itertools.combinations(sorted({w for ws in users.values() for w in ws}), size):
            n = sum(set(combination) <= ws for ws in users.values())
            if 100 * n >= 10 * len(users):
                want.add(("|".join(combination), size, n))
    profiles = spark.createDataFrame(rows, "user_key string, tag string, weight long")
    assert {tuple(r) for r in audience.keyword_sets(profiles, least_percent=10).collect()} == want
    assert audience.keyword_sets(profiles.limit(0)).count() == 0


def test_daily_identities_equal_those_from_all_events(spark, scratch):
    r = random.Random(8)
    columns = ["imei", "mac", "idfa", "openudid"]
    days = [[{c: r.choice(["", f"{c}{r.randrange(60)}"]) for c in columns} for _ in range(40)] for _ in range(3)]
    identities.store_identities(make_events(spark, days[0]), scratch)
    seen, before = list(days[0]), {i.identifier: i.identity for i in identities.read_identities(spark, scratch).collect()}
    for day in [*days[1:], []]:
        seen += day
        identities.merge_events(spark, make_events(spark, day), scratch)
        rows = identities.read_identities(spark, scratch).collect()
        now = {i.identifier: i.identity for i in rows}
        assert len(rows) == len(now) and now == {i.identifier: i.identity for i in identity_components(make_events(spark, seen)).collect()}
        assert {i.identifier: i.previous_identity for i in rows} == {i: before.get(i) for i in now}
        before = now


def test_the_latest_day_updates_stored_identities(spark, sf0001, scratch):
    first = identities.identity_daily_update(spark, sf0001, scratch)
    assert first.where("previous_identity is null").count() > 0
    again = identities.identity_daily_update(spark, sf0001, scratch)
    assert again.where("previous_identity is null or previous_identity <> identity").count() == 0
    assert again.count() == first.count()
