"""Physical-plan properties that matter at scale."""

import contextlib
import io
import re

from adpulse.config import write_once
from adpulse.plans import apps, audience, ingest, kpi, tags
from helpers import make_events


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _tree(plan: str) -> str:
    return plan.split("\n\n")[0]


def test_region_report_one_scan_one_shuffle_no_python(spark, sf001):
    plan = plan_of(kpi.region_kpi_report(spark, sf001))
    tree = _tree(plan)
    assert tree.count("Exchange") == 1 and tree.count("Scan parquet") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert read_schema.count(",") + 1 == 13


def test_profiles_broadcast_lookups_and_push_identifier_filter(spark, sf001):
    plan = plan_of(tags.user_tag_profiles(spark, sf001))
    tree = _tree(plan)
    assert tree.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in tree
    assert "EvalPython" not in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "imei" in line]
    assert pushed and "androididsha1" in pushed[0]


def test_funnel_aggregates_before_the_lookup(spark, sf001):
    tree = _tree(plan_of(apps.app_funnel_report(spark, sf001, show=False)))
    join_at = tree.index("BroadcastHashJoin")
    assert "HashAggregate" in tree[join_at:]


def test_oversized_lookup_shuffles_instead_of_broadcasting(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profiles = tags.user_tag_profiles(spark, sf001)
        tree = _tree(plan_of(profiles))
        assert "SortMergeJoin" in tree and "BroadcastHashJoin" not in tree
        assert "Union" not in tree
        shuffled = sorted(tuple(r) for r in profiles.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == sorted(tuple(r) for r in tags.user_tag_profiles(spark, sf001).collect())


def test_raw_counts_read_one_column(spark, sf001):
    plan = plan_of(ingest.raw_city_counts(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    assert _tree(plan).count("Exchange") == 1


def test_shuffled_lookups_read_the_events_once_and_give_the_same_rows(spark, sf001):
    from helpers import rows_of

    from adpulse.plans import geo

    jobs = (tags.user_tag_profiles, geo.user_tag_profiles_with_districts, geo.join_district, apps.app_name_fill)
    expected = [rows_of(job(spark, sf001)) for job in jobs]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(geo.user_tag_profiles_with_districts(spark, sf001))
        got = [rows_of(job(spark, sf001)) for job in jobs]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert len(re.findall(r"Location: .*/ad_events\.parquet", plan)) == 1
    assert got == expected


def test_hot_key_is_split_on_the_shuffle_path(spark):
    from pyspark.sql import functions as F

    from adpulse.operators.joins import lookup_join

    # Made-up rows for the test: key "hot" holds a third of all facts.
    facts = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string"))).alias("key"),
        F.col("id"),
    )
    lookup = spark.range(5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"), F.lit(1).alias("v"))
    lookup = lookup.unionByName(spark.createDataFrame([("hot", 2)], "key string, v int"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = lookup_join(facts, lookup, ["key"], "left")
        total = joined.agg(F.count("*"), F.sum("v")).collect()[0]
        joined.collect()
        final = plan_of(joined)
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert tuple(total) == (60000, 40000 + 20000 * 2)
    assert "isFinalPlan=true" in final and "skew=true" in final


def test_rows_without_a_lookup_key_are_dealt_out_on_the_shuffle_path(spark):
    from pyspark.sql import functions as F

    from adpulse.operators.app_names import fill_app_names

    # Made-up rows for the test: nine of ten events have a name, so they look up none.
    events = spark.range(20000).select(
        F.concat(F.lit("a"), F.col("id") % 50).alias("appid"),
        F.when(F.col("id") % 10 > 0, "News").when(F.col("id") % 20 == 0, "").alias("appname"),
        F.col("id").alias("event"),
    )
    names = spark.range(40).select(F.concat(F.lit("a"), F.col("id")).alias("appid"), F.lit("Maps").alias("appname"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        filled = fill_app_names(events, names)
        found = {r.appname_filled: r.n for r in filled.groupBy("appname_filled").agg(F.count("*").alias("n")).collect()}
        largest = filled.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert found == {"News": 18000, "Maps": 1600, "不知道": 400}
    assert largest < 5000


def test_affinity_stores_keywords_and_apps_only_and_reads_each_once(spark, scratch, monkeypatch):
    common = {"imei": "u1", "appname": "News", "keywords": "car|tennis|the"}
    events = [
        common,
        common,  # a repeated event changes nothing
        {"imei": "u2", "appname": None, "appid": "a1", "keywords": "car"},
        {"imei": "u3", "appname": "Maps", "keywords": None},  # counts as a user, but has no keyword
        {"imei": None, "appname": "Maps", "keywords": "car"},  # nobody's event
    ]
    make_events(spark, events).write.parquet(f"{scratch}/ad_events.parquet")
    spark.createDataFrame([(1, "a1:News")], "line_no long, line string").write.parquet(f"{scratch}/app_dict_lines.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{scratch}/stop_words.parquet")
    stored = {}

    def kept(df, job):
        stored[job] = write_once(df, job)
        return stored[job]

    monkeypatch.setattr(audience, "write_once", kept)
    found = audience.keyword_app_affinity(spark, scratch)
    assert {tuple(r) for r in found.collect()} == {
        ("car", "News", 2, 2, 2, 1.5),
        ("tennis", "News", 1, 1, 2, 1.5),
    }
    profiles = stored["affinity-profiles"]
    assert {r.tag for r in profiles.collect()} == {"Kcar", "Ktennis", "APPNews", "APPMaps"}
    assert plan_of(found).count(profiles.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file://")) == 2
