"""Streaming jobs stopped after part of the input and restarted from their checkpoint."""

from pyspark.sql import functions as F

from adpulse.plans import apps, ingest, kpi, tags
from adpulse.streaming import jobs
from helpers import rows_of


def _split(spark, data_dir, table, scratch, parts=4):
    """Write a table as several files in two folders: the first half and the whole."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    staged = f"{scratch}/staged_{table}"
    df.repartition(parts).write.parquet(staged)
    return staged


def _copy_files(spark, staged, target, names):
    import os
    import shutil

    os.makedirs(target, exist_ok=True)
    for n in names:
        shutil.copy(f"{staged}/{n}", f"{target}/{n}")


def _part_names(staged):
    import os

    return sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))


def _run_in_two_steps(spark, data_dir, table, scratch, start, current):
    staged = _split(spark, data_dir, table, scratch)
    names = _part_names(staged)
    incoming = f"{scratch}/incoming_{table}"
    root = f"{scratch}/state_{table}"
    schema = spark.read.parquet(f"{data_dir}/{table}.parquet").schema
    from adpulse.streaming.source import read_stream

    _copy_files(spark, staged, incoming, names[:2])
    start(read_stream(spark, incoming, schema, max_files_per_trigger=1), root).awaitTermination()
    _copy_files(spark, staged, incoming, names[2:])
    start(read_stream(spark, incoming, schema, max_files_per_trigger=1), root).awaitTermination()
    return current(root)


def test_region_kpi_restart(spark, sf001, scratch):
    from adpulse.streaming.totals import current_totals, start_totals

    result = _run_in_two_steps(
        spark, sf001, "ad_events", scratch,
        lambda s, root: start_totals(jobs.region_kpi_totals(s), root),
        lambda root: current_totals(spark, root, ["provincename", "cityname"]),
    )
    assert rows_of(result) == rows_of(kpi.region_kpi_report(spark, sf001).select(*result.columns))


def test_city_counts_restart(spark, sf001, scratch):
    from adpulse.operators.counts import count_by
    from adpulse.sources.raw_log import raw_region_fields
    from adpulse.streaming.totals import current_totals, start_totals

    result = _run_in_two_steps(
        spark, sf001, "ad_log_lines", scratch,
        lambda s, root: start_totals(count_by(raw_region_fields(s)), root),
        lambda root: current_totals(spark, root, ["provincename", "cityname"]),
    )
    assert rows_of(result) == rows_of(ingest.raw_city_counts(spark, sf001).select(*result.columns))


def test_profiles_restart(spark, sf0001, scratch):
    dictionary = apps.dictionary(spark, sf0001)
    stop = apps.scan_stopwords(spark, sf0001)
    result = _run_in_two_steps(
        spark, sf0001, "ad_events", scratch,
        lambda s, root: jobs.start_profile_partials(s, dictionary, stop, root),
        lambda root: jobs.current_profiles(spark, root),
    )
    assert rows_of(result) == rows_of(tags.user_tag_profiles(spark, sf0001).select(*result.columns))


def test_store_stream_restart_never_regresses(spark, sf001, scratch):
    from adpulse.sinks import kv_store

    root = f"{scratch}/kv_root"
    store = spark.read.parquet(f"{sf001}/app_store.parquet")
    kv_store.write_version(kv_store.initial_snapshot(store), root, 0)
    result = _run_in_two_steps(
        spark, sf001, "app_dict_lines", scratch,
        lambda s, _: jobs.start_store_upserts(s, root),
        lambda _: kv_store.read_store(spark, root),
    )
    assert rows_of(result) == rows_of(apps.app_dict_to_store(spark, sf001, root=f"{scratch}/batch_store"))


def test_registered_stream_jobs_run_to_completion(spark, sf0001):
    got = jobs.stream_region_kpi(spark, sf0001)
    assert got.agg(F.sum("raw_requests")).first()[0] == kpi.kpi_grand_totals(spark, sf0001).first().raw_requests


def test_compaction_keeps_results(spark, sf0001, scratch):
    from adpulse.streaming.source import read_stream
    from adpulse.streaming.totals import compact_totals, current_totals, start_totals

    staged = _split(spark, sf0001, "ad_events", scratch)
    names = _part_names(staged)
    incoming, root = f"{scratch}/in", f"{scratch}/state"
    schema = spark.read.parquet(f"{sf0001}/ad_events.parquet").schema
    keys = ["provincename", "cityname"]
    _copy_files(spark, staged, incoming, names[:2])
    start_totals(jobs.region_kpi_totals(read_stream(spark, incoming, schema, max_files_per_trigger=1)), root).awaitTermination()
    assert compact_totals(spark, root, keys) >= 1
    _copy_files(spark, staged, incoming, names[2:])
    start_totals(jobs.region_kpi_totals(read_stream(spark, incoming, schema, max_files_per_trigger=1)), root).awaitTermination()
    compact_totals(spark, root, keys)
    result = current_totals(spark, root, keys)
    assert rows_of(result) == rows_of(kpi.region_kpi_report(spark, sf0001).select(*result.columns))

    profile_root = f"{scratch}/profiles"
    dictionary, stop = apps.dictionary(spark, sf0001), apps.scan_stopwords(spark, sf0001)
    stream = read_stream(spark, incoming, schema, max_files_per_trigger=1)
    jobs.start_profile_partials(stream, dictionary, stop, profile_root).awaitTermination()
    jobs.compact_profiles(spark, profile_root)
    profiles = jobs.current_profiles(spark, profile_root)
    assert rows_of(profiles) == rows_of(tags.user_tag_profiles(spark, sf0001).select(*profiles.columns))


def test_store_stream_resumes_existing_store(spark, sf0001, scratch):
    from adpulse.sinks import kv_store

    root = f"{scratch}/resume_store"
    first = rows_of(jobs.stream_app_dict_to_store(spark, sf0001, root=root))
    assert kv_store.has_versions(spark, root)
    versions = kv_store.latest_version(spark, root)
    again = rows_of(jobs.stream_app_dict_to_store(spark, sf0001, root=root))
    assert again == first and kv_store.latest_version(spark, root) == versions


def test_table_stored_as_a_folder_streams_too(spark, sf0001, scratch):
    import shutil

    from adpulse.streaming.source import read_table_stream

    folder = f"{scratch}/tables"
    spark.read.parquet(f"{sf0001}/ad_events.parquet").repartition(3).write.parquet(f"{folder}/ad_events.parquet")
    shutil.copy(f"{sf0001}/ad_log_lines.parquet", f"{folder}/ad_log_lines.parquet")
    for name in ("ad_events", "ad_log_lines"):
        stream = read_table_stream(spark, folder, name)
        target = f"{scratch}/out_{name}"
        q = stream.writeStream.format("parquet").option("checkpointLocation", f"{target}_ck").trigger(availableNow=True).start(target)
        q.awaitTermination()
        assert spark.read.parquet(target).count() == spark.read.parquet(f"{folder}/{name}.parquet").count()


def test_reading_before_any_batch_names_the_folder(spark, scratch):
    import pytest

    from adpulse.streaming.totals import current_totals

    with pytest.raises(FileNotFoundError, match="no streaming batch"):
        current_totals(spark, f"{scratch}/nothing", ["provincename", "cityname"])


def test_store_batches_write_only_their_changes(spark, scratch):
    """Made-up dictionary lines: the files that a batch writes don't grow with the store."""
    import os

    from adpulse.sinks import kv_store

    sizes = {}
    for entries in (10, 20_000):
        root = f"{scratch}/store_{entries}"
        store = spark.range(entries).select(F.concat(F.lit("a"), "id").alias("appid"), F.lit("old").alias("appname"))
        kv_store.write_version(kv_store.initial_snapshot(store), root, 0)
        lines = f"{scratch}/lines_{entries}"
        spark.createDataFrame([(2, "a1:new"), (1, "a1:older"), (3, "b:more")], "line_no long, line string").coalesce(1).write.parquet(lines)
        from adpulse.streaming.source import read_stream

        jobs.start_store_upserts(read_stream(spark, lines, spark.read.parquet(lines).schema), root).awaitTermination()
        folder = kv_store.version_path(root, 1, kv_store.CHANGES)
        sizes[entries] = sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder))
        now = {r.appid: r.appname for r in kv_store.read_store(spark, root).collect()}
        assert len(now) == entries + 1 and now["a1"] == "new" and now["b"] == "more" and now["a2"] == "old"
        assert kv_store.compact(spark, root) == kv_store.compact(spark, root) == 1
        assert {r.appid: r.appname for r in kv_store.read_store(spark, root).collect()} == now
    assert sizes[10] == sizes[20_000]


def test_unfinished_snapshot_loses_nothing(spark, sf0001, scratch):
    import os
    import shutil

    from adpulse.streaming.totals import SNAPSHOTS, compact_totals, current_totals

    keys = ["provincename", "cityname"]
    root = f"{scratch}/cut_off"
    whole = rows_of(jobs.stream_region_kpi(spark, sf0001, root=root))
    upto = compact_totals(spark, root, keys)
    snapshot = f"{root}/{SNAPSHOTS}/upto={upto}"
    parts = sorted(f for f in os.listdir(snapshot) if f.startswith("part-"))
    one = spark.read.parquet(snapshot).limit(1).toPandas()
    shutil.rmtree(snapshot)  # written by this test; what is left looks like a write that was cut off
    os.makedirs(snapshot)
    one.to_parquet(f"{snapshot}/{parts[0]}")
    assert rows_of(current_totals(spark, root, keys)) == whole
    assert compact_totals(spark, root, keys) == upto
    assert rows_of(spark.read.parquet(snapshot).select(*current_totals(spark, root, keys).columns)) == whole


def _click(sessionid, mode, time, **more):
    return {"sessionid": sessionid, "requestmode": mode, "iseffective": 1, "requestdate": time, "imei": "u", "adplatformproviderid": 5, **more}


def _stream_of(spark, folder, rows):
    """Append one file of made-up events to ``folder`` and return it as a stream."""
    from adpulse.schema import EVENT_SCHEMA
    from adpulse.streaming.source import read_stream
    from helpers import make_events

    make_events(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    return read_stream(spark, folder, EVENT_SCHEMA, max_files_per_trigger=1)


def test_clicks_are_matched_across_restarts_and_reported_alone(spark, scratch):
    from adpulse.streaming import clicks
    from adpulse.streaming.totals import read_updates

    root, folder = f"{scratch}/matching", f"{scratch}/events"
    noon = "2026-11-02 12:00:00"
    batches = [
        [_click("late", 3, noon), _click("late", 3, noon), _click("alone", 3, noon), _click("never", 3, ""), _click("old", 2, "2026-11-01 11:59:59")],
        [_click("late", 2, "2026-11-01 12:00:00"), _click("late", 2, "2026/11/02 11:00:00"), _click("late", 2, "2026-11-02 12:00:01"), _click("old", 3, noon)],
    ]
    for rows in batches:
        clicks.start_click_matching(_stream_of(spark, folder, rows), root).awaitTermination()
    want = [("alone", 5, noon, None), ("late", 5, noon, "2026-11-02 11:00:00"), ("late", 5, noon, "2026-11-02 11:00:00"),
            ("never", 5, None, None), ("old", 5, noon, None)]
    assert sorted(map(tuple, clicks.current_matches(spark, root).collect()), key=repr) == sorted(want, key=repr)
    assert read_updates(spark, root).where("sessionid = 'alone'").isEmpty()
    assert clicks.waiting_clicks(spark, root).where("sessionid = 'alone'").count() == 1

    # Once the stream is a month and a day further, nothing can match the old clicks any more.
    later = [_click("new", 3, "2026-12-20 00:00:00"), _click("new", 2, "2026-12-20 00:00:00")]
    clicks.start_click_matching(_stream_of(spark, folder, later), root).awaitTermination()
    assert read_updates(spark, root).where("sessionid = 'alone'").count() == 1
    assert clicks.waiting_clicks(spark, root).where("sessionid = 'alone'").isEmpty()
    got = sorted(map(tuple, clicks.current_matches(spark, root).collect()), key=repr)
    assert got == sorted([*want, ("new", 5, "2026-12-20 00:00:00", "2026-12-20 00:00:00")], key=repr)


def test_bursts_pass_minutes_and_restarts(spark, scratch):
    from adpulse.streaming import clicks
    from adpulse.streaming.totals import start_totals

    root, folder = f"{scratch}/bursts", f"{scratch}/events"
    times = [["23:59:30", "23:59:30", "23:58:31"], ["23:59:59", "23:58:30"]]
    seen = []
    for part in times:
        rows = [_click("s", 3, f"2026-11-01 {t}") for t in part]
        if seen:
            rows += [_click("s", 3, "2026-11-02 00:00:29"), _click("s", 3, "2026-11-02 00:00:30"), _click("s", 3, "")]
        start_totals(clicks.minute_peaks(_stream_of(spark, folder, rows)), root).awaitTermination()
        seen.append([tuple(r) for r in clicks.current_bursts(spark, root).collect()])
    assert seen == [[("IM:U", 3, 3, "2026-11-01 23:58:31")], [("IM:U", 7, 4, "2026-11-01 23:59:30")]]


def test_click_streams_equal_their_definition(spark, sf0001, scratch):
    from collections import Counter
    from datetime import datetime

    from adpulse.functions.times import event_second, time_text
    from adpulse.streaming import clicks

    folder = f"{scratch}/tables"
    events = spark.read.parquet(f"{sf0001}/ad_events.parquet")
    events.repartition(3).write.parquet(f"{folder}/ad_events.parquet")
    rows = events.where("iseffective = 1 and requestmode in (2, 3)").select(
        "sessionid", "requestmode", event_second().alias("second"), time_text(event_second()).alias("time")
    ).collect()
    want = Counter()
    for c in (r for r in rows if r.requestmode == 3):
        near = [r.time for r in rows if r.requestmode == 2 and r.sessionid == c.sessionid and c.second and 0 <= c.second - (r.second or 0) <= 86_400]
        want[c.sessionid, c.time, max(near, default=None)] += 1
    got = clicks.stream_click_matching(spark, folder, max_files_per_trigger=1)
    assert Counter(map(tuple, got.select("sessionid", "click_time", "impression_time").collect())) == want
    assert all(datetime.fromisoformat(r.peak_start) and 1 <= r.peak_clicks <= r.clicks for r in clicks.stream_click_bursts(spark, folder).collect())
