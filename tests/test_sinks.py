import glob
import json
import os

from pyspark.sql import functions as F

from adpulse.operators.counts import count_by
from adpulse.plans import apps, ingest, regional
from adpulse.sinks import files, kv_store
from adpulse.sinks.console import report_lines
from helpers import make_events

REGION_ROWS = [("P1", "C1")] * 3 + [("P1", "C2")] + [("P2", "C1")] * 2


def _counts(spark):
    ev = make_events(spark, [{"provincename": p, "cityname": c} for p, c in REGION_ROWS])
    return count_by(ev)


def _part_files(path, suffix=""):
    return sorted(f for f in glob.glob(f"{path}/**/part-*{suffix}", recursive=True) if os.path.getsize(f) > 0)


def test_single_json_file_replaces_output(spark, scratch):
    out = f"{scratch}/json"
    counts = _counts(spark)
    files.write_single_json(counts, out, [F.col("pccount").desc(), F.col("provincename"), F.col("cityname")])
    files.write_single_json(counts, out, [F.col("pccount").desc(), F.col("provincename"), F.col("cityname")])
    parts = _part_files(out)
    assert len(parts) == 1
    lines = [json.loads(x) for x in open(parts[0], encoding="utf-8")]
    assert lines[0] == {"provincename": "P1", "cityname": "C1", "pccount": 3}
    assert [x["pccount"] for x in lines] == [3, 2, 1]


def test_province_json_descending(spark, sf001, scratch):
    out = f"{scratch}/prov"
    rows = regional.province_counts_json(spark, sf001, out=out)
    parts = _part_files(out)
    assert len(parts) == 1
    counts = [json.loads(x)["pccount"] for x in open(parts[0], encoding="utf-8")]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) == spark.read.parquet(f"{sf001}/ad_events.parquet").count() == rows.agg(F.sum("pccount")).first()[0]


def test_one_bucket_per_province(spark, scratch):
    out = f"{scratch}/buckets"
    files.write_province_buckets(_counts(spark), out)
    parts = _part_files(out)
    assert len(parts) == 2
    owner = {}
    for p in parts:
        for line in open(p, encoding="utf-8"):
            province = line[1:].split(",", 1)[0]
            assert owner.setdefault(province, p) == p
    all_lines = sorted(line.strip() for p in parts for line in open(p, encoding="utf-8"))
    assert all_lines == ["(P1,(C1,3))", "(P1,(C2,1))", "(P2,(C1,2))"]


def test_per_province_files_sorted(spark, scratch):
    out = f"{scratch}/provinces"
    files.write_per_province(_counts(spark), out)
    parts = _part_files(out, ".txt")
    contents = sorted([line.strip() for line in open(p, encoding="utf-8")] for p in parts)
    assert contents == [["((P1,C2),1)", "((P1,C1),3)"], ["((P2,C1),2)"]]


def test_raw_per_province_export_one_file_per_province(spark, sf001, scratch):
    out = f"{scratch}/raw_provinces"
    rows = ingest.city_counts_by_province_files(spark, sf001, out=out)
    parts = _part_files(out, ".txt")
    provinces = {r.provincename for r in rows.select("provincename").distinct().collect()}
    assert len(parts) == len(provinces)
    for p in parts:
        counts = [int(line.rstrip("\n").rsplit(",", 1)[1][:-1]) for line in open(p, encoding="utf-8")]
        assert counts == sorted(counts)


def test_raw_export_has_one_bucket_per_province(spark, sf001, scratch):
    out = f"{scratch}/raw_buckets"
    rows = ingest.city_counts_hash_buckets(spark, sf001, out=out)
    provinces = rows.select("provincename").distinct().count()
    parts = [{line[1:].split(",", 1)[0] for line in open(p, encoding="utf-8")} for p in _part_files(out)]
    assert len(parts) == provinces and all(len(p) == 1 for p in parts)


def test_busiest_cities_come_first_in_the_json_file(spark, sf001, scratch):
    regional.sort_distribution_json(spark, sf001, out=f"{scratch}/cities")
    (part,) = _part_files(f"{scratch}/cities")
    counts = [json.loads(x)["pccount"] for x in open(part, encoding="utf-8")]
    assert counts == sorted(counts, reverse=True)


def test_unfinished_store_version_is_ignored(spark, scratch):
    root = f"{scratch}/store"
    store = spark.createDataFrame([("a1", "One")], "appid string, appname string")
    kv_store.write_version(kv_store.initial_snapshot(store), root, 0)
    spark.range(1).write.parquet(f"{root}/unfinished")
    os.rename(f"{root}/unfinished", f"{root}/version=1")
    os.remove(f"{root}/version=1/_SUCCESS")
    assert kv_store.latest_version(spark, root) == 0


def test_second_dictionary_keeps_the_ids_of_the_first(spark, scratch):
    root, lines = f"{scratch}/store", "line_no long, line string"
    spark.createDataFrame([], "appid string, appname string").write.parquet(f"{scratch}/one/app_store.parquet")
    spark.createDataFrame([(1, "a1:One"), (9, "a2:Two")], lines).write.parquet(f"{scratch}/one/app_dict_lines.parquet")
    spark.createDataFrame([(1, "a2:New")], lines).write.parquet(f"{scratch}/two/app_dict_lines.parquet")
    apps.app_dict_to_store(spark, f"{scratch}/one", root)
    store = apps.app_dict_to_store(spark, f"{scratch}/two", root)
    assert {tuple(r) for r in store.collect()} == {("a1", "One"), ("a2", "New")}


def test_store_upsert_versions(spark, scratch):
    root = f"{scratch}/store"
    store = spark.createDataFrame([("a1", "Old"), ("a2", "Keep"), ("a3", "X")], "appid string, appname string")
    kv_store.write_version(kv_store.initial_snapshot(store), root, 0)
    updates = spark.createDataFrame([("a1", "New", 5), ("a4", "Add", 6), ("a3", "", 7)], "appid string, appname string, line_no long")
    v = kv_store.upsert(spark, root, 0, updates)
    assert v == 1 and kv_store.latest_version(spark, root) == 1
    got = dict(tuple(r) for r in kv_store.read_store(spark, root).collect())
    assert got == {"a1": "New", "a2": "Keep", "a3": "", "a4": "Add"}
    older = spark.createDataFrame([("a1", "Older", 2)], "appid string, appname string, line_no long")
    kv_store.upsert(spark, root, 1, older)
    assert dict(tuple(r) for r in kv_store.read_store(spark, root).collect())["a1"] == "New"
    assert dict(tuple(r) for r in kv_store.read_store(spark, root, 0).collect())["a1"] == "Old"


def test_store_upsert_on_table_keeps_ids_unique(spark, sf001, scratch):
    store = apps.app_dict_to_store(spark, sf001, root=f"{scratch}/kv")
    assert store.count() == store.select("appid").distinct().count()


def test_client_sink_pushes_every_row(spark, scratch):
    target = f"{scratch}/client"
    os.makedirs(target)

    class FileClient:
        """Stand-in for an external store: appends SET lines to a file per partition."""

        def __init__(self):
            self.f = open(f"{target}/{os.getpid()}-{id(self)}.txt", "a", encoding="utf-8")

        def set(self, key, value):
            self.f.write(f"SET {key} {value}\n")

        def close(self):
            self.f.close()

    rows = spark.createDataFrame([("a1", "x"), ("a2", "y")], "appid string, appname string")
    kv_store.apply_to_client(rows, FileClient)
    lines = sorted(x.strip() for p in glob.glob(f"{target}/*.txt") for x in open(p, encoding="utf-8"))
    assert lines == ["SET a1 x", "SET a2 y"]


def test_report_line_format(spark):
    df = spark.createDataFrame([("P", "C", 1, 2.5)], "provincename string, cityname string, n long, s double")
    assert report_lines(df, ["provincename", "cityname"], ["n", "s"]).first().value == "((P,C),List(1, 2.5))"
    assert report_lines(df, ["provincename"], ["n"]).first().value == "(P,List(1))"


def test_profile_text_sink(spark, sf0001, scratch):
    from adpulse.plans import tags

    out = f"{scratch}/profiles"
    prof = tags.user_tag_profiles_text(spark, sf0001, out=out)
    lines = [x for p in _part_files(f"{out}/lines", ".txt") for x in open(p, encoding="utf-8")]
    assert len(lines) == prof.select("user_key").distinct().count()
    assert all(x.startswith("(") and ",List((" in x and x.rstrip("\n").endswith("))") for x in lines)


def test_database_jobs_only_write_when_configured(spark, sf0001):
    from adpulse.sinks.jdbc import connection_from_session, overwrite_if_configured

    assert connection_from_session(spark) == (None, {})
    counts = regional.count_by_city(spark, sf0001)
    assert overwrite_if_configured(counts, "log") is counts


def test_database_gets_the_returned_rows_from_one_computation(spark, sf0001, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from adpulse.config import JDBC_URL_CONF

    written = {}

    def stand_in(writer, url, table, mode=None, properties=None):  # in place of a database
        written[url, table] = writer._df

    monkeypatch.setattr(DataFrameWriter, "jdbc", stand_in)
    spark.conf.set(JDBC_URL_CONF, "jdbc:none")
    try:
        returned = regional.city_counts_to_database(spark, sf0001)
    finally:
        spark.conf.unset(JDBC_URL_CONF)
    assert list(written) == [("jdbc:none", "log")]
    assert rows_of_report(written["jdbc:none", "log"]) == rows_of_report(returned) != []
    assert not any("ad_events" in path for path in returned.inputFiles())


def test_printed_report_is_returned_whole(spark, sf0001):
    from adpulse.plans import kpi

    printed = kpi.region_kpi_branch_report(spark, sf0001, show=True)
    assert rows_of_report(printed) == rows_of_report(kpi.region_kpi_branch_report(spark, sf0001, show=False))


def rows_of_report(df):
    from helpers import rows_of

    return rows_of(df)
