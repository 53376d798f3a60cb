"""App dictionary, key-value store and the reports keyed by app name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.config import new_run_dir
from adpulse.functions.kpi import REQUEST_METRICS
from adpulse.operators import app_names
from adpulse.plans.sql_parts import DICTIONARY_SQL, KPI_SQL_RULES, RAW_FIELDS_SQL, int_field_sql
from adpulse.schema import AD_EVENTS, AD_LOG_LINES, APP_DICT_LINES, APP_STORE, STOP_WORDS
from adpulse.sinks import kv_store
from adpulse.sinks.console import print_report
from adpulse.sources import app_dict, raw_log
from adpulse.sources.stop_words import scan_stop_words as distinct_stop_words
from adpulse.sources.tables import read_table


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective app dictionary (appid, appname) of a data folder."""
    return app_dict.app_dictionary(read_table(spark, data_dir, APP_DICT_LINES))


def scan_app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary line with a colon, parsed into line_no, appid and appname."""
    return app_dict.scan_app_dict(read_table(spark, data_dir, APP_DICT_LINES))


SCAN_APP_DICT_SQL = (
    "SELECT line_no, split_part(line, ':', 1) AS appid, split_part(line, ':', 2) AS appname"
    " FROM app_dict_lines WHERE contains(line, ':')"
)


def dict_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id, the last dictionary line winning."""
    return dictionary(spark, data_dir)


DICT_LAST_WINS_SQL = DICTIONARY_SQL


def scan_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword stop list as a set of exact words."""
    return distinct_stop_words(read_table(spark, data_dir, STOP_WORDS))


SCAN_STOPWORDS_SQL = "SELECT DISTINCT word FROM stop_words"


def _event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_EVENTS).select("sessionid", "appid", "appname")


def app_name_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with blank app names filled from the dictionary (不知道 on a miss)."""
    filled = app_names.fill_app_names(_event_names(spark, data_dir), dictionary(spark, data_dir))
    return filled.select("sessionid", "appid", "appname_filled")


APP_NAME_FILL_SQL = f"""
SELECT e.sessionid, e.appid,
  CASE WHEN coalesce(e.appname, '') IN ('', ' ') THEN coalesce(d.appname, '不知道') ELSE e.appname END AS appname_filled
FROM ad_events e LEFT JOIN ({DICTIONARY_SQL}) d
  ON d.appid = e.appid AND coalesce(e.appname, '') IN ('', ' ')"""


def app_name_fill_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with blank app names filled from the key-value store snapshot (不确定 on a miss)."""
    store = read_table(spark, data_dir, APP_STORE)
    filled = app_names.fill_app_names(_event_names(spark, data_dir), store, app_names.STORE_FILL)
    return filled.select("sessionid", "appid", "appname_filled")


APP_NAME_FILL_STORE_SQL = """
SELECT e.sessionid, e.appid,
  CASE WHEN coalesce(e.appname, '') IN ('', ' ') THEN coalesce(nullif(s.appname, ''), '不确定') ELSE e.appname END
    AS appname_filled
FROM ad_events e LEFT JOIN app_store s ON s.appid = e.appid AND coalesce(e.appname, '') IN ('', ' ')"""


def _raw_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    keep = ["appid", "appname", "requestmode", "processnode"]
    return raw_log.typed_events(read_table(spark, data_dir, AD_LOG_LINES), keep=keep)


def _funnel(events: DataFrame, names: DataFrame, policy, rules: str, show: bool) -> DataFrame:
    report = app_names.app_kpi_report(events, names, policy, rules, REQUEST_METRICS)
    if show:
        report = print_report(report, ["appname"], list(REQUEST_METRICS))
    return report


def app_funnel_report(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Raw, valid and ad requests per app name from the raw log, blank names filled from the dictionary."""
    return _funnel(_raw_app_events(spark, data_dir), dictionary(spark, data_dir), app_names.DICTIONARY_FILL, "sql", show)


def app_funnel_branch_report(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """The app request funnel under the per-event branch rules."""
    return _funnel(
        _raw_app_events(spark, data_dir), dictionary(spark, data_dir), app_names.DICTIONARY_FILL, "branch", show
    )


def app_funnel_store_report(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Raw, valid and ad requests per app name, blank names filled from the key-value store."""
    store = read_table(spark, data_dir, APP_STORE)
    return _funnel(_raw_app_events(spark, data_dir), store, app_names.STORE_FILL, "sql", show)


_RAW_APP_EVENTS_SQL = (
    f"SELECT f[14] AS appid, f[15] AS appname, {int_field_sql('f[9]')} AS requestmode,"
    f" {int_field_sql('f[36]')} AS processnode FROM ({RAW_FIELDS_SQL})"
)

APP_FUNNEL_SQL = f"""
SELECT CASE WHEN e.appname IN ('', ' ') THEN coalesce(d.appname, '不知道') ELSE e.appname END AS appname,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests
FROM ({_RAW_APP_EVENTS_SQL}) e LEFT JOIN ({DICTIONARY_SQL}) d ON d.appid = e.appid
WHERE e.appid <> '' GROUP BY 1"""

APP_FUNNEL_BRANCH_SQL = f"""
SELECT CASE WHEN e.appname IN ('', ' ') THEN coalesce(d.appname, '不知道') ELSE e.appname END AS appname,
  CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(0 AS BIGINT) AS valid_requests,
  CAST(0 AS BIGINT) AS ad_requests
FROM ({_RAW_APP_EVENTS_SQL}) e LEFT JOIN ({DICTIONARY_SQL}) d ON d.appid = e.appid
WHERE e.appid <> '' GROUP BY 1"""

APP_FUNNEL_STORE_SQL = f"""
SELECT CASE WHEN e.appname IN ('', ' ') THEN coalesce(nullif(s.appname, ''), '不确定') ELSE e.appname END AS appname,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests
FROM ({_RAW_APP_EVENTS_SQL}) e LEFT JOIN app_store s ON s.appid = e.appid
WHERE e.appid <> '' GROUP BY 1"""


def app_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs per app name, blank names filled from the dictionary."""
    events = read_table(spark, data_dir, AD_EVENTS)
    return app_names.app_kpi_report(events, dictionary(spark, data_dir))


APP_KPI_SQL = f"""
SELECT CASE WHEN coalesce(e.appname, '') IN ('', ' ') THEN coalesce(d.appname, '不知道') ELSE e.appname END
    AS appname, {KPI_SQL_RULES}
FROM ad_events e LEFT JOIN ({DICTIONARY_SQL}) d ON d.appid = e.appid
WHERE e.appid <> '' GROUP BY 1"""


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids seen in events but missing from the dictionary, with event and blank-name counts."""
    events = read_table(spark, data_dir, AD_EVENTS)
    return app_names.dictionary_coverage(events, dictionary(spark, data_dir))


DICTIONARY_COVERAGE_SQL = f"""
SELECT appid, count(*) AS events,
  count(*) FILTER (WHERE coalesce(appname, '') IN ('', ' ')) AS blank_name_events
FROM ad_events WHERE appid <> '' AND appid NOT IN (SELECT appid FROM ({DICTIONARY_SQL}))
GROUP BY appid"""


def app_dict_to_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the dictionary into the key-value store; returns the new store version.

    A new ``root`` starts from the app_store table as version 0; an existing one goes on
    from its latest version. Every version is a complete Parquet snapshot; ids absent from
    the dictionary keep their stored value.
    """
    root = root or new_run_dir(spark, "app_store")
    if not kv_store.has_versions(spark, root):
        kv_store.write_version(kv_store.initial_snapshot(read_table(spark, data_dir, APP_STORE)), root, 0)
    updates = app_dict.dict_updates(app_dict.scan_app_dict(read_table(spark, data_dir, APP_DICT_LINES)))
    version = kv_store.upsert(spark, root, kv_store.latest_version(spark, root), updates, new_file=True)
    return kv_store.read_store(spark, root, version)


APP_DICT_TO_STORE_SQL = f"""
SELECT coalesce(d.appid, s.appid) AS appid, CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE s.appname END AS appname
FROM ({DICTIONARY_SQL}) d FULL OUTER JOIN app_store s ON s.appid = d.appid"""
