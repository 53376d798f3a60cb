"""KPI reports over the typed event table, by region and by other dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.kpi import COUNT_METRICS
from adpulse.functions.tags import carrier_code, network_code, os_code
from adpulse.operators.counts import REGION_KEYS
from adpulse.operators.kpi_reports import event_kpi_flags as kpi_flags
from adpulse.operators.kpi_reports import kpi_report, kpi_totals
from adpulse.plans.sql_parts import KPI_BRANCH_FLAGS, KPI_BRANCH_RULES, KPI_SQL_RULES
from adpulse.schema import AD_EVENTS
from adpulse.sinks.console import print_report
from adpulse.sinks.jdbc import overwrite_if_configured
from adpulse.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_EVENTS)


def _region(spark: SparkSession, data_dir: str, metrics: tuple[str, ...]) -> DataFrame:
    return kpi_report(_events(spark, data_dir), list(REGION_KEYS), "sql", metrics)


def kpi_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid and ad requests per province and city."""
    return _region(spark, data_dir, ("raw_requests", "valid_requests", "ad_requests"))


def kpi_bidding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids taken part in and bids won per province and city."""
    return _region(spark, data_dir, ("bids", "wins"))


def kpi_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective impressions and clicks per province and city."""
    return _region(spark, data_dir, ("impressions", "clicks"))


def kpi_billed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed (media) impressions and clicks per province and city."""
    return _region(spark, data_dir, ("billed_impressions", "billed_clicks"))


def kpi_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and cost per province and city."""
    return _region(spark, data_dir, ("spend", "cost"))


def region_kpi_report(spark: SparkSession, data_dir: str, rules: str = "sql") -> DataFrame:
    """All eleven KPIs per province and city: one scan, one shuffle."""
    return kpi_report(_events(spark, data_dir), list(REGION_KEYS), rules)


REGION_KPI_SQL = f"SELECT provincename, cityname, {KPI_SQL_RULES}\nFROM ad_events GROUP BY provincename, cityname"


def region_kpi_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional KPI report, replacing database table ``dimlog`` when a database is configured."""
    return overwrite_if_configured(region_kpi_report(spark, data_dir), "dimlog")


def region_kpi_branch_report(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """The regional report under the per-event branch rules, printed one line per region."""
    report = region_kpi_report(spark, data_dir, rules="branch")
    if show:
        report = print_report(report, list(REGION_KEYS), list(COUNT_METRICS) + ["spend", "cost"])
    return report


REGION_KPI_BRANCH_SQL = (
    f"SELECT provincename, cityname,\n  {KPI_BRANCH_RULES}\nFROM ad_events GROUP BY provincename, cityname"
)


def kpi_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs over the whole table, one row, for reconciliation."""
    return kpi_totals(_events(spark, data_dir))


KPI_GRAND_TOTALS_SQL = f"SELECT {KPI_SQL_RULES}\nFROM ad_events"


def kpi_grand_totals_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs over the whole table under the per-event branch rules, one row."""
    return kpi_totals(_events(spark, data_dir), rules="branch")


KPI_GRAND_TOTALS_BRANCH_SQL = f"SELECT\n  {KPI_BRANCH_RULES}\nFROM ad_events"


def event_kpi_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event contributions under the branch rules; summing per region gives the branch report."""
    return kpi_flags(_events(spark, data_dir), rules="branch")


EVENT_KPI_FLAGS_SQL = f"SELECT sessionid,\n  {KPI_BRANCH_FLAGS}\nFROM ad_events"


def channel_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs per ad platform channel."""
    return kpi_report(_events(spark, data_dir), ["adplatformproviderid"])


CHANNEL_KPI_SQL = f"SELECT adplatformproviderid, {KPI_SQL_RULES}\nFROM ad_events GROUP BY adplatformproviderid"


def os_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs per operating-system tag code."""
    return kpi_report(_events(spark, data_dir), [os_code().alias("os_code")])


OS_KPI_SQL = (
    "SELECT os_code, "
    + KPI_SQL_RULES
    + "\nFROM (SELECT *, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'"
    " ELSE 'D00010004' END AS os_code FROM ad_events) GROUP BY os_code"
)


def network_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs per network-type tag code."""
    return kpi_report(_events(spark, data_dir), [network_code().alias("network_code")])


NETWORK_KPI_SQL = (
    "SELECT network_code, "
    + KPI_SQL_RULES
    + "\nFROM (SELECT *, CASE WHEN networkmannername = 'WIFI' THEN 'D00020001' WHEN networkmannername = '4G'"
    " THEN 'D00020002' WHEN networkmannername = '3G' THEN 'D00020003' WHEN networkmannername = '2G'"
    " THEN 'D00020004' ELSE 'D00020005' END AS network_code FROM ad_events) GROUP BY network_code"
)


def carrier_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs per mobile carrier tag code."""
    return kpi_report(_events(spark, data_dir), [carrier_code().alias("carrier_code")])


CARRIER_KPI_SQL = (
    "SELECT carrier_code, "
    + KPI_SQL_RULES
    + "\nFROM (SELECT *, CASE WHEN ispname = '移动' THEN 'D00030001' WHEN ispname = '联通' THEN 'D00030002'"
    " WHEN ispname = '电信' THEN 'D00030003' ELSE 'D00030004' END AS carrier_code FROM ad_events)"
    " GROUP BY carrier_code"
)


def ad_slot_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs per ad slot type."""
    return kpi_report(_events(spark, data_dir), ["adspacetype"])


AD_SLOT_KPI_SQL = f"SELECT adspacetype, {KPI_SQL_RULES}\nFROM ad_events GROUP BY adspacetype"


def request_day() -> Column:
    """The calendar day that the first ten characters of requestdate name; null if they name none."""
    text = F.substring("requestdate", 1, 10)
    written = text.rlike(r"\A[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z")
    return F.when(written, F.translate(text, "/", "-").try_cast("date"))


def daily_region_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPIs per request day, province and city; late events count on their own day."""
    return kpi_report(_events(spark, data_dir), [request_day().alias("request_day"), *REGION_KEYS])


DAILY_REGION_KPI_SQL = (
    "SELECT CASE WHEN regexp_full_match(requestdate[:10], '[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}')"
    " THEN try_cast(replace(requestdate[:10], '/', '-') AS DATE) END AS request_day, provincename, cityname, "
    + KPI_SQL_RULES
    + "\nFROM ad_events GROUP BY 1, 2, 3"
)


def metric_subset_sql(keys: str, metrics: tuple[str, ...]) -> str:
    """DuckDB: the regional report restricted to some metrics."""
    return f"SELECT {keys}, {', '.join(metrics)} FROM ({REGION_KPI_SQL})"


KPI_REQUESTS_SQL = metric_subset_sql("provincename, cityname", ("raw_requests", "valid_requests", "ad_requests"))
KPI_BIDDING_SQL = metric_subset_sql("provincename, cityname", ("bids", "wins"))
KPI_DELIVERY_SQL = metric_subset_sql("provincename, cityname", ("impressions", "clicks"))
KPI_BILLED_DELIVERY_SQL = metric_subset_sql("provincename, cityname", ("billed_impressions", "billed_clicks"))
KPI_MONEY_SQL = metric_subset_sql("provincename, cityname", ("spend", "cost"))

