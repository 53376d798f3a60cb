"""Command line: run one job over a data folder and store its result.

    python -m adpulse region_kpi_report /data/ads --out /reports/region_kpi
    spark-submit --py-files adpulse.zip adpulse/cli.py user_tag_profiles /data/ads --out /reports/profiles --format json

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory,
``spark.checkpoint.dir`` and the ``spark.adpulse.*`` settings are taken from the
submit command or the cluster defaults.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans import apps, audience, campaigns, geo, identities, ingest, journeys, kpi, regional, sql_reports, tags
from adpulse.streaming import clicks
from adpulse.streaming import jobs as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "log_to_parquet": ingest.log_to_parquet,
    "log_text_to_parquet": ingest.log_text_to_parquet,
    "scan_raw_log": ingest.scan_raw_log,
    "rejected_lines": ingest.rejected_lines,
    "raw_city_counts": ingest.raw_city_counts,
    "city_counts_by_province_files": ingest.city_counts_by_province_files,
    "city_counts_hash_buckets": ingest.city_counts_hash_buckets,
    "count_by_province": regional.count_by_province,
    "count_by_city": regional.count_by_city,
    "count_distinct_provinces": regional.count_distinct_provinces,
    "sort_cities_in_province": regional.sort_cities_in_province,
    "sort_distribution": regional.sort_distribution,
    "province_counts_json": regional.province_counts_json,
    "city_counts_json": regional.city_counts_json,
    "sort_distribution_json": regional.sort_distribution_json,
    "city_counts_to_database": regional.city_counts_to_database,
    "region_kpi_report": kpi.region_kpi_report,
    "region_kpi_to_database": kpi.region_kpi_to_database,
    "region_kpi_branch_report": kpi.region_kpi_branch_report,
    "daily_region_kpi": kpi.daily_region_kpi,
    "click_audit_report": audience.click_audit_report,
    "order_reach_frequency": audience.order_reach_frequency,
    "shared_identifiers": audience.shared_identifiers,
    "keyword_app_affinity": audience.keyword_app_affinity,
    "keyword_bundles": audience.keyword_bundles,
    "click_attribution": journeys.click_attribution,
    "device_sessions": journeys.device_sessions,
    "order_budget_pacing": campaigns.order_budget_pacing,
    "order_reach_to_date": campaigns.order_reach_to_date,
    "win_price_percentiles": campaigns.win_price_percentiles,
    "identity_daily_update": identities.identity_daily_update,
    "kpi_grand_totals": kpi.kpi_grand_totals,
    "kpi_grand_totals_branch": kpi.kpi_grand_totals_branch,
    "event_kpi_flags": kpi.event_kpi_flags,
    "channel_kpi_report": kpi.channel_kpi_report,
    "os_kpi_report": kpi.os_kpi_report,
    "network_kpi_report": kpi.network_kpi_report,
    "carrier_kpi_report": kpi.carrier_kpi_report,
    "ad_slot_kpi_report": kpi.ad_slot_kpi_report,
    "sql_over_log": sql_reports.sql_over_log,
    "scan_app_dict": apps.scan_app_dict,
    "dict_last_wins": apps.dict_last_wins,
    "scan_stopwords": apps.scan_stopwords,
    "app_name_fill": apps.app_name_fill,
    "app_name_fill_store": apps.app_name_fill_store,
    "app_funnel_report": apps.app_funnel_report,
    "app_funnel_branch_report": apps.app_funnel_branch_report,
    "app_funnel_store_report": apps.app_funnel_store_report,
    "app_kpi_report": apps.app_kpi_report,
    "dictionary_coverage": apps.dictionary_coverage,
    "app_dict_to_store": apps.app_dict_to_store,
    "device_ids": tags.device_ids,
    "user_key": tags.user_key,
    "event_tags": tags.event_tags,
    "user_tag_profiles": tags.user_tag_profiles,
    "user_tag_profiles_text": tags.user_tag_profiles_text,
    "profile_tag_map": tags.profile_tag_map,
    "tag_user_counts": tags.tag_user_counts,
    "identity_components": tags.identity_components,
    "unified_user_profiles": tags.unified_user_profiles,
    "district_table": geo.district_table,
    "join_district": geo.join_district,
    "unresolved_coordinates": geo.unresolved_coordinates,
    "district_kpi_report": geo.district_kpi_report,
    "user_tag_profiles_with_districts": geo.user_tag_profiles_with_districts,
    "stream_region_kpi": streaming.stream_region_kpi,
    "stream_city_counts": streaming.stream_city_counts,
    "stream_user_tag_profiles": streaming.stream_user_tag_profiles,
    "stream_app_dict_to_store": streaming.stream_app_dict_to_store,
    "stream_click_matching": clicks.stream_click_matching,
    "stream_click_bursts": clicks.stream_click_bursts,
}


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="adpulse", description="Run one ad-log job over a data folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet; for log_text_to_parquet, the log files")
    parser.add_argument("--out", help="where to store the result; jobs with a file format of their own write it here")
    parser.add_argument("--root", help="folder in which a stream or a stored table goes on from its last run")
    parser.add_argument("--format", choices=["parquet", "json", "orc"], help="default: parquet")
    parser.add_argument("--mode", choices=["errorifexists", "overwrite", "append", "ignore"], help="default: errorifexists")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is omitted")
    args = parser.parse_args(argv)
    takes = inspect.signature(JOBS[args.job]).parameters
    if "out" in takes and (args.format or args.mode):
        parser.error(f"{args.job} writes files of its own kind: --format and --mode don't apply")
    if args.root and "root" not in takes:
        parser.error(f"{args.job} keeps nothing between runs: --root doesn't apply")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"adpulse-{args.job}").getOrCreate()
    job = JOBS[args.job]
    if args.out and "out" in inspect.signature(job).parameters:
        job(spark, args.data_dir, out=args.out)
        return
    result = job(spark, args.data_dir, root=args.root) if args.root else job(spark, args.data_dir)
    if args.out:
        result.write.mode(args.mode or "errorifexists").format(args.format or "parquet").save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
