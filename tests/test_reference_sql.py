"""Every job with a stateable result against its DuckDB reference SQL, on two data folders."""

import pytest

from adpulse.plans import apps, audience, campaigns, geo, ingest, journeys, kpi, regional, tags
from helpers import assert_same_rows, duck

CASES = {
    "count_by_province": (regional.count_by_province, regional.COUNT_BY_PROVINCE_SQL),
    "count_by_city": (regional.count_by_city, regional.COUNT_BY_CITY_SQL),
    "count_distinct_provinces": (regional.count_distinct_provinces, regional.COUNT_DISTINCT_PROVINCES_SQL),
    "kpi_requests": (kpi.kpi_requests, kpi.KPI_REQUESTS_SQL),
    "kpi_bidding": (kpi.kpi_bidding, kpi.KPI_BIDDING_SQL),
    "kpi_delivery": (kpi.kpi_delivery, kpi.KPI_DELIVERY_SQL),
    "kpi_billed_delivery": (kpi.kpi_billed_delivery, kpi.KPI_BILLED_DELIVERY_SQL),
    "kpi_money": (kpi.kpi_money, kpi.KPI_MONEY_SQL),
    "region_kpi": (kpi.region_kpi_to_database, kpi.REGION_KPI_SQL),
    "region_kpi_branch": (
        lambda s, d: kpi.region_kpi_branch_report(s, d, show=False),
        kpi.REGION_KPI_BRANCH_SQL,
    ),
    "kpi_grand_totals": (kpi.kpi_grand_totals, kpi.KPI_GRAND_TOTALS_SQL),
    "event_kpi_flags": (kpi.event_kpi_flags, kpi.EVENT_KPI_FLAGS_SQL),
    "scan_raw_log": (ingest.scan_raw_log, ingest.SCAN_RAW_LOG_SQL),
    "profile_tag_map": (tags.profile_tag_map, tags.PROFILE_TAG_MAP_SQL),
    "kpi_grand_totals_branch": (kpi.kpi_grand_totals_branch, kpi.KPI_GRAND_TOTALS_BRANCH_SQL),
    "channel_kpi": (kpi.channel_kpi_report, kpi.CHANNEL_KPI_SQL),
    "os_kpi": (kpi.os_kpi_report, kpi.OS_KPI_SQL),
    "network_kpi": (kpi.network_kpi_report, kpi.NETWORK_KPI_SQL),
    "carrier_kpi": (kpi.carrier_kpi_report, kpi.CARRIER_KPI_SQL),
    "ad_slot_kpi": (kpi.ad_slot_kpi_report, kpi.AD_SLOT_KPI_SQL),
    "click_attribution": (journeys.click_attribution, journeys.CLICK_ATTRIBUTION_SQL),
    "device_sessions": (journeys.device_sessions, journeys.DEVICE_SESSIONS_SQL),
    "order_budget_pacing": (campaigns.order_budget_pacing, campaigns.ORDER_BUDGET_PACING_SQL),
    "click_audit": (audience.click_audit_report, audience.CLICK_AUDIT_SQL),
    "daily_region_kpi": (kpi.daily_region_kpi, kpi.DAILY_REGION_KPI_SQL),
    "keyword_app_affinity": (audience.keyword_app_affinity, audience.KEYWORD_APP_AFFINITY_SQL),
    "order_reach_frequency": (audience.order_reach_frequency, audience.ORDER_REACH_FREQUENCY_SQL),
    "shared_identifiers": (audience.shared_identifiers, audience.SHARED_IDENTIFIERS_SQL),
    "sort_distribution_json": (regional.sort_distribution_json, regional.COUNT_BY_CITY_SQL),
    "raw_city_counts": (ingest.raw_city_counts, ingest.RAW_CITY_COUNTS_SQL),
    "typed_events": (lambda s, d: ingest.log_to_parquet(s, d), ingest.TYPED_EVENTS_SQL),
    "rejected_lines": (ingest.rejected_lines, ingest.REJECTED_LINES_SQL),
    "scan_app_dict": (apps.scan_app_dict, apps.SCAN_APP_DICT_SQL),
    "dict_last_wins": (apps.dict_last_wins, apps.DICT_LAST_WINS_SQL),
    "scan_stopwords": (apps.scan_stopwords, apps.SCAN_STOPWORDS_SQL),
    "app_name_fill": (apps.app_name_fill, apps.APP_NAME_FILL_SQL),
    "app_name_fill_store": (apps.app_name_fill_store, apps.APP_NAME_FILL_STORE_SQL),
    "app_funnel": (lambda s, d: apps.app_funnel_report(s, d, show=False), apps.APP_FUNNEL_SQL),
    "app_funnel_branch": (lambda s, d: apps.app_funnel_branch_report(s, d, show=False), apps.APP_FUNNEL_BRANCH_SQL),
    "app_funnel_store": (lambda s, d: apps.app_funnel_store_report(s, d, show=False), apps.APP_FUNNEL_STORE_SQL),
    "app_kpi": (apps.app_kpi_report, apps.APP_KPI_SQL),
    "dictionary_coverage": (apps.dictionary_coverage, apps.DICTIONARY_COVERAGE_SQL),
    "app_dict_to_store": (apps.app_dict_to_store, apps.APP_DICT_TO_STORE_SQL),
    "unresolved_coordinates": (geo.unresolved_coordinates, geo.UNRESOLVED_COORDINATES_SQL),
    "user_key": (tags.user_key, tags.USER_KEY_SQL),
    "tag_ad_slot_type": (tags.tag_ad_slot_type, tags.TAG_AD_SLOT_TYPE_SQL),
    "tag_ad_slot_name": (tags.tag_ad_slot_name, tags.TAG_AD_SLOT_NAME_SQL),
    "tag_channel": (tags.tag_channel, tags.TAG_CHANNEL_SQL),
    "tag_region": (tags.tag_region, tags.TAG_REGION_SQL),
    "tag_os": (tags.tag_os, tags.TAG_OS_SQL),
    "tag_network": (tags.tag_network, tags.TAG_NETWORK_SQL),
    "tag_carrier": (tags.tag_carrier, tags.TAG_CARRIER_SQL),
    "tag_app": (tags.tag_app, tags.TAG_APP_SQL),
    "tag_keywords": (tags.tag_keywords, tags.TAG_KEYWORDS_SQL),
    "device_ids": (tags.device_ids, tags.DEVICE_IDS_SQL),
    "event_tags": (tags.event_tags, tags.EVENT_TAGS_SQL),
    "user_tag_profiles": (tags.user_tag_profiles, tags.USER_TAG_PROFILES_SQL),
    "tag_user_counts": (tags.tag_user_counts, tags.TAG_USER_COUNTS_SQL),
    "district_table": (geo.district_table, geo.DISTRICT_TABLE_SQL),
    "join_district": (geo.join_district, geo.JOIN_DISTRICT_SQL),
    "tag_district": (geo.tag_district, geo.TAG_DISTRICT_SQL),
    "district_kpi": (geo.district_kpi_report, geo.DISTRICT_KPI_SQL),
    "profiles_with_districts": (geo.user_tag_profiles_with_districts, geo.USER_TAG_PROFILES_WITH_DISTRICTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
