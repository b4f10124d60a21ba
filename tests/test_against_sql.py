"""Every job against its plain-SQL statement, run by DuckDB over the same stored tables."""

from __future__ import annotations

import pytest

from adtrail.plans import audiences, geo, identity, ingest, profiles, reports, tagging
from tests.helpers import compare, duck, tables_dir

# (job, SQL stating its result, whether row order is part of the result)
CASES = [
    (geo.with_geo_cell, geo.WITH_GEO_CELL_SQL, False),
    (geo.extract_business_areas, geo.EXTRACT_BUSINESS_AREAS_SQL, False),
    (geo.unresolved_cells, geo.UNRESOLVED_CELLS_SQL, False),
    (geo.with_business_areas, geo.WITH_BUSINESS_AREAS_SQL, False),
    (geo.refresh_geo_cells, geo.REFRESH_GEO_CELLS_SQL, False),
    (geo.events_by_geo_cell, geo.EVENTS_BY_GEO_CELL_SQL, False),
    (identity.identity_vertices, identity.IDENTITY_VERTICES_SQL, False),
    (identity.identity_edges, identity.IDENTITY_EDGES_SQL, False),
    (identity.connected_components, identity.CONNECTED_COMPONENTS_SQL, False),
    (identity.attach_component, identity.ATTACH_COMPONENT_SQL, False),
    (identity.identity_component_sizes, identity.IDENTITY_COMPONENT_SIZES_SQL, False),
    (identity.with_primary_id, identity.WITH_PRIMARY_ID_SQL, False),
    (identity.with_all_ids, identity.WITH_ALL_IDS_SQL, False),
    (profiles.unified_profiles, profiles.UNIFIED_PROFILES_SQL, False),
    (identity.shared_device_ids, identity.SHARED_DEVICE_IDS_SQL, False),
    (profiles.lifetime_profiles, profiles.LIFETIME_PROFILES_SQL, False),
    (audiences.campaign_reach_frequency, audiences.CAMPAIGN_REACH_FREQUENCY_SQL, False),
    (audiences.lookalike_audience, audiences.LOOKALIKE_AUDIENCE_SQL, False),
    (reports.app_report_by_day, reports.APP_REPORT_BY_DAY_SQL, False),
    (profiles.device_profiles, profiles.DEVICE_PROFILES_SQL, False),
    (profiles.audience_by_tag, profiles.AUDIENCE_BY_TAG_SQL, False),
    (profiles.approx_audience_by_tag, profiles.APPROX_AUDIENCE_BY_TAG_SQL, False),
    (profiles.read_profile_history, profiles.READ_PROFILE_HISTORY_SQL, False),
    (profiles.preview_profile_store, profiles.profile_history_merge_sql(), False),
    (ingest.read_raw_log, ingest.READ_RAW_LOG_SQL, False),
    (ingest.drop_short_records, ingest.DROP_SHORT_RECORDS_SQL, False),
    (ingest.ingest_rejected_lines, ingest.INGEST_REJECTED_LINES_SQL, False),
    (ingest.ingest_log_to_parquet, ingest.INGEST_LOG_TO_PARQUET_SQL, False),
    (ingest.read_app_dict, ingest.READ_APP_DICT_SQL, False),
    (ingest.read_stopwords, ingest.READ_STOPWORDS_SQL, False),
    (ingest.app_dict_conflicts, ingest.APP_DICT_CONFLICTS_SQL, False),
    (ingest.repeated_log_rows, ingest.REPEATED_LOG_ROWS_SQL, False),
    (reports.upsert_app_lookup, reports.UPSERT_APP_LOOKUP_SQL, False),
    (reports.fill_app_name, reports.FILL_APP_NAME_SQL, False),
    (reports.fill_app_name_from_lookup, reports.FILL_APP_NAME_FROM_LOOKUP_SQL, False),
    (reports.city_counts_to_json, reports.CITY_COUNTS_SORTED_SQL, True),
    (reports.city_counts_to_partitioned_json, reports.CITY_COUNTS_SQL, False),
    (reports.region_report, reports.REGION_REPORT_SQL, False),
    (reports.region_report_exclusive, reports.REGION_REPORT_EXCLUSIVE_SQL, False),
    (reports.app_report, reports.APP_REPORT_SQL, False),
    (reports.app_report_from_lookup, reports.APP_REPORT_FROM_LOOKUP_SQL, False),
    (reports.channel_report, reports.CHANNEL_REPORT_SQL, False),
    (reports.carrier_report, reports.CARRIER_REPORT_SQL, False),
    (reports.request_measures, reports.REQUEST_MEASURES_SQL, False),
    (reports.auction_measures, reports.AUCTION_MEASURES_SQL, False),
    (reports.delivery_measures, reports.DELIVERY_MEASURES_SQL, False),
    (reports.kpi_report_by_day, reports.KPI_REPORT_BY_DAY_SQL, False),
    (reports.kpi_report_by_keys, reports.KPI_REPORT_BY_KEYS_SQL, False),
    (reports.city_row_counts, reports.CITY_ROW_COUNTS_SQL, False),
    (reports.city_counts, reports.CITY_COUNTS_SQL, False),
    (reports.city_counts_sorted, reports.CITY_COUNTS_SORTED_SQL, True),
    (reports.region_report_preview, reports.REGION_REPORT_PREVIEW_SQL, True),
    (tagging.top_keyword_tags, tagging.TOP_KEYWORD_TAGS_SQL, True),
    (tagging.tag_ad_slot, tagging.TAG_AD_SLOT_SQL, False),
    (tagging.tag_app, tagging.TAG_APP_SQL, False),
    (tagging.tag_channel, tagging.TAG_CHANNEL_SQL, False),
    (tagging.tag_os, tagging.TAG_OS_SQL, False),
    (tagging.tag_network, tagging.TAG_NETWORK_SQL, False),
    (tagging.tag_carrier, tagging.TAG_CARRIER_SQL, False),
    (tagging.tag_keywords, tagging.TAG_KEYWORDS_SQL, False),
    (tagging.tag_region, tagging.TAG_REGION_SQL, False),
    (tagging.tag_business_area, tagging.TAG_BUSINESS_AREA_SQL, False),
    (tagging.tag_events, tagging.TAG_EVENTS_SQL, False),
]

# The smallest scale, and the copy with nulls, repeated rows and repeated keys.
SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    path = tables_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql, ordered):
    path, con = tables
    diff = compare(job(spark, path), con, sql, ordered=ordered)
    assert diff is None, diff
