"""Each job against reference SQL run by DuckDB over the same tables.

Runs on the smallest generated folder and on the folder of odd rows
(NULLs, the three spellings of missing text, repeated rows and keys).
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tagloom import jobs
from tagloom.operators import evidence, relational
from tagloom.plans import exports, homes, lookups, monitoring
from tagloom.plans import residence_sql as rsql
from tagloom.plans import travel as travel_plan
from tagloom.plans import visits as visits_plan
from tests.conftest import data_dir
from tests.helpers import diff, duck_rows, spark_rows

CASES = {
    "own_segments": (jobs.own_segments, rsql.OWN_SEGMENTS_SQL),
    "ticketed_orders": (jobs.ticketed_orders, rsql.TICKETED_ORDERS_SQL),
    "phone_evidence": (jobs.phone_evidence, rsql.PHONE_EVIDENCE_SQL),
    "contact_phone_evidence": (jobs.contact_phone_evidence, rsql.CONTACT_PHONE_EVIDENCE_SQL),
    "fallback_phone_evidence": (jobs.fallback_phone_evidence, rsql.FALLBACK_PHONE_EVIDENCE_SQL),
    "profile_city_evidence": (jobs.profile_city_evidence, rsql.PROFILE_CITY_EVIDENCE_SQL),
    "birth_city_evidence": (jobs.birth_city_evidence, rsql.BIRTH_CITY_EVIDENCE_SQL),
    "travel_evidence": (jobs.travel_evidence, rsql.TRAVEL_EVIDENCE_SQL),
    "legacy_travel_evidence": (jobs.legacy_travel_evidence, rsql.LEGACY_TRAVEL_EVIDENCE_SQL),
    "ping_evidence": (jobs.ping_evidence, rsql.PING_EVIDENCE_SQL),
    "active_day_evidence": (jobs.active_day_evidence, rsql.ACTIVE_DAY_EVIDENCE_SQL),
    "distinct_city_days": (jobs.distinct_city_days, rsql.DISTINCT_CITY_DAYS_SQL),
    "invoice_address_share": (jobs.invoice_address_share, rsql.INVOICE_ADDRESS_SHARE_SQL),
    "invoice_evidence": (jobs.invoice_evidence, rsql.INVOICE_EVIDENCE_SQL),
    "invoice_evidence_fallback": (jobs.invoice_evidence_fallback, rsql.INVOICE_EVIDENCE_FALLBACK_SQL),
    "phone_travel_profile": (jobs.phone_travel_profile, rsql.PHONE_TRAVEL_PROFILE_SQL),
    "current_city_ranking": (jobs.current_city_ranking, rsql.CURRENT_CITY_RANKING_SQL),
    "resident_city_weekly": (jobs.resident_city_weekly, rsql.RESIDENT_CITY_WEEKLY_SQL),
    "travel_heavy_ranking": (jobs.travel_heavy_ranking, rsql.TRAVEL_HEAVY_RANKING_SQL),
    "draft_ranking_append": (jobs.draft_ranking_append, rsql.DRAFT_RANKING_APPEND_SQL),
    "user_signal_trace": (jobs.user_signal_trace, rsql.USER_SIGNAL_TRACE_SQL),
    "evidence_row_counts": (jobs.evidence_row_counts, rsql.EVIDENCE_ROW_COUNTS_SQL),
    "evidence_coverage": (jobs.evidence_coverage, rsql.EVIDENCE_COVERAGE_SQL),
    "resident_city_counts": (jobs.resident_city_counts, rsql.RESIDENT_CITY_COUNTS_SQL),
    "tier_by_resident_city": (jobs.tier_by_resident_city, rsql.TIER_BY_RESIDENT_CITY_SQL),
    "user_profile_tags": (jobs.user_profile_tags, rsql.USER_PROFILE_TAGS_SQL),
    "legacy_city_ranking": (jobs.legacy_city_ranking, rsql.LEGACY_CITY_RANKING_SQL),
    "legacy_city_ranking_fallback": (jobs.legacy_city_ranking_fallback, rsql.LEGACY_CITY_RANKING_FALLBACK_SQL),
    "legacy_resident_winners": (jobs.legacy_resident_winners, rsql.LEGACY_RESIDENT_WINNERS_SQL),
    "own_order_counts": (jobs.own_order_counts, travel_plan.OWN_ORDER_COUNTS_SQL),
    "own_order_details": (jobs.own_order_details, travel_plan.OWN_ORDER_DETAILS_SQL),
    "travel_frequency_tier": (jobs.travel_frequency_tier, travel_plan.TRAVEL_FREQUENCY_TIER_SQL),
    "travel_frequency_tier_36m": (jobs.travel_frequency_tier_36m, travel_plan.TRAVEL_FREQUENCY_TIER_36M_SQL),
    "travel_frequency_monthly": (jobs.travel_frequency_monthly, travel_plan.TRAVEL_FREQUENCY_TIER_SQL),
    "travel_tier_backfill": (jobs.travel_tier_backfill, travel_plan.TIER_BACKFILL_SQL),
    "segment_ownership_audit": (jobs.segment_ownership_audit, travel_plan.OWNERSHIP_AUDIT_SQL),
    "resident_city_history": (jobs.resident_city_history, rsql.CITY_HISTORY_SQL),
    "resident_city_backfill": (jobs.resident_city_backfill, homes.RESIDENT_BACKFILL_SQL),
    "destinations_by_home_city": (jobs.destinations_by_home_city, homes.DESTINATIONS_BY_HOME_SQL),
    "resident_city_accuracy": (jobs.resident_city_accuracy, homes.RESIDENT_ACCURACY_SQL),
    "phone_prefix_completion": (jobs.phone_prefix_completion, evidence.COMPLETED_PREFIXES_SQL),
    "feed_day_gaps": (jobs.feed_day_gaps, monitoring.FEED_DAY_GAPS_SQL),
    "abroad_legs_by_area": (jobs.abroad_legs_by_area, travel_plan.ABROAD_LEGS_BY_AREA_SQL),
    "collapse_repeats": (jobs.collapse_repeats, visits_plan.COLLAPSE_REPEATS_SQL),
    "flag_trip_pings": (jobs.flag_trip_pings, visits_plan.FLAG_TRIP_PINGS_SQL),
    "visit_flags_dump": (jobs.visit_flags_dump, visits_plan.VISIT_FLAGS_DUMP_SQL),
    "off_trip_evidence": (jobs.off_trip_evidence, visits_plan.OFF_TRIP_EVIDENCE_SQL),
    "off_trip_evidence_own_tickets": (jobs.off_trip_evidence_own_tickets,
                                      visits_plan.OFF_TRIP_EVIDENCE_OWN_TICKETS_SQL),
    "user_itineraries": (jobs.user_itineraries, visits_plan.USER_ITINERARIES_SQL),
    "pings_with_itinerary": (jobs.pings_with_itinerary, visits_plan.PINGS_WITH_ITINERARY_SQL),
    "region_code_load": (jobs.region_code_load, lookups.REGION_CODE_LOAD_SQL),
    "region_code_rejects": (jobs.region_code_rejects, lookups.REGION_CODE_REJECTS_SQL),
    "airport_area_load": (jobs.airport_area_load, lookups.AIRPORT_AREA_LOAD_SQL),
    "airport_area_skipped": (jobs.airport_area_skipped, lookups.AIRPORT_AREA_SKIPPED_SQL),
    "visit_dump_parse": (jobs.visit_dump_parse, lookups.VISIT_DUMP_PARSE_SQL),
    "travel_count_distribution": (jobs.travel_count_distribution, lookups.TRAVEL_COUNT_DISTRIBUTION_SQL),
    "travel_count_rejects": (jobs.travel_count_rejects, lookups.TRAVEL_COUNT_REJECTS_SQL),
    "id_card_region_city": (jobs.id_card_region_city, lookups.ID_CARD_REGION_CITY_SQL),
    "match_invoice_region": (jobs.match_invoice_region, lookups.MATCH_INVOICE_REGION_SQL),
    "orders_pipe_extract": (jobs.orders_pipe_extract, exports.ORDERS_PIPE_EXTRACT_SQL),
    "resident_city_staging_text": (jobs.resident_city_staging_text, rsql.RESIDENT_CITY_STAGING_TEXT_SQL),
    "sample_rows": (jobs.sample_rows, relational.SAMPLE_ROWS_SQL),
    "order_status_audit": (jobs.order_status_audit, relational.ORDER_STATUS_AUDIT_SQL),
    "table_freshness": (jobs.table_freshness, monitoring.TABLE_FRESHNESS_SQL),
    "log_error_count": (jobs.log_error_count, monitoring.LOG_ERROR_COUNT_SQL),
    "publish_history": (jobs.publish_history, monitoring.PUBLISH_HISTORY_SQL),
    "publish_stored_period": (jobs.publish_stored_period, rsql.PUBLISHED_PERIOD_SQL),
    "unknown_phone_prefixes": (jobs.unknown_phone_prefixes, evidence.UNKNOWN_PHONE_PREFIXES_SQL),
    "streaming_ping_evidence": (jobs.streaming_ping_evidence, rsql.PING_EVIDENCE_SQL),
    "streaming_active_days": (jobs.streaming_active_days, rsql.ACTIVE_DAY_EVIDENCE_SQL),
    "streaming_log_error_count": (jobs.streaming_log_error_count, monitoring.LOG_ERROR_COUNT_SQL),
    "streaming_own_order_counts": (jobs.streaming_own_order_counts, travel_plan.OWN_ORDER_COUNTS_SQL),
    "streaming_visit_flags": (jobs.streaming_visit_flags, visits_plan.VISIT_FLAGS_DUMP_SQL),
}

FOLDERS = ["sf0.001", "odd"]
_views: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _views:
        con = duckdb.connect()
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        _views[folder] = con
    return _views[folder]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder_name):
    job, sql = CASES[name]
    folder = data_dir(folder_name)
    df = job(spark, folder)
    got = spark_rows(df, df.columns, 6)
    want = duck_rows(duck(folder), sql, df.columns, 6)
    assert got == want, diff(got, want)
