"""Access-log jobs against their check SQL on the stored tables."""

import pytest

from logflow.plans import access_reports as ar
from logflow.plans import access_sql as sql
from logflow.plans import streams
from tests.compare import assert_same_rows

CASES = [
    ("access_parse_quarantine", ar.access_parse_quarantine, sql.ACCESS_PARSE_QUARANTINE_SQL),
    ("user_time_counters", ar.user_time_counters, sql.USAGE_COUNTERS_SQL),
    ("province_counts", ar.province_counts, sql.PROVINCE_COUNTS_SQL),
    ("province_last_seen", ar.province_last_seen, sql.PROVINCE_LAST_SEEN_SQL),
    ("province_report", ar.province_report, sql.PROVINCE_REPORT_SQL),
    ("top_provinces", ar.top_provinces, sql.TOP_PROVINCES_SQL),
    ("top_provinces_payload", ar.top_provinces_payload, sql.TOP_PROVINCES_PAYLOAD_SQL),
    ("traffic_by_province_day", ar.traffic_by_province_day, sql.TRAFFIC_BY_PROVINCE_DAY_SQL),
    ("top_users_by_day", ar.top_users_by_day, sql.TOP_USERS_BY_DAY_SQL),
    ("top_articles_by_day", ar.top_articles_by_day, sql.TOP_ARTICLES_BY_DAY_SQL),
    ("client_mix_by_day", ar.client_mix_by_day, sql.CLIENT_MIX_BY_DAY_SQL),
    ("hourly_active_users", ar.hourly_active_users, sql.HOURLY_ACTIVE_USERS_SQL),
    ("late_arrival_report", ar.late_arrival_report, sql.LATE_ARRIVAL_REPORT_SQL),
    ("resent_line_report", ar.resent_line_report, sql.RESENT_LINE_REPORT_SQL),
    ("ip_block_validation", ar.ip_block_validation, sql.IP_BLOCK_VALIDATION_SQL),
    ("blocked_user_filter", ar.blocked_user_filter, sql.BLOCKED_USER_FILTER_SQL),
    ("tag_and_route_lines", ar.tag_and_route_lines, sql.TAG_AND_ROUTE_LINES_SQL),
    ("message_headers_explode", ar.message_headers_explode, sql.MESSAGE_HEADERS_EXPLODE_SQL),
]

STREAM_CASES = [
    ("usage_counters_stream", streams.usage_counters_stream, sql.USAGE_COUNTERS_SQL),
    ("province_counts_stream", streams.province_counts_stream, sql.PROVINCE_COUNTS_SQL),
    ("usage_store_increment", streams.usage_store_increment, sql.USAGE_STORE_INCREMENT_SQL),
    ("province_counts_by_batch", streams.province_counts_by_batch, sql.PROVINCE_COUNTS_BY_BATCH_SQL),
    ("province_last_seen_stream", streams.province_last_seen_stream, sql.PROVINCE_LAST_SEEN_SQL),
    ("user_streaks_stream", streams.user_streaks_stream, sql.USER_STREAKS_SQL),
    ("log_landing_by_day", streams.log_landing_by_day, sql.LOG_LANDING_BY_DAY_SQL),
    ("tag_and_route_lines_stream", streams.tag_and_route_lines, sql.TAG_AND_ROUTE_LINES_SQL),
    ("blocklist_stream_filter", streams.blocklist_stream_filter, sql.BLOCKLIST_STREAM_FILTER_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES + STREAM_CASES, ids=[c[0] for c in CASES + STREAM_CASES])
def test_matches_check_sql(spark, sf_dir, duck, name, job, query):
    got = job(spark, sf_dir).collect()
    want = duck.execute(query).fetchall()
    assert_same_rows(got, want)
