"""Delivery, quality and subscriber queries against reference SQL."""

import pytest

from support import assert_same_rows, scale_dir
from netusage import catalog as C
from netusage.operators import deliveries_sql as DS
from netusage.operators import history_sql as HS
from netusage.operators import quality_sql as QS
from netusage.operators import services_sql as SS

CASES = [
    (C.batch_gate, DS.GATE_DECISIONS_SQL),
    (C.resolve_file_pair, DS.FILE_PAIRS_SQL),
    (C.direction_rule_conflicts, DS.RULE_CONFLICTS_SQL),
    (C.late_files, DS.LATE_FILES_SQL),
    (C.missed_deliveries, DS.MISSED_DELIVERIES_SQL),
    (C.feed_delivery_summary, DS.FEED_DELIVERY_SUMMARY_SQL),
    (C.repeated_usage_lines, QS.REPEATED_LINES_SQL),
    (C.nonstandard_usage_dates, QS.NONSTANDARD_DATES_SQL),
    (C.late_usage_records, QS.LATE_USAGE_RECORDS_SQL),
    (C.field_count_audit, QS.FIELD_COUNT_SQL),
    (C.file_profile, QS.FILE_PROFILE_SQL),
    (C.resent_files, QS.RESENT_FILES_SQL),
    (C.service_id_variants, QS.SERVICE_ID_VARIANTS_SQL),
    (C.feed_daily_report, QS.FEED_DAILY_REPORT_SQL),
    (C.clean_usage_records, QS.CLEAN_RECORDS_SQL),
    (C.daily_distinct_services, SS.DISTINCT_SERVICES_SQL),
    (C.service_daily_volume, SS.SERVICE_DAILY_VOLUME_SQL),
    (C.top_services_by_volume, SS.TOP_SERVICES_SQL),
    (C.service_direction_balance, SS.SERVICE_BALANCE_SQL),
    (C.service_hourly_profile, SS.SERVICE_HOURLY_PROFILE_SQL),
    (C.service_activity, SS.SERVICE_ACTIVITY_SQL),
    (C.daily_total_volume, SS.DAILY_TOTAL_VOLUME_SQL),
    (C.hourly_volume_long, SS.HOURLY_VOLUME_LONG_SQL),
    (C.peak_hour_by_date, SS.PEAK_HOUR_SQL),
    (C.upload_download_ratio, SS.UPLOAD_DOWNLOAD_RATIO_SQL),
    (C.peak_speed_histogram, SS.PEAK_SPEED_HISTOGRAM_SQL),
    (C.line_outage_counts, SS.LINE_OUTAGE_SQL),
    (C.rolling_7day_volume, SS.ROLLING_7DAY_SQL),
    (C.monthly_usage_summary, SS.MONTHLY_SUMMARY_SQL),
    (C.daily_speed_median, SS.DAILY_SPEED_MEDIAN_SQL),
    (C.delivery_latency_trend, HS.LATENCY_TREND_SQL),
    (C.report_settling, HS.REPORT_SETTLING_SQL),
    (C.line_speed_trend, HS.LINE_SPEED_TREND_SQL),
    (C.feed_line_coverage, HS.FEED_LINE_COVERAGE_SQL),
    (C.monthly_line_statement, HS.MONTHLY_STATEMENT_SQL),
    (C.unattributed_usage_share, SS.UNATTRIBUTED_SHARE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    data_dir = scale_dir(scale)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
