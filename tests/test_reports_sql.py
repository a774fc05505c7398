"""Spark operators against reference SQL over the landing tables."""

import pytest

from support import assert_same_rows, scale_dir
from netusage import catalog as C
from netusage.operators import lines_sql as LS
from netusage.operators import reports_sql as RS

CASES = [
    (C.route_by_direction, LS.ROUTED_LINES_SQL),
    (C.validate_usage_rows, LS.INVALID_LINES_SQL),
    (C.parse_upload, LS.UPLOAD_RECORDS_SQL),
    (C.parse_download, LS.DOWNLOAD_RECORDS_SQL),
    (C.select_csv_files, LS.CSV_FILES_SQL),
    (C.tag_direction, LS.FILE_DIRECTIONS_SQL),
    (C.group_by_usage_date, RS.DAILY_GROUPS_SQL),
    (C.daily_customer_count, RS.DAILY_RECORD_COUNT_SQL),
    (C.daily_speed_avg, RS.DAILY_SPEED_MEAN_SQL),
    (C.daily_speed_min, RS.DAILY_SPEED_MIN_SQL),
    (C.daily_speed_max, RS.DAILY_SPEED_MAX_SQL),
    (C.daily_hourly_volume, RS.DAILY_HOURLY_VOLUME_SQL),
    (C.daily_usage_report, RS.DAILY_USAGE_REPORT_SQL),
    (C.daily_upload_report, RS.UPLOAD_REPORT_SQL),
    (C.daily_download_report, RS.DOWNLOAD_REPORT_SQL),
    (C.calendar_daily_report, RS.CALENDAR_REPORT_SQL),
    (C.preview_report, RS.PREVIEW_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    data_dir = scale_dir(scale)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
