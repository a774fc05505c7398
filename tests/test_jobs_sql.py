"""The daily delivery job and report text outputs against reference SQL."""

import pytest

from support import assert_same_rows, scale_dir
from netusage import catalog as C
from netusage.plans import batch_sql as BS
from netusage.operators import reports_sql as RS

CASES = [
    (C.run_daily_batch, BS.DELIVERY_STATUS_SQL),
    (C.delivery_daily_reports, BS.DELIVERY_REPORTS_SQL),
    (C.archive_batch, BS.ARCHIVED_LINES_SQL),
    (C.quarantine_batch, BS.QUARANTINED_LINES_SQL),
    (C.rebuild_reports_from_archive, BS.ARCHIVED_DELIVERY_REPORTS_SQL),
    (C.running_daily_report, RS.DAILY_USAGE_REPORT_SQL),
    (C.read_report_text, RS.DAILY_USAGE_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    data_dir = scale_dir(scale)
    assert_same_rows(query(spark, data_dir), sql, data_dir)
