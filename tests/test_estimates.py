"""Approximate queries checked against exact brute-force results."""

import math

from support import scale_dir
from netusage import catalog as C


def _ranks_ok(values, picked, q):
    """True when picked is a value whose 1-based rank r has |r - q*n| <= 0.01n + 1."""
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(ordered)
    for r, v in enumerate(ordered, start=1):
        same = v == picked or (math.isnan(v) and math.isnan(picked))
        if same and abs(r - q * n) <= 0.01 * n + 1:
            return True
    return False


def test_approx_distinct_within_bound(spark):
    data_dir = scale_dir("sf0.01")
    exact = {(r.direction, r.USAGE_DATE): r.services for r in C.daily_distinct_services(spark, data_dir).collect()}
    approx = {(r.direction, r.USAGE_DATE): r.services_estimate for r in C.approx_daily_distinct_services(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * n, 1), (key, n, approx[key])


def test_speed_percentiles_within_rank_error(spark):
    data_dir = scale_dir("sf0.01")
    groups = {}
    for r in C.parse_upload(spark, data_dir).collect():
        groups.setdefault(("UL", r.USAGE_DATE), []).append(r.PEAK_UL_KBPS)
    for r in C.parse_download(spark, data_dir).collect():
        groups.setdefault(("DL", r.USAGE_DATE), []).append(r.PEAK_DL_KBPS)
    result = C.daily_speed_percentiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups[(row.direction, row.USAGE_DATE)]
        for q, picked in [(0.05, row.PEAK_P05_SPEED), (0.5, row.PEAK_P50_SPEED), (0.95, row.PEAK_P95_SPEED)]:
            assert _ranks_ok(values, picked, q), (row, q)


def test_service_volume_quantiles_within_rank_error(spark):
    data_dir = scale_dir("sf0.01")
    groups = {}
    for r in C.service_daily_volume(spark, data_dir).collect():
        groups.setdefault((r.direction, r.USAGE_DATE), []).append(r.total_volume)
    result = C.service_volume_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups[(row.direction, row.USAGE_DATE)]
        assert row.services == len(values)
        for q, picked in [(0.5, row.p50_volume), (0.9, row.p90_volume), (0.99, row.p99_volume)]:
            assert _ranks_ok(values, picked, q), (row, q)
