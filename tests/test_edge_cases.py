"""Row, file-name and delivery edge cases on small tables built here.

All ids, dates and values below are made up for the tests.
"""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from netusage.operators import lines as L
from netusage.operators import reports as R

LINE_SCHEMA = "path string, file_name string, line_no bigint, line string"
FILE_SCHEMA = "path string, delivery_id string, file_name string, length bigint, modified_at timestamp, md5_hash string"
SLOT_SCHEMA = "delivery_id string, feed_id string, due_at timestamp"

HEADER = "SERVICE_ID,USAGE_DATE,PRODUCT,EXCHANGE,SESSIONS,PEAK_DL_KBPS,OFFPEAK_DL_KBPS,PEAK_UL_KBPS,OFFPEAK_UL_KBPS," + ",".join(
    f"MB_USAGE_{h:02d}" for h in range(24)
)
HOURS = ",".join(f"{h}.25" for h in range(24))
BASE = f"S1,21/01/2022,x,x,x,500,400,50,40,{HOURS}"


def usage_lines(spark, files: dict):
    rows = []
    for path, lines in files.items():
        name = path.rsplit("/", 1)[-1]
        rows += [(path, name, i, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def one_file(spark, direction, data, name=None):
    name = name or f"ACCT_IPV4_{direction}_2022_01_21_000000000000.csv"
    return usage_lines(spark, {f"landing/f1/20220122/{name}": [HEADER, *data]})


def valid_of(spark, direction, line):
    lines = one_file(spark, direction, [line])
    by_pattern = L.with_validity(lines).select("is_valid").first()[0]
    by_casts = L.usage_report_rows(lines).select("valid").first()[0]
    assert by_pattern is by_casts
    return by_pattern


ROW_CASES = [
    ("none", BASE, True, True),
    ("32 fields", BASE.rsplit(",", 1)[0], False, False),
    ("extra numeric", BASE + ",7", True, True),
    ("extra text", BASE + ",x", False, False),
    ("trailing comma", BASE + ",", False, False),
    ("empty hour", BASE.replace(",0.25,", ",,"), False, False),
    ("text in 5", BASE.replace(",500,", ",abc,"), True, False),
    ("text in 7", BASE.replace(",50,40,", ",abc,40,"), False, True),
    ("empty id", "," + BASE.split(",", 1)[1], True, True),
    ("quoted comma", BASE.replace(",x,x,x,", ',"a,b",x,x,'), True, False),
    ("signed nan and inf", BASE.replace(",0.25,", ",-NaN,").replace(",1.25,", ",+Infinity,"), True, True),
    ("padded and exponent", BASE.replace(",0.25,", ", 2.5e1\t,").replace(",1.25,", ",.5,"), True, True),
    ("carriage return", BASE + "\r", True, True),
    ("hex", BASE.replace(",0.25,", ",0x1p3,"), False, False),
    ("float suffix", BASE.replace(",0.25,", ",1f,"), False, False),
    ("dash", BASE.replace(",0.25,", ",-,"), False, False),
    ("blank", "", False, False),
]


@pytest.mark.parametrize("label,line,ul_ok,dl_ok", ROW_CASES, ids=[c[0] for c in ROW_CASES])
def test_row_contract(spark, label, line, ul_ok, dl_ok):
    assert valid_of(spark, "UL", line) is ul_ok
    assert valid_of(spark, "DL", line) is dl_ok


def test_invalid_line_details(spark):
    lines = one_file(spark, "DL", ["", BASE.rsplit(",", 1)[0], BASE.replace(",3.25,", ",ERR,")])
    got = {r.line_no: (r.field_count, r.bad_field) for r in L.validate_usage_rows(lines).collect()}
    assert got == {1: (1, None), 2: (32, None), 3: (33, 12)}


def test_parsing_keeps_fields_as_they_stand(spark):
    shifted = BASE.replace(",x,x,x,", ',"a,b",x,x,')
    lines = one_file(spark, "UL", [" s1 ,21/01/2022" + BASE[len("S1,21/01/2022"):], shifted, BASE, BASE])
    records = L.parse_upload(lines).orderBy("line_no").collect()
    assert records[0].SERVICE_ID == " s1 " and records[0].PEAK_UL_KBPS == 50.0
    assert (records[1].PEAK_UL_KBPS, records[1].OFFPEAK_UL_KBPS) == (400.0, 50.0)
    report = R.daily_upload_report(lines).collect()
    assert len(report) == 1 and report[0].TOTAL_CUSTOMERS == 4


def test_nan_rules_in_report(spark):
    lines = one_file(spark, "DL", [BASE, BASE.replace(",500,", ",nan,").replace(",0.25,", ",nan,")])
    row = R.daily_download_report(lines).first()
    assert math.isnan(row.PEAK_DL_AVG_SPEED) and math.isnan(row.PEAK_DL_MAX_SPEED)
    assert row.PEAK_DL_MIN_SPEED == 500.0 and math.isnan(row.TOTAL_VOLUME_00)
    assert row.TOTAL_VOLUME_01 == 2.5


def test_golden_download_row(spark):
    def rec(i, peak, offpeak, h0, h1):
        hours = ",".join([str(h0), str(h1)] + ["0"] * 22)
        return f"S{i},21/01/2022,x,x,x,{peak},{offpeak},0,0,{hours}"

    data = [rec(0, 479, 224, 53.18, 48.08), rec(1, 4425, 4749, 51, 48), rec(2, 2825, 2276, 51, 48)]
    data += [rec(3 + i, 2826, 2283, 51, 48) for i in range(17)]
    row = R.daily_download_report(one_file(spark, "DL", data)).first()
    assert row.TOTAL_CUSTOMERS == 20
    assert (round(row.PEAK_DL_AVG_SPEED, 2), row.PEAK_DL_MIN_SPEED, row.PEAK_DL_MAX_SPEED) == (2788.55, 479.0, 4425.0)
    assert (round(row.OFFPEAK_DL_AVG_SPEED, 2), row.OFFPEAK_DL_MIN_SPEED, row.OFFPEAK_DL_MAX_SPEED) == (2303.0, 224.0, 4749.0)
    assert (round(row.TOTAL_VOLUME_00, 2), round(row.TOTAL_VOLUME_01, 2)) == (1022.18, 960.08)


NAME_CASES = [
    ("RADIUS_IPV4_UL_2021_11_24_000000000000.csv", "UL", "UL"),
    ("RADIUS_IPV4_DL_2021_11_24_000000000000.csv", "DL", "DL"),
    ("RADIUS_IPV4_ul_2021.csv", "DL", "NONE"),
    ("RADIUS_IPV4_UL.csv", "DL", "UL"),
    ("RADIUS_IPV4_DL_JUL.csv", "DL", "UL"),
    ("RADIUS_IPV4_FULL_2021.csv", "DL", "UL"),
]


def _files(spark, rows):
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_name_without_direction_token_fails(spark):
    files = _files(spark, [("landing/f/d/usage.csv", "f/d", "usage.csv", 1, None, None)])
    with pytest.raises(Exception):
        L.tag_direction(files).collect()


DUE = datetime(2024, 1, 2, 11, 15, tzinfo=timezone.utc)
LANDED = datetime(2024, 1, 2, 6, 0, tzinfo=timezone.utc)


def test_lines_with_very_many_surplus_fields(spark):
    from netusage.functions.fields import is_valid_line

    wide = BASE + ",1" * 100_000
    rows = spark.createDataFrame([(d, x) for d in ("UL", "DL") for x in (wide, wide + ",x")], "d string, line string")
    found = [r.ok for r in rows.select(is_valid_line(F.col("line"), F.col("d")).alias("ok")).collect()]
    assert found == [True, False, True, False]


def test_percentiles_rank_nan_largest_in_any_order(spark):
    from netusage.functions.percentiles import percentile_at, percentile_parts

    values = [float("nan")] * 100 + [float("inf")] * 100 + [float(x) for x in range(800, 0, -1)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(8)
    shares = [0.5, 0.85, 0.95]
    got = df.agg(*percentile_parts(F.col("v"), shares, 10_000)).select(*[percentile_at(i, s).alias(f"p{i}") for i, s in enumerate(shares)]).first()
    assert got.p0 == 500 and got.p1 == float("inf") and math.isnan(got.p2)
