"""Properties that must hold on any tables: counts add up, order of
statistics, independence from partitioning, and the agreement between the
two ways of checking a number."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netusage import catalog as C
from netusage.functions.fields import NUMERIC_FIELD, PLAIN_CHARS
from netusage.operators import reports as R
from netusage.sources.tables import Landing
from support import scale_dir


def test_lines_split_into_invalid_and_parsed(spark):
    data_dir = scale_dir("odd")
    routed = C.route_by_direction(spark, data_dir).count()
    invalid = C.validate_usage_rows(spark, data_dir).count()
    parsed = C.parse_upload(spark, data_dir).count() + C.parse_download(spark, data_dir).count()
    assert routed == invalid + parsed
    report = C.daily_usage_report(spark, data_dir)
    assert report.agg(F.sum("TOTAL_CUSTOMERS")).first()[0] == parsed


def test_statistics_are_ordered(spark):
    for row in C.daily_usage_report(spark, scale_dir("sf0.01")).collect():
        for lo, mean, hi in [
            (row.PEAK_MIN_SPEED, row.PEAK_AVG_SPEED, row.PEAK_MAX_SPEED),
            (row.OFFPEAK_MIN_SPEED, row.OFFPEAK_AVG_SPEED, row.OFFPEAK_MAX_SPEED),
        ]:
            if not any(math.isnan(v) for v in (lo, mean, hi)):
                assert lo <= mean * (1 + 1e-12) and mean <= hi * (1 + 1e-12)


def test_partitioning_changes_nothing(spark):
    lines = Landing(spark, scale_dir("sf0.01")).lines
    one = {(r.direction, r.USAGE_DATE): r for r in R.daily_usage_report(lines).collect()}
    other = {(r.direction, r.USAGE_DATE): r for r in R.daily_usage_report(lines.repartition(13, "line")).collect()}
    assert one.keys() == other.keys()
    for key, row in one.items():
        for a, b in zip(row, other[key]):
            assert a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9))


def test_archive_keeps_every_line_of_archived_files(spark):
    data_dir = scale_dir("sf0.01")
    archive = C.archive_batch(spark, data_dir)
    land = Landing(spark, data_dir)
    kept_paths = archive.select("path").distinct()
    expected = land.lines.join(kept_paths, "path", "left_semi").count()
    assert archive.count() == expected
    assert archive.select("path", "line_no").distinct().count() == expected


_PLAIN_FIELD = st.text(alphabet=PLAIN_CHARS.replace(",", ""), min_size=0, max_size=8)


@settings(max_examples=200, deadline=None)
@given(st.lists(_PLAIN_FIELD, min_size=1, max_size=40))
def test_cast_and_grammar_agree_on_plain_characters(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    rows = df.select(
        F.col("x").try_cast("double").isNotNull().alias("cast_ok"), F.col("x").rlike(NUMERIC_FIELD).alias("grammar_ok")
    ).collect()
    assert all(r.cast_ok == r.grammar_ok for r in rows), [(t, r) for t, r in zip(texts, rows) if r.cast_ok != r.grammar_ok]


def test_branches_are_disjoint_and_complete(spark):
    from netusage.operators.lines import branch, route_by_direction

    lines = Landing(spark, scale_dir("odd")).lines
    ul, dl = branch(lines, "UL"), branch(lines, "DL")
    assert ul.join(dl, ["path", "line_no"]).count() == 0
    assert ul.count() + dl.count() == route_by_direction(lines).count()
    assert {r.direction for r in ul.select("direction").distinct().collect()} == {"UL"}
