"""Report lines: Python literal format, round trips and the text outputs."""

import ast
import math

import pytest

from support import scale_dir
from netusage import catalog as C
from netusage.session import new_work_dir
from netusage.sources import report_text as RT


def _values(date="21/01/2022", count=20, speeds=(2788.55, 2303.0, 479.0, 4425.0, 224.0, 4749.0), hour0=1022.18):
    return [date, count, *speeds, hour0, *[0.0] * 23]


def test_rendered_lines_read_back_and_empty_direction_has_output(spark):
    data_dir = scale_dir("sf0.01")
    report = C.daily_usage_report(spark, data_dir)
    lines = RT.render_report_lines(report.where("direction = 'UL'"))
    out = new_work_dir(spark, "report-text-test")
    RT.write_report_text(lines, out)
    RT.write_report_text(lines, out)
    back = RT.read_text_lines(spark, out)
    assert back.where("direction = 'DL'").count() == 0
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in lines.collect())
    import os

    assert os.path.isdir(os.path.join(out, "direction=DL"))
