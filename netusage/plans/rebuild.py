"""Rebuild per-delivery daily reports from the archive alone.

The archive keeps every line of each archived delivery's CSV files under
its run stamp, so the reports can be recomputed after a fix or after the
report output is lost, without the landing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netusage.operators.lines import data_lines, report_rows
from netusage.operators.reports import aggregate_report
from netusage.plans.batch import REPORT_KEYS, read_raw_lines


def rebuild_reports(archive: DataFrame) -> DataFrame:
    """Per delivery, run, direction and raw date: the daily report."""
    rows = report_rows(data_lines(archive), keep=("delivery_id", "run_stamp"))
    return aggregate_report(rows, REPORT_KEYS)


def rebuild_reports_from_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    """The reports of all archived deliveries of the daily job's output folder."""
    return rebuild_reports(read_raw_lines(spark, output_dir))
