"""The daily report kept up to date from partial sums of each file.

A run parses only the files that are new or were written again, and stores their
counts, sums and extremes for each usage date.  The report merges what is
stored, so its cost grows with files and dates, not with lines.  A file written
again replaces what was stored of it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.operators.lines import data_lines, report_rows
from netusage.operators.reports import GROUP, count_expr, speed_max_exprs, speed_min_exprs, valid_groups, volume_exprs
from netusage.plans.outputs import Outputs
from netusage.schema import GENERIC_REPORT_COLUMNS, VOLUME_COLUMNS
from netusage.session import shared_dir
from netusage.sources.text_files import landed_files, landed_lines

_SUMS = {"PEAK_AVG_SPEED": "PEAK_SUM", "OFFPEAK_AVG_SPEED": "OFFPEAK_SUM"}
_EXTREMES = ["PEAK_MIN_SPEED", "OFFPEAK_MIN_SPEED", "PEAK_MAX_SPEED", "OFFPEAK_MAX_SPEED"]
_VALUES = [*_SUMS.values(), *_EXTREMES, *VOLUME_COLUMNS]

PARTS_SCHEMA = ", ".join(
    ["path string, direction string, USAGE_DATE string, TOTAL_CUSTOMERS bigint", *[f"{c} double" for c in _VALUES], "run_stamp string"]
)
FILES_SCHEMA = "path string, length bigint, modified_at timestamp, run_stamp string"
_SAME_FILE = ["path", "length", "modified_at"]


def _outputs(spark: SparkSession, output_dir: str) -> Outputs:
    out = Outputs(spark, output_dir, {"parts": "parquet", "files": "parquet"})
    out.create("parts", PARTS_SCHEMA)
    out.create("files", FILES_SCHEMA)
    return out


def file_parts(lines: DataFrame) -> DataFrame:
    """What the report needs of each file and usage date; ``lines`` have the ``run_stamp`` of their file."""
    keys = ["run_stamp", "path", *GROUP]
    of_valid = lambda column: F.sum(F.when(F.col("valid"), F.col(column)))
    sums = [of_valid("PEAK_KBPS").alias("PEAK_SUM"), of_valid("OFFPEAK_KBPS").alias("OFFPEAK_SUM")]
    rows = report_rows(data_lines(lines), keep=("run_stamp", "path"))
    return valid_groups(rows, keys, [count_expr(), *sums, *speed_min_exprs(), *speed_max_exprs(), *volume_exprs()])


def add_files(files: DataFrame, lines: DataFrame, output_dir: str) -> None:
    """Store the parts of ``files``, which have ``path``, ``length``, ``modified_at`` and ``run_stamp``.

    They replace all that was stored under the same run stamps.  Only those ``lines``
    count whose ``path`` is among the files.  A file without valid lines is stored too,
    as it may take the place of an earlier one.
    """
    out = _outputs(files.sparkSession, output_dir)
    stamps = [r.run_stamp for r in files.select("run_stamp").distinct().collect()]
    if not stamps:
        return
    version = out.start(stamps)
    stamped = files.groupBy("path").agg(F.max("run_stamp").alias("run_stamp"))
    out.write("parts", file_parts(lines.join(stamped, "path")), version)
    out.write("files", files.select(*_SAME_FILE, "run_stamp"), version)
    out.finish(version, stamps)


def read_running_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """The daily report of all files stored so far, each as its newest run found it."""
    out = _outputs(spark, output_dir)
    newest = out.read("files", FILES_SCHEMA).groupBy("path").agg(F.max("run_stamp").alias("run_stamp"))
    parts = out.read("parts", PARTS_SCHEMA).join(newest, ["path", "run_stamp"], "left_semi")
    records = F.sum("TOTAL_CUSTOMERS")
    merged = parts.groupBy(*GROUP).agg(
        records.alias("TOTAL_CUSTOMERS"),
        *[(F.sum(total) / records).alias(mean) for mean, total in _SUMS.items()],
        *[(F.min(c) if "_MIN_" in c else F.max(c)).alias(c) for c in _EXTREMES],
        *[F.sum(c).alias(c) for c in VOLUME_COLUMNS],
    )
    return merged.select(*GROUP, *GENERIC_REPORT_COLUMNS[1:])


def update_running_report(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Add the files that are new in a landing folder since the last run; return the report.

    A run that stopped halfway has stored nothing, so the next one takes its files.
    Files that have left the folder keep their part in the report.
    """
    shared_dir(spark)
    handled = _outputs(spark, output_dir).read("files", FILES_SCHEMA)
    landed = landed_files(spark, landing_dir, "").withColumn("run_stamp", F.lit(str(time.time_ns())))
    files = landed.join(handled.select(*_SAME_FILE), _SAME_FILE, "left_anti").checkpoint()
    since = files.agg(F.min("modified_at")).first()[0]
    if since is not None:
        add_files(files, landed_lines(spark, landing_dir, "", since=since), output_dir)
    return read_running_report(spark, output_dir)
