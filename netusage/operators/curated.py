"""Records joined with delivery metadata: the feed breakdown and the cleaned
record table.

The joins are keyed by file path.  The file side has one row per landed
file; Spark broadcasts it when its measured size allows and otherwise
shuffles both sides on the path, where adaptive execution splits a file
that holds an outsized share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.functions.dates import usage_day
from netusage.functions.services import normalized_service
from netusage.functions.fields import is_valid_line
from netusage.operators.lines import data_lines, to_records
from netusage.operators.quality import repeated_usage_lines, resent_files
from netusage.operators.reports import valid_groups
from netusage.operators.services import service_rows, valid, valid_count
from netusage.schema import HOUR_COLUMNS


def file_feeds(slots: DataFrame, files: DataFrame) -> DataFrame:
    """Path of every landed file with its delivery's feed."""
    return files.select("path", "delivery_id").join(slots.select("delivery_id", "feed_id"), "delivery_id")


def feed_daily_report(slots: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per feed, direction and raw date: records, services, volume, mean peak."""
    rows = service_rows(lines).select("path", "direction", "USAGE_DATE", "valid", "service", "volume", "PEAK_KBPS")
    with_feed = rows.join(file_feeds(slots, files).select("path", "feed_id"), "path")
    return valid_groups(
        with_feed,
        ["feed_id", "direction", "USAGE_DATE"],
        [
            valid_count("records"),
            F.count_distinct(valid("service")).alias("services"),
            F.sum(valid("volume")).alias("total_volume"),
            F.avg(valid("PEAK_KBPS")).alias("peak_avg_speed"),
        ],
    )


def clean_usage_records(slots: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid records of both directions without resent copies or repeated lines.

    Records of a file that repeats an earlier identical file are dropped;
    of a line repeated within a file only its first occurrence stays.  Ids
    are normalized, dates read as calendar days and the hours kept as an
    array.

    Repeats are found by an aggregation on (path, line), which combines on
    the map side however often one line repeats; the later copies are then
    removed by an anti join that adaptive execution broadcasts when the set
    of repeats is small.
    """
    resent = resent_files(slots, files, lines).where(F.col("path") != F.col("original_path")).select("path")
    data = data_lines(lines).join(resent, "path", "left_anti")
    repeats = repeated_usage_lines(lines).select(
        F.col("path").alias("r_path"), F.col("line").alias("r_line"), "first_line_no"
    )
    later_copy = (
        (F.col("path") == F.col("r_path"))
        & (F.col("line") == F.col("r_line"))
        & (F.col("line_no") > F.col("first_line_no"))
    )
    distinct_lines = data.join(repeats, later_copy, "left_anti")
    valid = distinct_lines.where(is_valid_line(F.col("line"), F.col("direction")))
    records = to_records(valid)
    with_feed = records.join(file_feeds(slots, files).select("path", "feed_id"), "path")
    return with_feed.select(
        "path",
        "line_no",
        "direction",
        "feed_id",
        normalized_service(F.col("SERVICE_ID")).alias("SERVICE_ID"),
        usage_day(F.col("USAGE_DATE")).alias("usage_day"),
        "USAGE_DATE",
        "PEAK_KBPS",
        "OFFPEAK_KBPS",
        F.array(*[F.col(c) for c in HOUR_COLUMNS]).alias("hour_mb"),
    )
