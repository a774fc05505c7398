"""The daily report: per usage date, record count, speed statistics and
hourly volumes, and the narrower aggregates it is made of.

All of them are one ``groupBy().agg()`` keyed by the raw ``USAGE_DATE``
text, so Spark aggregates partially on the map side and shuffles one row
per key per task.  The input is every data line with its parsed values and
a ``valid`` flag; the aggregates skip invalid lines and keys without a
valid line are dropped, so each field is parsed once.  NaN sorts above
every number in ``min``/``max`` and propagates through ``avg``/``sum``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from netusage.functions.dates import usage_day
from netusage.operators.lines import data_lines, report_rows, usage_report_rows
from netusage.schema import (
    GENERIC_REPORT_COLUMNS,
    HOUR_COLUMNS,
    HOURS,
    STAT_COLUMNS,
    VOLUME_COLUMNS,
    report_columns,
    stat_columns,
)

GROUP = ["direction", "USAGE_DATE"]
VALID = "_valid_records"


def _valid(column: str) -> Column:
    return F.when(F.col("valid"), F.col(column))


def count_expr() -> Column:
    return F.count(F.when(F.col("valid"), F.lit(1))).alias("TOTAL_CUSTOMERS")


def speed_avg_exprs() -> list[Column]:
    return [F.avg(_valid("PEAK_KBPS")).alias("PEAK_AVG_SPEED"), F.avg(_valid("OFFPEAK_KBPS")).alias("OFFPEAK_AVG_SPEED")]


def speed_min_exprs() -> list[Column]:
    return [F.min(_valid("PEAK_KBPS")).alias("PEAK_MIN_SPEED"), F.min(_valid("OFFPEAK_KBPS")).alias("OFFPEAK_MIN_SPEED")]


def speed_max_exprs() -> list[Column]:
    return [F.max(_valid("PEAK_KBPS")).alias("PEAK_MAX_SPEED"), F.max(_valid("OFFPEAK_KBPS")).alias("OFFPEAK_MAX_SPEED")]


def volume_exprs() -> list[Column]:
    return [F.sum(_valid(HOUR_COLUMNS[h])).alias(VOLUME_COLUMNS[h]) for h in HOURS]


def report_exprs() -> list[Column]:
    """All 31 report aggregates with direction-free names, over valid rows."""
    return [count_expr(), *speed_avg_exprs(), *speed_min_exprs(), *speed_max_exprs(), *volume_exprs()]


def valid_groups(rows: DataFrame, keys: list, exprs: list[Column]) -> DataFrame:
    """Aggregates per key over valid rows; keys with no valid row are dropped."""
    kept = rows.groupBy(*keys).agg(F.count(F.when(F.col("valid"), F.lit(1))).alias(VALID), *exprs)
    return kept.where(F.col(VALID) > 0).drop(VALID)


def aggregate_report(rows: DataFrame, keys: list) -> DataFrame:
    """The 31 report aggregates per key, in report column order.

    ``rows`` come from :func:`netusage.operators.lines.report_rows`.
    """
    return valid_groups(rows, keys, report_exprs()).select(*keys, *GENERIC_REPORT_COLUMNS[1:])


def group_by_usage_date(lines: DataFrame) -> DataFrame:
    """The distinct (direction, raw usage date) groups of valid records."""
    return valid_groups(usage_report_rows(lines), GROUP, [])


def daily_customer_count(lines: DataFrame) -> DataFrame:
    return valid_groups(usage_report_rows(lines), GROUP, [count_expr()])


def daily_speed_avg(lines: DataFrame) -> DataFrame:
    return valid_groups(usage_report_rows(lines), GROUP, speed_avg_exprs())


def daily_speed_min(lines: DataFrame) -> DataFrame:
    return valid_groups(usage_report_rows(lines), GROUP, speed_min_exprs())


def daily_speed_max(lines: DataFrame) -> DataFrame:
    return valid_groups(usage_report_rows(lines), GROUP, speed_max_exprs())


def daily_hourly_volume(lines: DataFrame) -> DataFrame:
    return valid_groups(usage_report_rows(lines), GROUP, volume_exprs())


def daily_usage_report(lines: DataFrame) -> DataFrame:
    """Both directions' daily reports keyed by direction and raw date."""
    return aggregate_report(usage_report_rows(lines), GROUP)


def name_for_direction(report: DataFrame, direction: str) -> DataFrame:
    """Rename a direction-free report to one direction's 32 columns."""
    renamed = dict(zip(STAT_COLUMNS, stat_columns(direction)))
    return report.select(*[F.col(c).alias(renamed.get(c, c)) for c in GENERIC_REPORT_COLUMNS])


def direction_report(lines: DataFrame, direction: str) -> DataFrame:
    """One direction's daily report with that direction's column names."""
    rows = report_rows(data_lines(lines).where(F.col("direction") == direction))
    report = aggregate_report(rows, ["USAGE_DATE"])
    return name_for_direction(report, direction).select(*report_columns(direction))


def daily_upload_report(lines: DataFrame) -> DataFrame:
    return direction_report(lines, "UL")


def daily_download_report(lines: DataFrame) -> DataFrame:
    """The download daily report, the flagship query."""
    return direction_report(lines, "DL")


def calendar_daily_report(lines: DataFrame) -> DataFrame:
    """The report keyed by calendar day, so 5/1/2024 and 05/01/2024 merge."""
    rows = usage_report_rows(lines).withColumn("usage_day", usage_day(F.col("USAGE_DATE")))
    return aggregate_report(rows, ["direction", "usage_day"])


def preview_report(lines: DataFrame, rows: int = 20) -> DataFrame:
    """First rows of the download report in calendar order, unparsable first."""
    report = daily_download_report(lines)
    ordered = report.orderBy(usage_day(F.col("USAGE_DATE")).asc_nulls_first(), F.col("USAGE_DATE").asc())
    top = ordered.limit(rows)
    rank = F.row_number().over(
        Window.orderBy(usage_day(F.col("USAGE_DATE")).asc_nulls_first(), F.col("USAGE_DATE").asc())
    )
    return top.select(rank.cast("int").alias("rank"), *report_columns("DL"))
