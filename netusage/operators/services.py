"""Per-subscriber analytics.

A service is ``SERVICE_ID`` with surrounding white space removed, compared
ignoring case and written in upper case; records with an empty id belong to
no service.  The unattributed id is a service like any other even though it
holds many records: every grouping here aggregates partially before the
shuffle, so one hot id costs one row per task, not one task for all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from netusage.functions.percentiles import percentile_at, percentile_parts
from netusage.functions.dates import usage_day
from netusage.functions.services import normalized_service
from netusage.operators.lines import data_lines, report_rows, usage_records
from netusage.operators.reports import valid_groups
from netusage.schema import HOUR_COLUMNS, UL, DL


def record_volume() -> Column:
    """The 24 hourly volumes of a record summed; NaN anywhere gives NaN."""
    total = F.col(HOUR_COLUMNS[0])
    for name in HOUR_COLUMNS[1:]:
        total = total + F.col(name)
    return total


def service_records(lines: DataFrame) -> DataFrame:
    """Records with a normalized service id (null for empty ids) and volume."""
    return usage_records(lines).withColumn("service", normalized_service(F.col("SERVICE_ID"))).withColumn(
        "volume", record_volume()
    )


def service_rows(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed values, service, volume and ``valid``.

    The aggregates below skip invalid rows themselves instead of filtering
    first, for the reason given in :func:`netusage.operators.lines.report_rows`;
    groups without a valid row are dropped.
    """
    data = data_lines(lines).withColumn("SERVICE_ID", F.substring_index(F.col("line"), ",", 1))
    rows = report_rows(data, keep=("path", "SERVICE_ID"))
    return rows.withColumn("service", normalized_service(F.col("SERVICE_ID"))).withColumn("volume", record_volume())


def valid(column: str | Column) -> Column:
    """The column's value on valid rows, null on invalid ones."""
    return F.when(F.col("valid"), F.col(column) if isinstance(column, str) else column)


def valid_count(name: str) -> Column:
    return F.count(F.when(F.col("valid"), F.lit(1))).alias(name)


def daily_distinct_services(lines: DataFrame) -> DataFrame:
    rows = service_rows(lines)
    return valid_groups(rows, ["direction", "USAGE_DATE"], [F.count_distinct(valid("service")).alias("services")])


def approx_daily_distinct_services(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct services; mergeable, so no distinct shuffle."""
    rows = service_rows(lines)
    estimate = F.approx_count_distinct(valid("service"), rsd).cast("bigint").alias("services_estimate")
    return valid_groups(rows, ["direction", "USAGE_DATE"], [estimate])


def service_daily_volume(lines: DataFrame) -> DataFrame:
    """Per service, direction and raw date: records and total volume."""
    rows = service_rows(lines).where(F.col("service").isNotNull()).withColumnRenamed("service", "service_key")
    out = valid_groups(
        rows,
        ["direction", "USAGE_DATE", "service_key"],
        [valid_count("records"), F.sum(valid("volume")).alias("total_volume")],
    )
    return out.select("direction", "USAGE_DATE", F.col("service_key").alias("SERVICE_ID"), "records", "total_volume")


def top_services_by_volume(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k services with the largest daily volume per direction and date.

    NaN ranks as the largest volume; ties go to the smaller id.  Spark keeps
    only the top k per group in each task before the window's shuffle.
    """
    daily = service_daily_volume(lines)
    order = Window.partitionBy("direction", "USAGE_DATE").orderBy(F.col("total_volume").desc(), F.col("SERVICE_ID").asc())
    ranked = daily.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "direction", "USAGE_DATE", F.col("rank").cast("int").alias("rank"), "SERVICE_ID", "total_volume"
    )


def service_direction_balance(lines: DataFrame) -> DataFrame:
    """Upload and download volume of a service on a date, side by side."""
    daily = service_daily_volume(lines)
    is_ul, is_dl = F.col("direction") == UL, F.col("direction") == DL
    return daily.groupBy("USAGE_DATE", "SERVICE_ID").agg(
        F.sum(F.when(is_ul, F.col("total_volume"))).alias("ul_volume"),
        F.sum(F.when(is_dl, F.col("total_volume"))).alias("dl_volume"),
        F.coalesce(F.sum(F.when(is_ul, F.col("records"))), F.lit(0)).cast("bigint").alias("ul_records"),
        F.coalesce(F.sum(F.when(is_dl, F.col("records"))), F.lit(0)).cast("bigint").alias("dl_records"),
    )


def service_hourly_profile(lines: DataFrame) -> DataFrame:
    """Per direction and service: active raw dates, volume, share per hour."""
    rows = service_rows(lines).where(F.col("service").isNotNull())
    sums = [F.sum(valid(c)).alias(c) for c in HOUR_COLUMNS]
    agg = valid_groups(
        rows,
        ["direction", "service"],
        [F.count_distinct(valid("USAGE_DATE")).alias("days"), F.sum(valid("volume")).alias("total_volume"), *sums],
    )
    hours = F.array(*[F.col(c) for c in HOUR_COLUMNS])
    share = F.when(F.col("total_volume") != 0, F.transform(hours, lambda x: x / F.col("total_volume")))
    return agg.select(
        "direction", F.col("service").alias("SERVICE_ID"), "days", "total_volume", share.alias("hour_share")
    )


def service_activity(lines: DataFrame) -> DataFrame:
    """Per service: first and last usage day, active days, records per direction."""
    rows = service_rows(lines).where(F.col("service").isNotNull())
    dated = rows.withColumn("usage_day", usage_day(F.col("USAGE_DATE")))
    day = F.when(F.col("valid") & F.col("usage_day").isNotNull(), F.col("usage_day"))
    agg = dated.groupBy("service").agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count_distinct(day).alias("active_days"),
        F.count(F.when(day.isNotNull() & (F.col("direction") == UL), F.lit(1))).alias("ul_records"),
        F.count(F.when(day.isNotNull() & (F.col("direction") == DL), F.lit(1))).alias("dl_records"),
    )
    return agg.where(F.col("first_day").isNotNull()).select(
        F.col("service").alias("SERVICE_ID"), "first_day", "last_day", "active_days", "ul_records", "dl_records"
    )


def service_volume_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-service daily volume.

    ``percentile_approx`` is a mergeable sketch with rank error about
    1/accuracy of the group size.
    """
    daily = service_daily_volume(lines)
    parts = percentile_parts(F.col("total_volume"), [0.5, 0.9, 0.99], accuracy)
    agg = daily.groupBy("direction", "USAGE_DATE").agg(F.count(F.lit(1)).alias("services"), *parts)
    return agg.select(
        "direction",
        "USAGE_DATE",
        "services",
        percentile_at(0, 0.5).alias("p50_volume"),
        percentile_at(1, 0.9).alias("p90_volume"),
        percentile_at(2, 0.99).alias("p99_volume"),
    )


# The id that stands for usage not attributed to any subscriber line.
UNATTRIBUTED_ID = "N0000000000"


def unattributed_usage_share(lines: DataFrame) -> DataFrame:
    """Records and volume of the unattributed id per direction and raw date.

    ``record_share`` and ``volume_share`` are its part of the day's records
    and volume; the volume share is null when the day's volume is 0.
    """
    rows = service_rows(lines)
    hot = F.col("valid") & (F.col("service") == UNATTRIBUTED_ID)
    agg = valid_groups(
        rows,
        ["direction", "USAGE_DATE"],
        [
            valid_count("records"),
            F.count(F.when(hot, F.lit(1))).alias("unattributed_records"),
            F.sum(valid("volume")).alias("total_volume"),
            F.coalesce(F.sum(F.when(hot, F.col("volume"))), F.lit(0.0)).alias("unattributed_volume"),
        ],
    )
    return agg.select(
        "direction",
        "USAGE_DATE",
        "records",
        "unattributed_records",
        (F.col("unattributed_records") / F.col("records")).alias("record_share"),
        "total_volume",
        "unattributed_volume",
        F.when(F.col("total_volume") != 0, F.col("unattributed_volume") / F.col("total_volume")).alias("volume_share"),
    )
