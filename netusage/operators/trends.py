"""Daily and monthly trends built on the records and the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from netusage.functions.percentiles import percentile_at, percentile_parts
from netusage.functions.dates import usage_day
from netusage.operators.lines import usage_records
from netusage.operators.reports import daily_usage_report, valid_groups
from netusage.operators.services import service_rows, valid, valid_count
from netusage.schema import DL, HOUR_COLUMNS, HOURS, UL, VOLUME_COLUMNS
from netusage.session import shared_dir

GROUP = ["direction", "USAGE_DATE"]


def daily_total_volume(lines: DataFrame) -> DataFrame:
    """Records and the volume over all 24 hours per direction and raw date."""
    rows = service_rows(lines)
    return valid_groups(rows, GROUP, [valid_count("records"), F.sum(valid("volume")).alias("total_volume")])


def hourly_volume_long(lines: DataFrame) -> DataFrame:
    """The report's hourly volumes as one row per direction, date and hour."""
    report = daily_usage_report(lines)
    pairs = F.array(*[F.struct(F.lit(h).alias("hour"), F.col(VOLUME_COLUMNS[h]).alias("volume")) for h in HOURS])
    exploded = report.select(*GROUP, F.inline(pairs))
    return exploded.select(*GROUP, F.col("hour").cast("int").alias("hour"), "volume")


def peak_hour_by_date(lines: DataFrame) -> DataFrame:
    """Busiest hour per direction and date, its volume and share of the day.

    NaN counts as the largest volume and the smallest hour wins ties.
    """
    report = daily_usage_report(lines)
    volumes = F.array(*[F.col(c) for c in VOLUME_COLUMNS])
    peak = F.array_max(volumes)
    total = F.aggregate(volumes, F.lit(0.0), lambda acc, x: acc + x)
    with_peak = report.select(*GROUP, volumes.alias("v"), peak.alias("peak_volume"), total.alias("day_total"))
    return with_peak.select(
        *GROUP,
        (F.array_position("v", F.col("peak_volume")) - 1).cast("int").alias("peak_hour"),
        "peak_volume",
        F.when(F.col("day_total") != 0, F.col("peak_volume") / F.col("day_total")).alias("peak_share"),
    )


def upload_download_ratio(lines: DataFrame) -> DataFrame:
    """Download against upload volume per raw date."""
    totals = daily_total_volume(lines)
    pivot = totals.groupBy("USAGE_DATE").agg(
        F.sum(F.when(F.col("direction") == UL, F.col("total_volume"))).alias("ul_volume"),
        F.sum(F.when(F.col("direction") == DL, F.col("total_volume"))).alias("dl_volume"),
    )
    ratio = F.when(F.col("ul_volume") != 0, F.col("dl_volume") / F.col("ul_volume"))
    return pivot.select("USAGE_DATE", "ul_volume", "dl_volume", ratio.alias("dl_per_ul"))


def peak_speed_histogram(lines: DataFrame, band: int = 10_000) -> DataFrame:
    """Records per 10,000 kbit/s band of peak speed; NaN and infinities left out."""
    rows = service_rows(lines)
    finite = rows.where(~F.isnan("PEAK_KBPS") & (F.abs(F.col("PEAK_KBPS")) != float("inf")))
    banded = finite.withColumn("band_kbps", (F.floor(F.col("PEAK_KBPS") / band) * band).cast("bigint"))
    return valid_groups(banded, [*GROUP, "band_kbps"], [valid_count("records")])


def line_outage_counts(lines: DataFrame) -> DataFrame:
    """Records of lines that were down (zero peak speed) or idle (no volume)."""
    rows = service_rows(lines)
    idle = F.lit(True)
    for name in HOUR_COLUMNS:
        idle = idle & (F.col(name) == 0)
    agg = valid_groups(
        rows,
        GROUP,
        [
            valid_count("records"),
            F.count(F.when(F.col("valid") & (F.col("PEAK_KBPS") == 0), F.lit(1))).alias("down"),
            F.count(F.when(F.col("valid") & idle, F.lit(1))).alias("idle"),
        ],
    )
    return agg.withColumn("down_share", F.col("down") / F.col("records"))


def _calendar_rows(lines: DataFrame) -> DataFrame:
    rows = service_rows(lines).withColumn("usage_day", usage_day(F.col("USAGE_DATE")))
    return rows.where(F.col("usage_day").isNotNull())


def rolling_7day_volume(lines: DataFrame) -> DataFrame:
    """Daily volume by calendar day with its trailing seven-day average."""
    daily = valid_groups(_calendar_rows(lines), ["direction", "usage_day"], [F.sum(valid("volume")).alias("day_volume")])
    day_number = F.unix_date(F.col("usage_day"))
    window = Window.partitionBy("direction").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "direction",
        "usage_day",
        "day_volume",
        F.count(F.lit(1)).over(window).cast("int").alias("window_days"),
        F.avg("day_volume").over(window).alias("avg_7day"),
    )


def monthly_usage_summary(lines: DataFrame) -> DataFrame:
    """Per direction and calendar month, plus an all-months row per direction."""
    rows = _calendar_rows(lines).withColumn("month", F.date_format("usage_day", "yyyy-MM"))
    agg = rows.rollup("direction", "month").agg(
        F.grouping_id().alias("level"),
        valid_count("records"),
        F.count_distinct(valid("service")).alias("services"),
        F.sum(valid("volume")).alias("total_volume"),
        F.avg(valid("PEAK_KBPS")).alias("peak_avg_speed"),
    )
    return agg.where((F.col("level") < 3) & (F.col("records") > 0)).select(
        "direction", "month", "records", "services", "total_volume", "peak_avg_speed"
    )


def daily_speed_median(lines: DataFrame) -> DataFrame:
    """Exact median peak and off-peak speed per direction and raw date.

    Both speeds go through one scan: each record contributes a (measure,
    value) pair per speed, and the medians are taken per measure.
    """
    records = usage_records(lines)
    pairs = records.select(
        *GROUP,
        F.inline(
            F.array(
                F.struct(F.lit("PEAK").alias("measure"), F.col("PEAK_KBPS").alias("value")),
                F.struct(F.lit("OFFPEAK").alias("measure"), F.col("OFFPEAK_KBPS").alias("value")),
            )
        ),
    )
    medians = exact_median(pairs, [*GROUP, "measure"], "value")
    return medians.groupBy(*GROUP).agg(
        F.max(F.when(F.col("measure") == "PEAK", F.col("median"))).alias("PEAK_MEDIAN_SPEED"),
        F.max(F.when(F.col("measure") == "OFFPEAK", F.col("median"))).alias("OFFPEAK_MEDIAN_SPEED"),
    )


def exact_median(records: DataFrame, keys: list, value: str, partitions: int | None = None) -> DataFrame:
    """Exact median of a column per key, NaN sorting as the largest value.

    Values are first counted per (key, value), so repeats collapse on the
    map side.  The counted values are then range-partitioned by (key,
    value), which spreads even a key holding most rows over many tasks in
    value order.  Ranks come from a distributed prefix sum: running counts
    within each partition, plus the counts of the key in earlier partitions,
    taken from a table with one row per (partition, key).  No task ever
    holds a whole group.
    """
    spark = records.sparkSession
    shared_dir(spark)  # both uses of the ranges must see the same ones, so they are written once
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = records.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ranged = counts.repartitionByRange(parts, *keys, "v").withColumn("pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("pid", *keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("local_through", F.sum("c").over(within))
    blocks = local.groupBy("pid", *keys).agg(F.sum("c").alias("block"))
    earlier = Window.partitionBy(*keys).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = blocks.select(
        "pid",
        *keys,
        F.coalesce(F.sum("block").over(earlier), F.lit(0)).alias("offset"),
        F.sum("block").over(whole).alias("n"),
    )
    ranked = local.join(offsets, ["pid", *keys]).select(
        *keys,
        "v",
        (F.col("offset") + F.col("local_through") - F.col("c")).alias("before"),
        (F.col("offset") + F.col("local_through")).alias("through"),
        "n",
    )
    low = F.floor((F.col("n") - 1) / 2) + 1
    high = F.floor(F.col("n") / 2) + 1
    hits_low = (F.col("before") < low) & (low <= F.col("through"))
    hits_high = (F.col("before") < high) & (high <= F.col("through"))
    picked = ranked.where(hits_low | hits_high).groupBy(*keys).agg(
        F.max(F.when(hits_low, F.col("v"))).alias("lo"),
        F.max(F.when(hits_high, F.col("v"))).alias("hi"),
    )
    middle = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise((F.col("lo") + F.col("hi")) / 2)
    return picked.select(*keys, middle.alias("median"))


def daily_speed_percentiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of peak speed per date."""
    rows = service_rows(lines)
    agg = valid_groups(rows, GROUP, percentile_parts(valid("PEAK_KBPS"), [0.05, 0.5, 0.95], accuracy))
    return agg.select(
        *GROUP,
        percentile_at(0, 0.05).alias("PEAK_P05_SPEED"),
        percentile_at(1, 0.5).alias("PEAK_P50_SPEED"),
        percentile_at(2, 0.95).alias("PEAK_P95_SPEED"),
    )
