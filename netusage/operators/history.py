"""How feeds, reports and lines develop: landing delays, settling figures,
vanishing subscriber lines, falling speeds, volumes to expect and statements.

The large table is reduced to one row per key and day first; windows then run
over those days or weeks alone, so a window's group is as long as the calendar
and not as the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from netusage.functions.dates import next_run_at, usage_day, utc_stamp
from netusage.operators.curated import file_feeds
from netusage.operators.reports import valid_groups
from netusage.operators.services import UNATTRIBUTED_ID, service_rows, valid, valid_count
from netusage.schema import DL, HOUR_COLUMNS, UL
from netusage.session import shared_dir

#: Days that a line may be silent before a feed stops counting it as seen before.
COVERAGE_DAYS = 7
#: Earlier weeks that a line's speed is compared with.
SPEED_WEEKS = 4
#: Days held back to prove a forecast on, and days forecast beyond them.
FORECAST_DAYS = 7


def _monday(day: Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def _dated(lines: DataFrame) -> DataFrame:
    """Data lines with parsed values and ``usage_day``; without a readable date a line isn't ``valid``.

    As with other invalid lines, aggregates skip them.  A filter would be pushed below
    the parsing, where each condition splits the line anew.
    """
    rows = service_rows(lines).withColumn("usage_day", usage_day(F.col("USAGE_DATE")))
    return rows.withColumn("valid", F.col("valid") & F.col("usage_day").isNotNull())


def delivery_latency_trend(slots: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed and week: the median and worst delay of a delivery's last file after its run time.

    Delays are in seconds, negative for deliveries that were complete in time.
    """
    zone = slots.sparkSession.conf.get("spark.sql.session.timeZone")
    landed = files.groupBy("delivery_id").agg(F.max("modified_at").alias("landed_at"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("due_at")) / 1e6
    delays = slots.join(landed, "delivery_id", "left").select(
        "feed_id", _monday(F.to_utc_timestamp("due_at", zone)).alias("week_start"), delay.alias("delay")
    )
    return delays.groupBy("feed_id", "week_start").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("delay").alias("landed"),
        F.median("delay").alias("median_delay_seconds"),
        F.max("delay").alias("worst_delay_seconds"),
    )


def report_settling(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per direction and usage day, the records and volume known after each daily run.

    Lines are summed by file before the files' landing times are joined.
    """
    keys = ["direction", "usage_day"]
    by_file = _dated(lines).groupBy("path", *keys).agg(valid_count("n"), F.sum(valid("volume")).alias("volume"))
    run = utc_stamp(next_run_at(F.col("modified_at"), files.sparkSession), files.sparkSession)
    runs = (
        by_file.where("n > 0")
        .join(files.select("path", run.alias("run_stamp")), "path")
        .groupBy(*keys, "run_stamp")
        .agg(F.sum("n").alias("new_records"), F.sum("volume").alias("volume"))
    )
    every = Window.partitionBy(*keys)
    so_far = every.orderBy("run_stamp").rowsBetween(Window.unboundedPreceding, 0)
    known = runs.withColumns(
        {"total_records": F.sum("new_records").over(so_far), "total_volume": F.sum("volume").over(so_far)}
    )
    share = F.col("total_records") / F.sum("new_records").over(every)
    return known.select(*keys, "run_stamp", "new_records", "total_records", "total_volume", share.alias("known_share"))


def line_speed_trend(lines: DataFrame) -> DataFrame:
    """Per subscriber line, direction and week: mean peak speed, and that of the four weeks before."""
    keys = ["direction", "service", "week_start"]
    rows = _dated(lines).where("service is not null").withColumn("week_start", _monday(F.col("usage_day")))
    weeks = rows.groupBy(*keys).agg(valid_count("records"), F.sum(valid("PEAK_KBPS")).alias("speed")).where("records > 0")
    day = F.unix_date("week_start")
    before = Window.partitionBy("direction", "service").orderBy(day).rangeBetween(-7 * SPEED_WEEKS, -7)
    compared = weeks.select(
        "direction",
        F.col("service").alias("SERVICE_ID"),
        "week_start",
        "records",
        (F.col("speed") / F.col("records")).alias("peak_avg_speed"),
        F.coalesce(F.sum("records").over(before), F.lit(0)).alias("prior_records"),
        (F.sum("speed").over(before) / F.sum("records").over(before)).alias("prior_avg_speed"),
    )
    ratio = F.when(F.col("prior_avg_speed") != 0, F.col("peak_avg_speed") / F.col("prior_avg_speed"))
    return compared.withColumn("speed_ratio", ratio)


def feed_line_coverage(slots: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per feed and day: subscriber lines seen, and how many of the last seven days' lines are missing.

    A line's sorted days tell when it starts and stops counting as seen before:
    from the day after a sighting until the next one, or for seven days.  The running
    sum of those starts and stops is the number of such lines on each day, so
    no line is repeated for each day that it counts on.
    """
    shared_dir(slots.sparkSession)
    rows = valid_groups(_dated(lines).where("service is not null"), ["path", "service", "usage_day"], [])
    seen = rows.join(file_feeds(slots, files).select("path", "feed_id"), "path").groupBy("feed_id", "service")
    days = seen.agg(F.array_sort(F.collect_set("usage_day")).alias("days"))
    sightings = days.select("feed_id", "days", F.posexplode("days").alias("i", "day")).select(
        "feed_id",
        "day",
        F.datediff("day", F.get("days", F.col("i") - 1)).alias("since"),
        F.least(F.date_add("day", COVERAGE_DAYS), F.get("days", F.col("i") + 1)).alias("until"),
    )
    again = (F.coalesce(F.col("since"), F.lit(COVERAGE_DAYS + 1)) <= COVERAGE_DAYS).cast("long")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    changes = F.array(
        F.struct(F.col("day").alias("day"), one.alias("seen"), again.alias("again"), none.alias("change")),
        F.struct(F.date_add("day", 1).alias("day"), none.alias("seen"), none.alias("again"), one.alias("change")),
        F.struct(F.date_add("until", 1).alias("day"), none.alias("seen"), none.alias("again"), (-one).alias("change")),
    )
    daily = sightings.select("feed_id", F.inline(changes)).groupBy("feed_id", "day")
    daily = daily.agg(*[F.sum(c).alias(c) for c in ("seen", "again", "change")]).checkpoint()
    latest = daily.where("seen > 0").agg(F.max("day")).first()[0]
    in_order = Window.partitionBy("feed_id").orderBy("day")
    counted = daily.withColumns({"prior": F.sum("change").over(in_order), "next": F.lead("day").over(in_order)})
    # Nothing changes until the next row, so its days are like this one but for new sightings.
    last = F.when(F.col("prior") > 0, F.date_sub("next", 1)).otherwise(F.col("day"))
    filled = counted.where("seen > 0 or prior > 0").select(
        "feed_id", "seen", "again", "prior", F.posexplode(F.sequence("day", last)).alias("later", "usage_day")
    )
    now = lambda name: F.when(F.col("later") == 0, F.col(name)).otherwise(0)
    return filled.where(F.col("usage_day") <= F.lit(latest)).select(
        "feed_id",
        "usage_day",
        now("seen").alias("services"),
        F.col("prior").alias("prior_services"),
        (F.col("prior") - now("again")).alias("dropped_services"),
        F.when(F.col("prior") > 0, now("again") / F.col("prior")).alias("coverage"),
    )


def feed_volume_forecast(slots: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Hourly volume to expect of each feed in the coming week, and in the last known one as a proof.

    A forecast is the feed's median daily volume, spread over the hours as its whole
    history is.  The median passes over days of which most files are missing.  The last
    known week is forecast from the days before it only, and has the ``actual`` beside it.
    Records with a volume that isn't finite are left out.
    """
    spark = slots.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    last = F.lit(slots.agg(F.date_sub(F.to_date(F.to_utc_timestamp(F.max("due_at"), zone)), 1)).first()[0]).cast("date")
    usable = F.col("valid") & (F.abs("volume") < float("inf"))
    hours = [F.sum(F.when(F.col("usable"), F.col(c))).alias(c) for c in HOUR_COLUMNS]
    count = F.count(F.when(F.col("usable"), F.lit(1))).alias("n")
    by_file = _dated(lines).withColumn("usable", usable).groupBy("path", "direction", "usage_day").agg(count, *hours)
    by_day = by_file.where("n > 0").join(file_feeds(slots, files).select("path", "feed_id"), "path")
    by_day = by_day.groupBy("feed_id", "direction", "usage_day").agg(*[F.sum(c).alias(c) for c in HOUR_COLUMNS])
    by_day = by_day.withColumn("volume", sum((F.col(c) for c in HOUR_COLUMNS[1:]), F.col(HOUR_COLUMNS[0])))

    proof = F.date_sub(last, FORECAST_DAYS - 1)
    day = F.col("usage_day")

    def profile(known: Column) -> Column:
        # Without any volume so far, none is expected.
        scale = F.try_divide(F.median(F.when(known, F.col("volume"))), F.sum(F.when(known, F.col("volume"))))
        sums = [F.sum(F.when(known, F.col(c))) for c in HOUR_COLUMNS]
        return F.array(*[F.greatest(F.coalesce(F.nullif(x * scale, F.lit(float("nan"))), F.lit(0.0)), F.lit(0.0)) for x in sums])

    recent = F.when((day >= proof) & (day <= last), F.struct(day, F.array(*HOUR_COLUMNS)))
    feeds = by_day.groupBy("feed_id", "direction").agg(
        F.count(F.when(day < proof, F.lit(1))).alias("training_days"),
        profile(day < proof).alias("before"),
        profile(day <= last).alias("after"),
        F.map_from_entries(F.collect_list(recent)).alias("actuals"),
    )
    days = feeds.where("training_days > 0").withColumn("usage_day", F.explode(F.sequence(proof, F.date_add(last, FORECAST_DAYS))))
    rows = days.select("*", F.posexplode(F.when(day <= last, F.col("before")).otherwise(F.col("after"))).alias("hour", "forecast"))
    actual = F.coalesce(F.get(F.try_element_at("actuals", day), F.col("hour")), F.lit(0.0))
    return rows.select("feed_id", "direction", "usage_day", "hour", F.when(day <= last, actual).alias("actual"), "forecast")


def monthly_line_statement(records: DataFrame) -> DataFrame:
    """Monthly usage of each subscriber line, from cleaned usage records.

    Usage that belongs to no line has one row a month, without an id.
    """
    volume = sum((F.get("hour_mb", F.lit(h)) for h in range(1, len(HOUR_COLUMNS))), F.get("hour_mb", F.lit(0)))
    billable = F.when(F.col("SERVICE_ID") != UNATTRIBUTED_ID, F.col("SERVICE_ID"))
    rows = records.where("usage_day is not null").select(
        F.date_format("usage_day", "yyyy-MM").alias("month"),
        billable.alias("SERVICE_ID"),
        "usage_day",
        "direction",
        volume.alias("volume"),
    )
    total = lambda direction: F.coalesce(F.sum(F.when(F.col("direction") == direction, F.col("volume"))), F.lit(0.0))
    return rows.groupBy("month", "SERVICE_ID").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("usage_day").alias("usage_days"),
        total(UL).alias("ul_volume"),
        total(DL).alias("dl_volume"),
    )
