"""Scan spreading, run times and run stamps."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from netusage.functions.dates import next_run_at, usage_day, utc_stamp
from netusage.sources.tables import SPREAD, read_table


def test_tables_are_spread_only_when_asked(spark, tmp_path):
    spark.range(100).coalesce(1).write.parquet(f"{tmp_path}/numbers.parquet")
    assert read_table(spark, str(tmp_path), "numbers").rdd.getNumPartitions() == 1
    spark.conf.set(SPREAD, "5")
    try:
        assert read_table(spark, str(tmp_path), "numbers").rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(SPREAD)


def test_run_time_is_the_first_run_at_or_after_landing(spark):
    landed = [
        datetime(2024, 1, 2, 11, 15, tzinfo=timezone.utc),
        datetime(2024, 1, 2, 11, 15, 0, 1, tzinfo=timezone.utc),
        datetime(2024, 1, 2, 0, 0, tzinfo=timezone.utc),
        datetime(2024, 1, 31, 23, 59, tzinfo=timezone.utc),
    ]
    df = spark.createDataFrame([(t,) for t in landed], "t timestamp")
    stamps = [r.s for r in df.select(utc_stamp(next_run_at(F.col("t"), spark), spark).alias("s")).collect()]
    assert stamps == ["202401021115", "202401031115", "202401021115", "202402011115"]


def test_usage_day_reads_day_first_dates(spark):
    texts = ["05/01/2024", "5/1/2024", " 5/1/2024\t", "31/02/2024", "2024-01-05", "05/01/24", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    days = [r.d for r in df.select(usage_day(F.col("t")).alias("d")).collect()]
    first = datetime(2024, 1, 5).date()
    assert days == [first, first, first, None, None, None, None, None]
