"""Usage-date text, calendar days and run stamps."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DAY_FIRST = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*\z"
_STANDARD = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def usage_day(text: Column) -> Column:
    """Calendar date of a day-first ``d/M/yyyy`` text, or null.

    Day and month take one or two digits, the year four; surrounding white
    space is ignored and impossible dates such as 31/02/2024 give null.
    """
    day = F.regexp_extract(text, _DAY_FIRST, 1)
    month = F.regexp_extract(text, _DAY_FIRST, 2)
    year = F.regexp_extract(text, _DAY_FIRST, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(_DAY_FIRST), F.try_to_date(iso, "yyyy-MM-dd"))


def is_standard_date(text: Column) -> Column:
    """True for a zero-padded ``dd/MM/yyyy`` text naming a real date."""
    return F.coalesce(text.rlike(_STANDARD) & usage_day(text).isNotNull(), F.lit(False))


def utc_stamp(ts: Column, spark: SparkSession, pattern: str = "yyyyMMddHHmm") -> Column:
    """Format an instant as UTC wall-clock text, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, zone), pattern)


def next_run_at(ts: Column, spark: SparkSession, hour: int = 11, minute: int = 15) -> Column:
    """The first daily run time (UTC ``hour:minute``) at or after an instant."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    wall = F.to_utc_timestamp(ts, zone)
    offset = F.expr(f"INTERVAL '{hour:02d}:{minute:02d}' HOUR TO MINUTE")
    same_day = F.to_timestamp(F.to_date(wall)) + offset
    run_wall = F.when(wall <= same_day, same_day).otherwise(same_day + F.expr("INTERVAL 1 DAY"))
    return F.from_utc_timestamp(run_wall, zone)
