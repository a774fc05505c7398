"""Data lines: routing by file name, row-contract validation and parsing.

Every operator here is a narrow projection or filter over ``usage_lines``;
nothing shuffles.  Only the columns a caller keeps are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netusage.functions.fields import (
    bad_field,
    field_count,
    is_valid_line,
    is_valid_parsed,
    split_fields,
    to_double,
)
from netusage.functions.names import is_csv, routing_direction
from netusage.schema import (
    DL,
    FIRST_HOUR_FIELD,
    HOUR_COLUMNS,
    HOURS,
    SERVICE_ID_FIELD,
    SPEED_FIELDS,
    UL,
    USAGE_DATE_FIELD,
    speed_columns,
)


def csv_files(files: DataFrame) -> DataFrame:
    """Landed objects that are usage CSV files (``.csv``, lower case)."""
    return files.where(is_csv(F.col("file_name"))).select("path", "delivery_id", "file_name", "length")


def tag_direction(files: DataFrame) -> DataFrame:
    """Direction of each usage CSV file from its name's third ``_`` token."""
    return csv_files(files).select("path", "file_name", routing_direction(F.col("file_name")).alias("direction"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each CSV file's header, tagged with the file's direction."""
    return lines.where((F.col("line_no") >= 1) & is_csv(F.col("file_name"))).withColumn(
        "direction", routing_direction(F.col("file_name"))
    )


def route_by_direction(lines: DataFrame) -> DataFrame:
    """Every data line in exactly one branch, UL or DL."""
    return data_lines(lines).select("direction", "path", "line_no", "line")


def branch(lines: DataFrame, direction: str) -> DataFrame:
    """The data lines of one direction."""
    return route_by_direction(lines).where(F.col("direction") == direction)


def with_validity(lines: DataFrame) -> DataFrame:
    """Data lines with ``is_valid``, the row contract of their direction."""
    return data_lines(lines).withColumn("is_valid", is_valid_line(F.col("line"), F.col("direction")))


def validate_usage_rows(lines: DataFrame) -> DataFrame:
    """Data lines that break their direction's row contract."""
    invalid = data_lines(lines).where(~is_valid_line(F.col("line"), F.col("direction")))
    return invalid.select(
        "path",
        "line_no",
        "direction",
        "line",
        field_count(F.col("line")).alias("field_count"),
        bad_field(F.col("line"), F.col("direction")).alias("bad_field"),
    )


def _field(fields: Column, index: int) -> Column:
    return F.get(fields, index)


def _speed(fields: Column, direction: Column, which: int) -> Column:
    return to_double(
        F.when(direction == F.lit(UL), _field(fields, SPEED_FIELDS[UL][which])).otherwise(
            _field(fields, SPEED_FIELDS[DL][which])
        )
    )


def _hours(fields: Column) -> list[Column]:
    return [to_double(_field(fields, FIRST_HOUR_FIELD + h)).alias(HOUR_COLUMNS[h]) for h in HOURS]


def valid_lines(lines: DataFrame) -> DataFrame:
    """Data lines that meet their direction's row contract."""
    return data_lines(lines).where(is_valid_line(F.col("line"), F.col("direction")))


def to_records(valid: DataFrame, keep: tuple[str, ...] = ("path", "line_no", "direction")) -> DataFrame:
    """Typed records of valid data lines with direction-free speed names.

    ``PEAK_KBPS`` and ``OFFPEAK_KBPS`` are fields 7 and 8 of UL lines and 5
    and 6 of DL lines; ``MB_USAGE_hh`` is field 9+hh.  Surplus fields are
    dropped.
    """
    fields = split_fields(F.col("line"))
    direction = F.col("direction")
    return valid.select(
        *keep,
        _field(fields, SERVICE_ID_FIELD).alias("SERVICE_ID"),
        _field(fields, USAGE_DATE_FIELD).alias("USAGE_DATE"),
        _speed(fields, direction, 0).alias("PEAK_KBPS"),
        _speed(fields, direction, 1).alias("OFFPEAK_KBPS"),
        *_hours(fields),
    )


def usage_records(lines: DataFrame) -> DataFrame:
    """Records of both directions: one per valid data line."""
    return to_records(valid_lines(lines))


def parse_direction(lines: DataFrame, direction: str) -> DataFrame:
    """Records of one direction under that direction's column names."""
    peak, offpeak = speed_columns(direction)
    valid = valid_lines(lines).where(F.col("direction") == direction)
    return to_records(valid, keep=("path", "line_no")).select(
        "path",
        "line_no",
        "SERVICE_ID",
        "USAGE_DATE",
        F.col("PEAK_KBPS").alias(peak),
        F.col("OFFPEAK_KBPS").alias(offpeak),
        *HOUR_COLUMNS,
    )


def parse_upload(lines: DataFrame) -> DataFrame:
    return parse_direction(lines, UL)


def parse_download(lines: DataFrame) -> DataFrame:
    return parse_direction(lines, DL)


def report_rows(data: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines as report input: parsed values and a ``valid`` flag.

    Unlike :func:`to_records` nothing is filtered: aggregates skip invalid
    rows themselves.  A filter would be pushed below the parsing and make
    Spark cast every field twice, once to check the line and once to keep
    the value; here each field is cast once and the check reuses the casts.
    ``data`` needs ``line`` and ``direction``.
    """
    fields = split_fields(F.col("line"))
    direction = F.col("direction")
    ul = direction == F.lit(UL)
    peak = F.when(ul, _field(fields, SPEED_FIELDS[UL][0])).otherwise(_field(fields, SPEED_FIELDS[DL][0]))
    offpeak = F.when(ul, _field(fields, SPEED_FIELDS[UL][1])).otherwise(_field(fields, SPEED_FIELDS[DL][1]))
    raw = ["_peak", "_offpeak", *[f"_{c}" for c in HOUR_COLUMNS]]
    parsed = data.select(
        *keep,
        "direction",
        "line",
        F.size(fields).alias("_n"),
        _field(fields, USAGE_DATE_FIELD).alias("USAGE_DATE"),
        peak.try_cast("double").alias("_peak"),
        offpeak.try_cast("double").alias("_offpeak"),
        *[_field(fields, FIRST_HOUR_FIELD + h).try_cast("double").alias(f"_{HOUR_COLUMNS[h]}") for h in HOURS],
    )
    valid = is_valid_parsed(F.col("line"), direction, F.col("_n"), [F.col(c) for c in raw])
    nan = F.lit(float("nan"))
    return parsed.select(
        *keep,
        "direction",
        "USAGE_DATE",
        valid.alias("valid"),
        F.coalesce(F.col("_peak"), nan).alias("PEAK_KBPS"),
        F.coalesce(F.col("_offpeak"), nan).alias("OFFPEAK_KBPS"),
        *[F.coalesce(F.col(f"_{c}"), nan).alias(c) for c in HOUR_COLUMNS],
    )


def usage_report_rows(lines: DataFrame) -> DataFrame:
    """Report input of every data line of both directions."""
    return report_rows(data_lines(lines))
