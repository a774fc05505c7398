"""Quality checks on landed files and their lines.

They explain why a report looks the way it does: repeated and resent data,
shifted fields, dates in odd forms, late rows and invalid lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from netusage.functions.dates import is_standard_date, usage_day
from netusage.functions.fields import field_count, split_fields
from netusage.functions.names import is_csv, name_date, routing_direction
from netusage.operators.lines import data_lines, report_rows
from netusage.operators.reports import valid_groups
from netusage.operators.services import service_rows


def repeated_usage_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose exact text occurs two or more times in one file.

    A first aggregation counts a 64-bit hash of (path, line), so only eight
    bytes per distinct line and task cross the shuffle instead of the text.
    Only lines whose hash occurs twice or more are then grouped by their
    exact text, which settles hash collisions; when those candidates are
    few, adaptive execution broadcasts them and the lines are not shuffled.
    """
    data = data_lines(lines).select("path", "line_no", "line").withColumn("k", F.xxhash64("path", "line"))
    candidates = data.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("k")
    grouped = data.join(candidates, "k", "left_semi").groupBy("path", "line").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no")
    )
    return grouped.where(F.col("occurrences") >= 2)


def nonstandard_usage_dates(lines: DataFrame) -> DataFrame:
    """Date texts (field 1) that are not zero-padded real dd/MM/yyyy dates."""
    fields = split_fields(F.col("line"))
    dated = data_lines(lines).where(F.size(fields) >= 2).select("path", F.get(fields, 1).alias("usage_date"))
    odd = dated.where(~is_standard_date(F.col("usage_date")))
    return odd.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("path").alias("files")
    )


def late_usage_records(lines: DataFrame) -> DataFrame:
    """Per file named with a date, data lines dated before or after it."""
    named = data_lines(lines).withColumn("name_date", name_date(F.col("file_name"))).where(
        F.col("name_date").isNotNull()
    )
    day = usage_day(F.get(split_fields(F.col("line")), 1))
    dated = named.select("path", "name_date", day.alias("day"))
    return dated.groupBy("path", "name_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("day") < F.col("name_date"), F.lit(1))).alias("earlier"),
        F.count(F.when(F.col("day") > F.col("name_date"), F.lit(1))).alias("later"),
        F.count(F.when(F.col("day").isNull(), F.lit(1))).alias("unreadable"),
    )


def field_count_audit(lines: DataFrame) -> DataFrame:
    """Per file, how many data lines have each field count."""
    counted = data_lines(lines).select("path", field_count(F.col("line")).alias("field_count"))
    return counted.groupBy("path", "field_count").agg(F.count(F.lit(1)).alias("lines"))


def file_profile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per usage CSV file: direction, line counts, invalid lines, usage dates."""
    csv_lines = lines.where(is_csv(F.col("file_name"))).withColumn("direction", routing_direction(F.col("file_name")))
    rows = report_rows(csv_lines, keep=("path", "line_no"))
    is_data = F.col("line_no") >= 1
    date = F.when(is_data & F.col("valid"), F.col("USAGE_DATE"))
    per_file = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_data, F.lit(1))).alias("data_lines"),
        F.count(F.when(is_data & ~F.col("valid"), F.lit(1))).alias("invalid_lines"),
        F.count_distinct(date).alias("usage_dates"),
    )
    csv = files.where(is_csv(F.col("file_name"))).select(
        "path", "delivery_id", routing_direction(F.col("file_name")).alias("direction"), "length"
    )
    out = csv.join(per_file, "path", "left")
    counts = ["lines", "data_lines", "invalid_lines", "usage_dates"]
    return out.select(
        "path", "delivery_id", "direction", "length", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per CSV file with data lines: line count and a content fingerprint.

    The fingerprint is two independent 64-bit hashes of every (line_no,
    line) pair combined by XOR, plus the total text length; line numbers are
    unique within a file, so equal files give equal fingerprints and any
    difference changes them with overwhelming probability.
    """
    csv_lines = lines.where(is_csv(F.col("file_name")))
    return csv_lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("last_line_no"),
        F.sum(F.length("line")).alias("n_chars"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("fp1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("content"))).alias("fp2"),
    ).where(F.col("last_line_no") >= 1)


def resent_files(slots: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that repeat a same-named file of the same feed with equal content."""
    prints = file_fingerprints(lines)
    meta = files.join(slots.select("delivery_id", "feed_id"), "delivery_id").select(
        "path", "delivery_id", "file_name", "modified_at", "feed_id"
    )
    keyed = meta.join(prints, "path")
    content = ["feed_id", "file_name", "n_lines", "n_chars", "fp1", "fp2"]
    groups = keyed.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.col("path"), F.struct(F.col("modified_at"), F.col("path"))).alias("original_path"),
    ).where(F.col("copies") >= 2)
    return keyed.join(groups, content).select("path", "delivery_id", "file_name", "copies", "original_path")


def service_id_variants(lines: DataFrame) -> DataFrame:
    """Services written in more than one raw form, with records per form."""
    rows = service_rows(lines).where(F.col("service").isNotNull()).withColumnRenamed("SERVICE_ID", "raw_id")
    forms = valid_groups(rows, ["service", "raw_id"], [F.count(F.when(F.col("valid"), F.lit(1))).alias("records")])
    per_service = Window.partitionBy("service")
    counted = forms.withColumn("forms", F.count(F.lit(1)).over(per_service))
    return counted.where(F.col("forms") >= 2).select(F.col("service").alias("SERVICE_ID"), "raw_id", "records")
