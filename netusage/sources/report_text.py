"""Report text outputs: one folder of headerless text lines per direction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.functions.render import parse_line, render_line
from netusage.schema import DIRECTIONS, GENERIC_REPORT_COLUMNS


def render_report_lines(report: DataFrame) -> DataFrame:
    """``direction``, ``USAGE_DATE`` and the rendered line of each report row.

    ``report`` has ``direction`` and the direction-free report columns, as
    :func:`netusage.operators.reports.daily_usage_report` returns them.
    """
    return report.select("direction", "USAGE_DATE", render_line(F.col("direction")).alias("line"))


def write_report_text(lines: DataFrame, out_dir: str) -> None:
    """Write ``(direction, line)`` rows as ``out_dir/direction=<D>/`` text.

    The whole output is replaced; a direction without rows still gets an
    empty folder, so readers find one output per direction.
    """
    spark = lines.sparkSession
    (
        lines.select("direction", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("direction")
        .text(out_dir)
    )
    written = {r["direction"] for r in read_text_lines(spark, out_dir).select("direction").distinct().collect()}
    for direction in DIRECTIONS:
        if direction not in written:
            spark.createDataFrame([], "line string").write.mode("overwrite").text(f"{out_dir}/direction={direction}")


def read_text_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines of a report text output with the direction they were read from."""
    return (
        spark.read.schema("line string, direction string")
        .option("lineSep", "\n")
        .text(out_dir)
        .select("direction", F.col("line"))
    )


def read_report_text(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed report rows (direction-free names) from a report text output."""
    lines = read_text_lines(spark, out_dir)
    parsed = lines.select("direction", parse_line(F.col("direction"), F.col("line")).alias("r"))
    return parsed.select("direction", *[F.col(f"r.{c}").alias(c) for c in GENERIC_REPORT_COLUMNS])
