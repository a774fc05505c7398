"""Monthly statements kept as a table that is read by month.

Each run adds its statements as a new version and then notes which month it
covers, so readers see a run only once it is complete, and a month that was
run again is replaced as a whole, even where nothing is left of it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.plans.outputs import write_partitioned

COLUMNS = "SERVICE_ID string, records bigint, usage_days bigint, ul_volume double, dl_volume double"


def write_statements(statements: DataFrame, output_dir: str, month: str | None = None) -> None:
    """Write the statements of one month (``yyyy-MM``), or of all; other months stay as they are."""
    spark, version = statements.sparkSession, time.time_ns()
    if month is not None:
        statements = statements.where(F.col("month") == month)
    tagged = statements.withColumn("version", F.lit(version).cast("bigint"))
    write_partitioned(tagged, f"{output_dir}/statements", ["month", "version"])
    run = spark.createDataFrame([(month, version)], "month string, version bigint")
    run.coalesce(1).write.mode("append").parquet(f"{output_dir}/runs")


def read_statements(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest statements of every month."""
    runs = spark.read.schema("month string, version bigint").parquet(f"{output_dir}/runs")
    full = runs.where("month is null").agg(F.max("version")).first()[0] or 0
    newest = runs.where("month is not null").groupBy("month").agg(F.max("version").alias("newest"))
    rows = spark.read.schema(f"{COLUMNS}, month string, version bigint").parquet(f"{output_dir}/statements")
    current = rows.join(newest, "month", "left").where(F.col("version") == F.greatest(F.coalesce("newest", F.lit(0)), F.lit(full)))
    return current.select("month", *[c.split()[0] for c in COLUMNS.split(", ")])
