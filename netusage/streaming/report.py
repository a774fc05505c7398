"""The daily report kept up to date while usage files land.

Lines arrive as a stream of files in landing order (``path``,
``file_name``, ``line_no``, ``line``).  A streaming aggregation keeps the
report's running state per direction and raw date in the checkpoint's
state store; every micro-batch rewrites the small output table with the
complete current report.  The file source hands each file to exactly one
micro-batch, so no line is counted twice, and a restart resumes from the
checkpoint with the totals intact.  The state holds one row per
(direction, date), so it stays small however many lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netusage.operators.lines import usage_report_rows
from netusage.operators.reports import aggregate_report

# Spark would skip files a week older than the newest one seen.
ANY_AGE = "36500d"

LINES_SCHEMA = "path string, file_name string, line_no bigint, line string"

#: A backlog is worked off in at most so many micro-batches, of at least so many files.
MAX_BATCHES, MIN_FILES = 20, 50


def files_per_batch(backlog: int) -> int:
    """How many files to take at a time while ``backlog`` files wait.

    Each micro-batch costs some seconds whatever it holds, as it commits the state and
    rewrites the report.  So a larger backlog is taken in larger steps, not in more.
    """
    return max(MIN_FILES, -(-backlog // MAX_BATCHES))


def streaming_daily_report(
    spark: SparkSession,
    lines_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold all not yet seen line files into the report; return the report.

    A file is read however much older than the newest one it is.
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    report = aggregate_report(usage_report_rows(reader.parquet(lines_dir)), ["direction", "USAGE_DATE"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    # Every partition of the state commits with every micro-batch.  With one row for each
    # date, one per core is plenty.  A started query keeps the setting it began with.
    partitions = "spark.sql.shuffle.partitions"
    before = spark.conf.get(partitions)
    spark.conf.set(partitions, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        query = (
            report.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(partitions, before)
    query.awaitTermination()
    return spark.read.parquet(output_dir)
