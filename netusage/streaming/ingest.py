"""Incremental daily ingest.

Landed files arrive as a stream.  Runs happen daily at 11:15 UTC and a file
belongs to the first run at or after it landed.  Each (delivery, run) is judged
exactly like a delivery of the daily batch job, over that run's files alone.

Every micro-batch judges the runs it touches, on its own files and those that came
for these runs in earlier micro-batches.  It reads no lines but theirs.  Its
outputs replace the earlier ones of the same runs together, so a
replayed micro-batch changes nothing, and the checkpoint makes a restart neither
repeat nor skip a file.  Without new files nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.functions.dates import next_run_at, utc_stamp
from netusage.plans.batch import FILES_SCHEMA, STATUS_SCHEMA, outputs, process_units, read_status
from netusage.session import shared_dir
from netusage.sources.landed_stream import stream_landed_files
from netusage.sources.text_files import landed_lines


def process_landed(batch: DataFrame, root: str, folder: str, output_dir: str) -> None:
    """Handle one micro-batch of landed files."""
    spark = batch.sparkSession
    run_stamp = utc_stamp(next_run_at(F.col("modified_at"), spark), spark)
    new = batch.withColumn("run_stamp", run_stamp).checkpoint()
    stamps = [row.run_stamp for row in new.select("run_stamp").distinct().collect()]
    if not stamps:
        return
    earlier = outputs(spark, output_dir).read("files", FILES_SCHEMA).where(F.col("run_stamp").isin(stamps))
    files = new.unionByName(earlier.join(new, ["path", "run_stamp"], "left_anti")).checkpoint()
    lines = landed_lines(spark, root, folder, since=files.agg(F.min("modified_at")).first()[0])
    lines = lines.join(files.select("path"), "path", "left_semi")
    process_units(spark, files.select("delivery_id", "run_stamp").distinct(), files, lines, output_dir, stamps)


def incremental_daily_ingest(spark: SparkSession, root: str, output_dir: str, checkpoint_dir: str, folder: str = "landing") -> DataFrame:
    """Process every file under ``root/folder`` not yet handled, then return the status of all runs.

    A file's delivery is the two folders above it.  Outputs are those of the daily batch job.
    """
    shared_dir(spark)
    out = outputs(spark, output_dir)
    out.create("files", FILES_SCHEMA)
    out.create("status", STATUS_SCHEMA)
    query = (
        stream_landed_files(spark, root, folder)
        .writeStream.foreachBatch(lambda batch, _: process_landed(batch, root, folder, output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_status(spark, output_dir)
