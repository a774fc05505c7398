"""Prepare a text corpus for training: from all documents to a clean, balanced mix.

Each stage takes the documents that the one before kept, writes what it keeps as
Parquet, and so leaves nothing to repeat when an executor is lost later on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.llm.decontamination import drop_contaminated
from netusage.llm.line_duplicates import drop_repeated_lines
from netusage.llm.mixing import sample_to_targets
from netusage.llm.near_duplicates import drop_near_duplicates
from netusage.llm.quality import keep_good_documents
from netusage.session import new_work_dir
from netusage.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents of low quality, as learned from the table of labels."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without lines that stand in an earlier document, and without documents of which nothing is left."""
    cleaned = drop_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn to balanced shares of sources, languages and topics, with the copies to use of each.

    The mix has as many tokens as the documents it is drawn from.
    """
    return sample_to_targets(docs, budget=1.0)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_test_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        at = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
