"""The landing tables as the daily job finds them.

``delivery_slots`` has one row per expected daily delivery, ``landing_files``
one row per landed object and ``usage_lines`` one row per text line of each
landed file.  Each table is a Parquet dataset named after it under a common
folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


#: Setting with the number of partitions to spread each table over as it is read.
SPREAD = "spark.netusage.readPartitions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, as its files divide it.

    A table written as one file with one row group is read by a single task.  Where
    that is the case, the setting ``SPREAD`` deals its rows out to more; unset, no
    table is shuffled.
    """
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(SPREAD, None)
    return table.repartition(int(partitions)) if partitions else table


@dataclass(frozen=True)
class Landing:
    """Lazily read handles on the three landing tables."""

    spark: SparkSession
    data_dir: str

    @property
    def slots(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "delivery_slots")

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "landing_files")

    @property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "usage_lines")
