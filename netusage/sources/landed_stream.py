"""A stream of landed files: one row for each object in a folder, in the order of landing.

Spark's own file streams pass over files without content, which the daily gate must
count.  This source lists a folder and hands out what was modified since the
last micro-batch, of any size and name.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from netusage.sources.text_files import _entries, _file_system

#: Seconds for which a file must have stayed as it is.  A later one can't have the same time then.
SETTLED = 2


class Folder(InputPartition):
    """What one task lists: a folder, with or without all below it, and the times between which files count."""

    def __init__(self, path: str, recursive: bool, after: int, until: int):
        self.path, self.recursive, self.after, self.until = path, recursive, after, until


class LandedFilesReader(DataSourceStreamReader):
    def __init__(self, root: str, folder: str):
        self.root, self.at = root, f"{root.rstrip('/')}/{folder}".rstrip("/")

    def _micros(self, modified_at) -> int:
        return round(modified_at.timestamp() * 1_000_000)

    def initialOffset(self) -> dict:
        return {"until": -(1 << 62)}

    def latestOffset(self) -> dict:
        filesystem, base = _file_system(self.at)
        settled = (time.time() - SETTLED) * 1_000_000
        times = (self._micros(modified_at) for _, _, _, modified_at in _entries(filesystem, base, recursive=True))
        return {"until": max((t for t in times if t <= settled), default=-(1 << 62))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        filesystem, base = _file_system(self.at)
        folders = [path for path, is_file, _, _ in _entries(filesystem, base) if not is_file]
        times = start["until"], end["until"]
        return [Folder(base, False, *times), *(Folder(path, True, *times) for path in folders)]

    def read(self, partition: Folder) -> Iterator[tuple]:
        filesystem, _ = _file_system(self.at)
        prefix = len(_file_system(self.root)[1].rstrip("/")) + 1
        for path, is_file, length, modified_at in _entries(filesystem, partition.path, partition.recursive):
            if is_file and partition.after < self._micros(modified_at) <= partition.until:
                parts = path[prefix:].split("/")
                yield path[prefix:], "/".join(parts[-3:-1]) if len(parts) >= 3 else None, parts[-1], length, modified_at


class LandedFiles(DataSource):
    """Options: ``root``, below which paths are given, and ``folder`` with the landed files."""

    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> str:
        return "path string, delivery_id string, file_name string, length bigint, modified_at timestamp"

    def streamReader(self, schema) -> LandedFilesReader:
        return LandedFilesReader(self.options["root"], self.options["folder"])


def stream_landed_files(spark: SparkSession, root: str, folder: str = "landing") -> DataFrame:
    """The files under ``root/folder`` as a stream, with the columns of :func:`netusage.sources.text_files.landed_files`."""
    spark.dataSource.register(LandedFiles)
    return spark.readStream.format("landed_files").option("root", root).option("folder", folder).load()
