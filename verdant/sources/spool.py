"""A resumable stream of lines that collectors send over the network.

A network connection can't be read twice, so lines are first appended to a spool,
a folder that all executors see, with one sub-folder per source.  Any tool that
stamps lines will do, for instance::

    nc collector.example 9999 | ts '%.s' >> /shared/spool/collector.example:9999/$(date +%F).log

The stream's offsets are the bytes read of each file.  They are part of the query's
checkpoint, so a stopped query goes on where it was, and a repeated batch reads the
same lines.  A line counts once its newline has been written; files are only ever
appended to, and may be deleted when no running query needs them any more.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Bytes that one task reads.
PART_BYTES = 64 << 20


@dataclass
class SpoolPart(InputPartition):
    """The lines that begin from ``start`` up to ``end`` in a file; ``first`` is the batch's own start."""

    path: str
    source: str
    start: int
    end: int
    first: int


def whole_lines_end(path: str, size: int, block: int = 1 << 16) -> int:
    """The position behind the last newline within the first ``size`` bytes."""
    with open(path, "rb") as file:
        while size > 0:
            begin = max(0, size - block)
            file.seek(begin)
            if (at := file.read(size - begin).rfind(b"\n")) >= 0:
                return begin + at + 1
            size = begin
    return 0


class SpoolReader(DataSourceStreamReader):
    def __init__(self, folder: str, part_bytes: int) -> None:
        self.folder, self.part_bytes = folder, part_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        ends = {}
        for source in sorted(os.listdir(self.folder)):
            for name in sorted(os.listdir(os.path.join(self.folder, source))):
                path = os.path.join(self.folder, source, name)
                ends[f"{source}/{name}"] = whole_lines_end(path, os.path.getsize(path))
        return ends

    def partitions(self, start: dict, end: dict) -> list[SpoolPart]:
        parts = []
        for name, stop in end.items():
            first = start.get(name, 0)
            for at in range(first, stop, self.part_bytes):
                parts.append(SpoolPart(os.path.join(self.folder, name), name.split("/")[0], at, min(at + self.part_bytes, stop), first))
        return parts

    def read(self, part: SpoolPart) -> Iterator[tuple]:
        with open(part.path, "rb") as file:
            if part.start > part.first:  # the line that reaches into this part belongs to the one before
                file.seek(part.start - 1)
                file.readline()
            else:
                file.seek(part.start)
            while file.tell() < part.end:
                stamp, _, line = file.readline().decode("utf-8", "replace").rstrip("\n").partition(" ")
                yield dt.datetime.fromtimestamp(float(stamp), dt.timezone.utc), part.source, line


class SpoolSource(DataSource):
    """Format ``line_spool`` with the options ``path`` and ``partBytes``."""

    @classmethod
    def name(cls) -> str:
        return "line_spool"

    def schema(self) -> str:
        return "received_at timestamp, source string, line string"

    def streamReader(self, schema) -> SpoolReader:
        return SpoolReader(self.options["path"], int(self.options.get("partBytes", PART_BYTES)))


def spooled_lines(spark: SparkSession, folder: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The line stream of a spool: ``received_at``, ``source`` (its sub-folder) and ``line``."""
    spark.dataSource.register(SpoolSource)
    return spark.readStream.format("line_spool").option("path", folder).option("partBytes", part_bytes).load()
