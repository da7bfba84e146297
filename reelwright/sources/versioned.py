"""Versioned Parquet tables for jobs that read their own output or may retry a write.

Each write goes to a new numbered folder and is committed only once Spark adds its ``_SUCCESS``
marker, so an interrupted write leaves the previous version readable. A write may carry a tag, such
as a micro-batch id, to make it idempotent: repeating the last write with the same tag is a no-op.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, substring_index
from pyspark.sql.types import StructType

from reelwright.distribution.partitioning import filter_by_keys
from reelwright.sources.folders import (
    glob_paths,
    folder_size_bytes,
    hadoop_path,
    join_path,
    scratch_folder,
)
from reelwright.sources.tables import empty_table

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    # Parquet skips whole pages, so a point lookup on the sort key reads this many rows.
    "parquet.page.row.count.limit": 2048,
}


class _Version(NamedTuple):
    """A single write, covering the versions from ``since`` through its own ``number``."""

    number: int
    since: int
    tag: str
    folder: str

    @classmethod
    def from_folder(cls, name: str) -> "_Version":
        number, kind, _, tag = name.split("-", 3)
        since = {"whole": "0", "part": number}.get(kind, kind.removeprefix("since"))
        return cls(int(number), int(since), tag, name)

    @classmethod
    def new(cls, number: int, since: int | None, tag: str | None) -> "_Version":
        kind = {0: "whole", None: "part"}.get(since, f"since{since}")
        return cls.from_folder(
            f"{number:010d}-{kind}-{uuid.uuid4().hex[:8]}-{tag or 'untagged'}"
        )


class VersionedTable:
    """A table with atomic overwrites and appends.

    Without a ``schema``, it uses the columns last written. Files are sorted by ``order``, so a
    filter on the first sort column skips most of the data. The table spans at most ``max_parts``
    folders; beyond that, the newest are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        order: Sequence[str] = (),
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.order = list(order)
        self.max_parts = max_parts
        self._written: list[_Version] = []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def folders(self) -> list[str]:
        """List the Parquet folders that hold the current rows, oldest first."""
        return [self._location(version) for version in self._current()]

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first write."""
        return self._rows(self._current())

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` and return its rows as stored."""
        versions = self._current()
        if len(versions) >= self.max_parts and versions[-1].tag != tag:
            self._merge_newest(versions)
            versions = self._current()
        return self._write(df, versions, None, tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it; return the stored rows."""
        return self._write(df, self._current(), 0, tag)

    def _current(self) -> list[_Version]:
        markers = glob_paths(self.spark, self.path, "[0-9]*-*-*-*/_SUCCESS")
        versions = [_Version.from_folder(marker.split("/")[-2]) for marker in markers]
        current = []
        for version in sorted(versions, reverse=True):
            if not current or version.number < current[-1].since:
                current.append(version)
        return current[::-1]

    def _merge_newest(self, versions: Sequence[_Version]) -> None:
        """Compact parts, starting at the oldest that is no larger than all later ones combined.

        This avoids rewriting a large part until an equal amount of new data has been written.
        """
        sizes = [
            folder_size_bytes(self.spark, self._location(version))
            for version in versions
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        df = self._rows(versions[start:])
        compacted_df = (
            df.repartitionByRange(*self.order) if self.order else df.hint("rebalance")
        )
        self._write(compacted_df, versions, versions[start].since, None)

    def _write(
        self,
        df: DataFrame,
        versions: Sequence[_Version],
        since: int | None,
        tag: str | None,
    ) -> DataFrame:
        """Write the next version, retaining the versions it supersedes for in-flight readers.

        Previously superseded versions are deleted if this instance wrote them; versions from
        earlier runs are never deleted.
        """
        if versions and versions[-1].tag == tag:
            return self._scan(versions[-1:])
        version = _Version.new(versions[-1].number + 1 if versions else 0, since, tag)
        if self.schema:
            df = df.to(StructType.fromDDL(self.schema))
        if self.order:
            df = df.sortWithinPartitions(self.order)
        df.write.options(**_WRITE_OPTIONS).parquet(self._location(version))
        if since is not None:
            for stale_version in set(self._written) - set(versions):
                file_system, jvm_path = hadoop_path(
                    self.spark, self._location(stale_version)
                )
                file_system.delete(jvm_path, True)
                self._written.remove(stale_version)
        self._written.append(version)
        return self._scan([version], df.schema)

    def _rows(self, versions: Sequence[_Version]) -> DataFrame:
        return self._scan(versions)

    def _scan(
        self, versions: Sequence[_Version], written_schema: StructType | None = None
    ) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self.schema)
        schema = self.schema or written_schema
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(self._location, versions))

    def _location(self, version: _Version) -> str:
        return join_path(self.path, version.folder)


class KeyedTable(VersionedTable):
    """A table with one row per key. An upsert writes only the rows that changed.

    Data skipping uses the first of the ``keys``, so time-series tables should list time first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_parts: int = 16,
    ):
        super().__init__(spark, path, schema, keys, max_parts)
        self.keys = list(keys)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the latest row for each key, optionally limited to the keys in ``matching``."""
        return self._rows(self._current(), matching)

    def upsert(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Insert or update the rows of ``df`` by key and return them as stored."""
        return self.append(df, tag)

    def add(self, increments: DataFrame, tag: str | None = None) -> DataFrame:
        """Add ``increments`` to the stored totals by key, summing every non-key column."""
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        combined_df = increments.unionByName(self.read(matching=increments))
        return self.upsert(combined_df.groupBy(self.keys).agg(*sums), tag)

    def _rows(
        self, versions: Sequence[_Version], matching: DataFrame | None = None
    ) -> DataFrame:
        if not versions:
            return self._scan([])
        version_number = substring_index(
            substring_index("_metadata.file_path", "/", -2), "-", 1
        )
        df = self._scan(versions).withColumn("_version", version_number.cast("bigint"))
        if matching is not None:
            df = filter_by_keys(df, matching, *self.keys)
        if len(versions) > 1:
            newest_first = Window.partitionBy(self.keys).orderBy(desc("_version"))
            df = df.withColumn("_age", row_number().over(newest_first)).filter(
                "_age = 1"
            )
        return df.drop("_version", "_age")


def write_sorted_snapshot(df: DataFrame, key: str) -> DataFrame:
    """Write a sorted scratch snapshot so small ``filter_by_keys`` lookups avoid a full scan."""
    table = VersionedTable(
        df.sparkSession, scratch_folder(df.sparkSession), order=[key]
    )
    return table.replace(df.repartitionByRange(key))
