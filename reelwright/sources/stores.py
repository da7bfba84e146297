"""Storage backends for named views: Parquet folders or relational database tables.

Both stage the new data and replace the existing view only once the write is complete.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from reelwright.sources.folders import count_glob_matches, join_path
from reelwright.sources.versioned import VersionedTable

# SQLSTATE codes for "no such table" in MySQL, PostgreSQL and Derby.
_TABLE_NOT_FOUND_SQLSTATES = ("42S02", "42P01", "42X05")

# Globs for entries that Spark does not treat as metadata, and for a view's files and versions.
_VISIBLE_GLOB = "[^_.]*"
_PARQUET_GLOB = "[^_.]*.parquet"
_VERSION_GLOB = "[0-9]*-whole-*-untagged"


class Store(Protocol):
    """A store of named views, each updated by full overwrite."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame | None:
        """Read the view, or return ``None`` if it does not exist."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Atomically overwrite the view with ``df``, which may be derived from the view itself."""


@dataclass(frozen=True)
class FolderStore:
    """Views stored as folders under one parent, each with a Parquet folder per version.

    A folder of plain Parquet files, such as another tool's output, is also accepted as a view.
    """

    spark: SparkSession
    folder: str
    _tables: dict[str, VersionedTable] = field(
        default_factory=dict, repr=False, compare=False
    )

    def path(self, name: str) -> str | None:
        """Return the view's current Parquet folder, or ``None`` if the view does not exist."""
        if versions := self._table(name).folders():
            return versions[-1]
        is_complete = self._count(name, _PARQUET_GLOB) and not self._count(
            name, "_temporary"
        )
        return join_path(self.folder, name) if is_complete else None

    def read(self, name: str) -> DataFrame | None:
        """Read all files in the view's current folder."""
        path = self.path(name)
        return self.spark.read.parquet(path) if path else None

    def replace(self, name: str, df: DataFrame) -> None:
        """Write a new version sorted by user or movie id. Fail if unrelated files are present."""
        table = self._table(name)
        if self._count(name, _VISIBLE_GLOB) > self._count(
            name, f"{{{_PARQUET_GLOB},{_VERSION_GLOB}}}"
        ):
            raise FileExistsError(
                f"{table.path} holds more than a view, so it is not replaced"
            )
        sort_key = _lookup_key(df)
        table.replace(df.sortWithinPartitions(sort_key) if sort_key else df)

    def _table(self, name: str) -> VersionedTable:
        table = VersionedTable(self.spark, join_path(self.folder, name))
        return self._tables.setdefault(name, table)

    def _count(self, name: str, pattern: str) -> int:
        return count_glob_matches(self.spark, join_path(self.folder, name), pattern)


@dataclass(frozen=True)
class JdbcStore:
    """Views stored as database tables. ``properties`` holds credentials and other JDBC options."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, name: str) -> DataFrame | None:
        """Read the table in parallel, range-partitioned by user or movie id."""
        df = self._open(name)
        if df is None or not (key := _lookup_key(df)):
            return df
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        column = dialect.quoteIdentifier(key)
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {name}) bounds"
        lower_bound, upper_bound = self._open(bounds_query).collect()[0]
        if lower_bound is None:
            return df
        return self.spark.read.jdbc(
            self.url,
            name,
            key,
            lower_bound,
            upper_bound,
            self.connections,
            properties=dict(self.properties),
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Load a staging table, then replace the target's rows in one transaction.

        If the columns are unchanged, the target keeps its indexes and grants.
        """
        staging_table = f"{name}_{uuid.uuid4().hex[:8]}"
        properties = dict(self.properties)
        try:
            writer = df.repartition(self.connections).write.option("batchsize", 10_000)
            writer.jdbc(self.url, staging_table, properties=properties)
            target_df = self._open(name)
            staging_df = self._open(staging_table)
            if target_df is None or target_df.columns != staging_df.columns:
                staging_df.limit(0).write.jdbc(self.url, name, "overwrite", properties)
            self._commit(
                f"DELETE FROM {name}",
                f"INSERT INTO {name} SELECT * FROM {staging_table}",
            )
        finally:
            if self._open(staging_table) is not None:
                self._commit(f"DROP TABLE {staging_table}")

    def _open(self, table: str) -> DataFrame | None:
        """Lazily read a table or subquery on one connection, or return ``None`` if not found."""
        try:
            return self.spark.read.jdbc(
                self.url, table, properties=dict(self.properties)
            )
        except Py4JJavaError as error:
            if self._sql_state(error.java_exception) in _TABLE_NOT_FOUND_SQLSTATES:
                return None
            raise

    def _commit(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _sql_state(self, error) -> str | None:
        sql_exception_class = self.spark._jvm.java.lang.Class.forName(
            "java.sql.SQLException"
        )
        while error is not None and not sql_exception_class.isInstance(error):
            error = error.getCause()
        return None if error is None else error.getSQLState()


def require_view(store: Store, name: str) -> DataFrame:
    """Read a view, raising ``FileNotFoundError`` if it does not exist."""
    df = store.read(name)
    if df is None:
        raise FileNotFoundError(f"The store has no '{name}' view")
    return df


def _lookup_key(df: DataFrame) -> str | None:
    return next((key for key in ("user_id", "movie_id") if key in df.columns), None)
