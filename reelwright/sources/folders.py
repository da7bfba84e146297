"""Hadoop file system helpers, plus scratch and checkpoint storage in the shared folder."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    return bool(_glob_status(spark, path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob. A missing folder has no matches."""
    return [
        status.getPath().toString()
        for status in _glob_status(spark, _join_glob(folder, pattern))
    ]


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths :func:`glob_paths` would return, without fetching each from the JVM."""
    return len(_glob_status(spark, _join_glob(folder, pattern)))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, jvm_path = hadoop_path(spark, folder)
    return file_system.getContentSummary(jvm_path).getLength()


def stream_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` in a form that file streams accept, converting a single file to a glob."""
    file_system, jvm_path = hadoop_path(spark, path)
    folder, name = posixpath.split(path)
    return (
        posixpath.join(folder, f"{{{name}}}") if file_system.isFile(jvm_path) else path
    )


def require_inputs(spark: SparkSession, **paths: str) -> None:
    """Raise ``FileNotFoundError`` naming every input whose path or glob matches nothing."""
    missing = [
        f"{name} ({path})" for name, path in paths.items() if not exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which all executors must be able to access.

    It may be unset only in local mode, which falls back to a temporary folder deleted on exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelwright-")
        file_system, jvm_path = hadoop_path(spark, folder)
        file_system.deleteOnExit(jvm_path)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = join_path(shared_folder(spark), f"reelwright-{uuid.uuid4().hex}")
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new :func:`scratch_folder` and delete it when the ``with`` block exits."""
    folder = scratch_folder(spark)
    file_system, jvm_path = hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        file_system.delete(jvm_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Run :func:`checkpoint`, then immediately delete the upstream shuffle files.

    Otherwise they remain until the driver runs garbage collection, and accumulate in loops.
    """
    checkpointed_df = checkpoint(rows)
    source_rdd = rows.rdd
    # Spark only cleans dependencies it has already resolved; toDebugString() resolves them.
    source_rdd.toDebugString()
    source_rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def temporary_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of :func:`checkpoint_and_release` and delete its files on block exit."""
    checkpointed_df = checkpoint_and_release(rows)
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    file_system, jvm_path = hadoop_path(rows.sparkSession, checkpoint_path)
    try:
        yield checkpointed_df
    finally:
        file_system.delete(jvm_path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet under ``folder`` (default: scratch space) and read them back.

    Unlike :func:`checkpoint`, this allows pruned reads and gives accurate size statistics.
    """
    spark = rows.sparkSession
    path = _unique_path(spark, folder)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, folder: str | None = None, *, key: str, buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so a join on ``key`` shuffles only the other side.

    ``rows`` should have one partition per bucket; otherwise every task writes to every bucket.
    """
    spark = rows.sparkSession
    table_name = f"reelwright_{uuid.uuid4().hex}"
    path = _unique_path(spark, folder)
    rows.write.bucketBy(buckets, key).saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        # The table is only needed to read the buckets back. It is external, so its files remain.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _unique_path(spark: SparkSession, folder: str | None) -> str:
    return join_path(folder or scratch_folder(spark), f"rows-{uuid.uuid4().hex}")


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    file_system, jvm_path = hadoop_path(spark, pattern)
    return file_system.globStatus(jvm_path) or []


def _join_glob(folder: str, pattern: str) -> str:
    """Join ``folder`` and ``pattern``, escaping any glob characters in ``folder``."""
    return join_path(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder), pattern)
