"""Test helpers for comparing Spark results with DuckDB output and hand-written expected rows."""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.schemas import TABLE_SCHEMAS


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert rows to an Arrow table; ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(tables.get(name, []), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for index, (left, right) in enumerate(zip(actual_rows, expected_rows)):
        assert left == right or _is_close(
            left, right
        ), f"row {index}: {left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows(actual, to_sorted_tuples(expected))


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails with the message "stopped" when ``df`` is evaluated."""
    return df.where("assert_true(spark_partition_id() < 0, 'stopped') IS NULL")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan for ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def iter_shuffled_columns(df: DataFrame) -> Iterator[list[str]]:
    """Yield the columns of each shuffle in the plan, excluding shuffles upstream of cached data."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames())


def count_rows_scanned(spark: SparkSession, job_group: str) -> int:
    """Return the number of input rows read by the jobs in ``job_group``."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, job_group))


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        spark.sparkContext.setJobGroup("tests", "everything else")
    return sum(stage.shuffleWriteBytes() for stage in _get_stages(spark, job_group))


def get_shuffle_ids_on_disk(spark: SparkSession) -> set[str]:
    """Return the IDs of shuffles with files in a local session's scratch directories."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = [
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*.data")
    ]
    return {file.name.split("_")[1] for file in files}


def assert_no_python_execution(df: DataFrame) -> None:
    """Assert that the plan for ``df`` runs no Python on the executors."""
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))


def _get_stages(spark: SparkSession, job_group: str) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
