"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand

JOB_FAILURE = (PySparkException, Py4JJavaError)

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def _row_sort_key(row: Sequence) -> list:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return [
        *non_float_keys,
        *(f"{value + 0.0:.6g}" for value in row if isinstance(value, float)),
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and isinstance(got, float) == isinstance(wanted, float)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            raise AssertionError(f"got {actual_row}, expected {expected_row}")
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``actual`` has the schema and rows of ``sql`` run in DuckDB over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)]) for name, dtype, *_ in result.description
        ]
        assert actual.dtypes == expected_dtypes
        assert_rows_equal(actual, result.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_multiple_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable AQE coalescing so that small shuffles span multiple partitions, as large ones do."""
    return settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False})


def bfs_distances(start: Hashable, edges: Collection[tuple]) -> dict[Hashable, int]:
    """Return the minimum hop count from ``start`` to every other reachable node, using BFS."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {target for source, target in edges if source in frontier} - {
            start,
            *distances,
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter to ``df`` that fails any job evaluating it, simulating a cluster failure."""
    return df.filter(assert_true(rand(0) < 0, "stopped for the test").isNull())


def collect_with_shuffle_loss(df: DataFrame) -> list[tuple]:
    """Collect half the partitions of ``df``, drop all shuffle outputs, then collect the rest."""
    sc = df.sparkSession.sparkContext
    rdd = df.rdd.map(tuple)
    partitions = list(range(rdd.getNumPartitions()))
    rows_before = sc.runJob(rdd, list, partitions[::2])

    spark_env = sc._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)

    rows_after = sc.runJob(rdd, list, partitions[1::2])
    assert rows_before and rows_after
    return rows_before + rows_after


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``folder``."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` to a thread pool with the parameters of each selected test in the module.

    Query planning dominates small jobs, so running them concurrently is much faster.
    """
    pool = ThreadPoolExecutor(max_workers=5)
    selected = (item for item in request.session.items if item.module is request.module)
    try:
        yield {
            item.name: pool.submit(check, **item.callspec.params) for item in selected
        }
    finally:
        pool.shutdown(cancel_futures=True)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, total = [execution.executedPlan()], 0
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
    return total
