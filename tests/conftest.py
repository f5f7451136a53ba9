import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.tables import create_literal_table
from tests.cohort import read_sample_schemas, write_edge_case_cohort, write_table

pytest.register_assert_rewrite("tests.support")

_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The tests run many tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST to check that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def schemas(small_dir: str) -> dict[str, pa.Schema]:
    return read_sample_schemas(small_dir)


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    cohort_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_cohort(cohort_dir, small_dir)
    return str(cohort_dir)


@pytest.fixture
def tables(schemas: dict[str, pa.Schema], tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes row dicts, keyed by table name, and returns the directory."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        for name, rows in rows_by_table.items():
            write_table(tmp_path / "input", name, rows, schemas[name])
        return str(tmp_path / "input")

    return write_tables


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_table(spark, rows, schema)
