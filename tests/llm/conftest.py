from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm.pieces import PieceModel
from tests.llm.corpus import DOC_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def piece_model(spark: SparkSession) -> PieceModel:
    return PieceModel(spark)


@pytest.fixture
def corpus(table: Callable[..., DataFrame]) -> Callable[[list], DataFrame]:
    """Return a factory for document DataFrames with a few partitions and collision-prone columns."""
    return lambda rows: with_conflicting_columns(table(DOC_SCHEMA, *rows).coalesce(3))
