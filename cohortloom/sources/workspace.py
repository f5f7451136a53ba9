"""Helpers for the shared directory that holds checkpoints and default job output."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, NumericType, StructField

from cohortloom.functions.names import column
from cohortloom.sources.storage import qualify_path, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_TASK_BYTES = 32 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortloom-")
    # The session config may differ from the directory the SparkContext was started with.
    active_dir = sc.getCheckpointDir()
    if active_dir is None or not join_path(active_dir, "").startswith(
        join_path(qualify_path(spark, checkpoint_dir), "")
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return str(output_dir)
    return join_path(
        get_checkpoint_dir(spark), "cohortloom", f"{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _estimate_value_bytes(field: StructField) -> Column:
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, NumericType):
        return lit(16)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 16 + 8 * zeroifnull(array_size(value)).cast("long")
    return 16 + zeroifnull(octet_length(value.cast("string"))).cast("long")


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Run :func:`materialize` and also return the estimated ``bytes`` and any extra ``metrics``.

    Metrics are observed without a second pass over the data. Small partitions are coalesced.
    """
    size_bytes = zeroifnull(F.sum(sum(map(_estimate_value_bytes, df.schema))))
    observation = Observation()
    metric_exprs = (
        expr.alias(name) for name, expr in {"bytes": size_bytes, **metrics}.items()
    )
    checkpointed_df = materialize(df.observe(observation, *metric_exprs))
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed_df.coalesce(max(observation.get["bytes"] // _TASK_BYTES, cores)),
        observation.get,
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
