"""A uniform random shuffle into shards of exact sizes, in one exchange.

Under a uniform permutation, the row counts sent from each source partition to each target follow a
multivariate hypergeometric distribution. Sampling that count matrix, permuting each source,
exchanging rows and permuting each target therefore yields a uniform permutation (Gustedt,
"Efficient sampling of random permutations", 2008). Each shard is split into many target
partitions, so no task holds a whole shard.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortloom.llm.batches import (
    ROW_BYTES,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
)
from cohortloom.llm.frames import MAX_PARTITIONS
from cohortloom.sources.workspace import materialize, resolve_output_dir

# A source is a contiguous range of at most 2 ** 22 rows from one input partition.
_SOURCE_BITS = 22


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample without replacement from a population of any size and return per-category counts.

    Items are selected by Bernoulli sampling, and any surplus or shortfall is corrected the same
    way. Every step treats all items symmetrically, so the final sample is uniform.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - int(sampled.sum()):
        candidates = population - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(
            candidates, abs(shortfall) / candidates.sum()
        )
    return sampled


def sample_target_counts(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that ``source`` sends to each target partition.

    Target capacity is split recursively between two halves of the sources. Every split has its own
    seed, so tasks agree on the count matrix although each samples only the path to its own row.
    """
    low, high = 0, len(source_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = sample_hypergeometric(
            rng, target_sizes, int(source_sizes[low:middle].sum())
        )
        if source < middle:
            high, target_sizes = middle, lower_counts
        else:
            low = middle
            target_sizes = target_sizes - lower_counts
    return target_sizes


def assign_targets(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Randomly assign each row of ``source`` to a target partition, matching the sampled counts."""
    sorted_targets = parent_indices(
        sizes_to_offsets(sample_target_counts(source, source_sizes, target_sizes, seed))
    )
    return np.random.default_rng([seed, source, source + 1]).permutation(sorted_targets)


def _target_column(
    row_id: Column, source_stats: pa.Table, target_sizes: np.ndarray, seed: int
) -> Column:
    source_ids = source_stats["source"].to_numpy()
    source_sizes = source_stats["rows"].to_numpy()

    @arrow_udf("int")
    def sample_targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_source, assignments = None, None
        for row_ids in batches:
            row_sources, row_offsets = np.divmod(row_ids.to_numpy(), 1 << _SOURCE_BITS)
            target_ids = np.empty(len(row_ids), np.int32)
            for start, stop in pairwise(run_offsets(row_sources)):
                if row_sources[start] != current_source:
                    current_source = row_sources[start]
                    assignments = assign_targets(
                        int(np.searchsorted(source_ids, current_source)),
                        source_sizes,
                        target_sizes,
                        seed,
                    )
                target_ids[start:stop] = assignments[row_offsets[start:stop]]
            yield pa.array(target_ids)

    return sample_targets(row_id)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, target_bytes: int = 32 << 20
) -> DataFrame:
    """Shuffle ``docs`` and add ``shard`` and ``slot`` columns, replacing any with those names.

    Shard sizes differ by at most one row, with extra rows going to the lowest-numbered shards.
    Slots are contiguous from 0. Nulls and duplicate rows are assigned like any others, and empty
    input gives empty output. The result is deterministic for a given seed and input partitioning.
    The input is checkpointed first so that a retried task sees the rows that were counted.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    checkpointed = materialize(
        docs.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("row_no")
        )
    )
    source_stats = (
        checkpointed.groupBy(shiftright("row_no", _SOURCE_BITS).alias("source"))
        .agg(
            count("*").alias("rows"),
            F.sum(zeroifnull(octet_length("row.text")) + ROW_BYTES).alias("bytes"),
        )
        .toArrow()
        .sort_by("source")
    )
    base_size, remainder = divmod(int(source_stats["rows"].to_numpy().sum()), n_shards)
    desired_partitions = math.ceil(
        source_stats["bytes"].to_numpy().sum() / (n_shards * target_bytes)
    )
    partitions_per_shard = max(min(desired_partitions, MAX_PARTITIONS // n_shards), 1)
    slot_offsets = (
        np.outer(
            base_size + (np.arange(n_shards) < remainder),
            np.arange(partitions_per_shard + 1),
        )
        // partitions_per_shard
    )
    target = _target_column(
        col("row_no"), source_stats, np.diff(slot_offsets).ravel(), seed
    )

    shard = expr(f"int(target div {partitions_per_shard})")
    shard_size = (
        f"({base_size}L + int(target div {partitions_per_shard} < {remainder}))"
    )
    first_slot = expr(
        f"{shard_size} * (target % {partitions_per_shard}) div {partitions_per_shard}"
    )
    shuffle_window = Window.partitionBy("target").orderBy(
        xxhash64(lit(seed), "row_no"), "row_no"
    )
    output_row = col("row").withField("shard", shard).withField("slot", col("slot"))
    return (
        checkpointed.withColumn("target", target)
        .repartitionById(n_shards * partitions_per_shard, "target")
        .withColumn("slot", first_slot + row_number().over(shuffle_window) - 1)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write Parquet partitioned by shard and return a DataFrame that reads it back.

    Reading a shard's files in name order yields its rows in slot order. ``path`` must be a new
    directory (default: shared storage). Empty shards get no directory.
    """
    spark = sharded_docs.sparkSession
    path = resolve_output_dir(spark, path, "shards")
    sorted_docs = sharded_docs.sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(sharded_docs.schema).parquet(path)
