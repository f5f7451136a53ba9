"""Audit the fixity of replicated WARC files using Merkle trees.

Each leaf hashes the records that start within one byte range, and each internal node hashes its
children in order. Tree structure depends on byte offsets rather than record numbers, so localized
corruption leaves other branches unchanged. The audit compares roots and descends only into
branches that differ or contain corrupt records.
"""

import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    shiftright,
    size,
    sort_array,
    substr,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.functions.names import string_array_literal
from cohortloom.llm.batches import Batches
from cohortloom.llm.frames import MAX_PARTITIONS
from cohortloom.llm.warc import ArchiveReader, Extent, compute_digest, extents
from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.sources.folders import has_extension, read_files
from cohortloom.sources.listing import Tree, locate
from cohortloom.sources.storage import qualify_path, is_folder
from cohortloom.sources.workspace import materialize, resolve_output_dir

# 64 KiB leaves under three levels with a fan-out of 256 cover files up to 1 TiB.
RANGE_BYTES = 1 << 16
_FANOUT_BITS = 8
_ROOT_LEVEL = 3
MAX_ARCHIVE_BYTES = RANGE_BYTES << _FANOUT_BITS * _ROOT_LEVEL
_NODE_BATCH_SIZE = 256
_TASK_BYTES = 64 << 20

_TREE_SCHEMA = (
    "replica string, archive string, node long, digest binary, flawed boolean, "
    "extents array<struct<offset: long, length: long, intact: boolean, "
    "record_id: string, uri: string, oversized: boolean, digest: binary>>, level int"
)
_COPY_KEYS = ["archive", "replica"]
_EXTENSIONS = ("warc", "warc.gz")


def _list_archives(spark: SparkSession, folder: str, load_content: bool) -> DataFrame:
    if not is_folder(spark, folder):
        raise FileNotFoundError(f"the replica {folder} is no folder")
    if load_content:
        root = qualify_path(spark, folder).rstrip("/")
        relative_path = substr("file_path", lit(len(root) + 2))
        files = read_files(spark, root, _EXTENSIONS)
        return files.select(
            relative_path.alias("archive"), col("body").alias("content")
        )
    if (tree := Tree.at(spark, folder)) is None:
        raise ValueError(
            f"tasks cannot stream the files of {folder}; have them loaded instead"
        )
    files = tree.files(spark).where(has_extension(col("name"), _EXTENSIONS))
    # Repartition so that large archives get their own task and small ones are batched together.
    file_count, total_bytes = files.agg(count("*"), zeroifnull(F.sum("size"))).first()
    num_tasks = max(total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    repartitioned = files.repartition(
        min(num_tasks, max(file_count, 1), MAX_PARTITIONS)
    )
    return repartitioned.select("name", concat(lit(f"{tree.root}/"), "name")).toDF(
        "archive", "uri"
    )


def read_replicas(
    spark: SparkSession, folders: Mapping[str, str], load_content: bool = False
) -> DataFrame:
    """List the WARC files under each replica's folder as ``replica``, ``archive`` and ``uri``.

    Archives are identified by their path relative to the folder. The listing is recursive, matches
    extensions case-insensitively, and includes hidden and empty files. ``load_content`` returns each
    file's ``content`` instead of its ``uri``. Use it for file systems that Spark supports but Arrow
    does not; each file must fit in a task's memory.
    """
    replica_dfs = (
        _list_archives(spark, folder, load_content).select(
            lit(replica).alias("replica"), "*"
        )
        for replica, folder in folders.items()
    )
    return reduce(DataFrame.union, replica_dfs)


def _open(source: str | bytes | None) -> pa.NativeFile:
    if not isinstance(source, str):
        return pa.BufferReader(source or b"")
    filesystem, path = locate(source)
    return filesystem.open_input_file(path)


def _build_node(
    level: int, node_id: int, children: list[tuple[int, bytes]], is_corrupt: bool
) -> dict:
    payload = b"".join(
        struct.pack(">Q", position) + digest for position, digest in children
    )
    digest = hashlib.sha256(bytes([level]) + payload).digest()
    return {"level": level, "node": node_id, "digest": digest, "flawed": is_corrupt}


def _build_leaf(
    node_id: int, leaf_extents: Iterable[Extent], archive: ArchiveReader
) -> dict:
    records = []
    for extent in leaf_extents:
        digest = compute_digest(
            "sha256", archive.pieces(extent.offset, extent.offset + extent.length)
        )
        records.append({**extent._asdict(), "digest": digest})
    children = [(record["offset"], record["digest"]) for record in records]
    is_corrupt = not all(record["intact"] for record in records)
    return {**_build_node(0, node_id, children, is_corrupt), "extents": records}


def _build_branch(level: int, node_id: int, nodes: list[dict]) -> dict:
    children = [(node["node"], node["digest"]) for node in nodes]
    return _build_node(level, node_id, children, any(node["flawed"] for node in nodes))


def iter_tree_nodes(archive: ArchiveReader) -> Iterator[dict]:
    """Yield a file's Merkle tree nodes bottom-up. Nodes covering unreadable bytes are ``flawed``."""
    if archive.size > MAX_ARCHIVE_BYTES:
        raise ValueError(f"one tree covers at most {MAX_ARCHIVE_BYTES} bytes")
    by_range = groupby(extents(archive), lambda extent: extent.offset // RANGE_BYTES)
    nodes = []
    for node_id, leaf_extents in by_range if archive.size else [(0, [])]:
        leaf = _build_leaf(node_id, leaf_extents, archive)
        yield leaf
        nodes.append(leaf | {"extents": None})
    for level in range(1, _ROOT_LEVEL + 1):
        by_parent = groupby(nodes, lambda node: node["node"] >> _FANOUT_BITS)
        nodes = [
            _build_branch(level, node_id, list(children))
            for node_id, children in by_parent
        ]
        yield from nodes


def build_merkle_trees(files: DataFrame, path: str | None = None) -> DataFrame:
    """Build a Merkle tree for each file, write the nodes to ``path``, and return them.

    ``path`` must be a new folder and defaults to one in shared storage. ``files`` has ``replica``,
    ``archive``, and either binary ``content`` or a ``uri`` that a task streams a few megabytes at a
    time. Null names are treated as empty strings, and a null content or URI as an empty file. Trees
    built in different runs or at different sites can be unioned and audited together.
    """
    schema = to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA))

    def hash_files(batches: Batches) -> Batches:
        for batch in batches:
            for replica, archive, source in zip(*batch.columns):
                file_keys = {
                    "replica": replica.as_py() or "",
                    "archive": archive.as_py() or "",
                }
                with _open(source.as_py()) as file:
                    nodes = (
                        file_keys | node
                        for node in iter_tree_nodes(ArchiveReader(file))
                    )
                    while node_batch := list(islice(nodes, _NODE_BATCH_SIZE)):
                        yield pa.RecordBatch.from_pylist(node_batch, schema)

    path = resolve_output_dir(files.sparkSession, path, "fixity-trees")
    source_expr = "binary(content)" if "content" in files.columns else "string(uri)"
    inputs = files.selectExpr("string(replica)", "string(archive)", source_expr)
    inputs.mapInArrow(hash_files, _TREE_SCHEMA).write.partitionBy("level").parquet(path)
    return files.sparkSession.read.schema(_TREE_SCHEMA).parquet(path)


def find_suspect_leaves(trees: DataFrame, archive_replicas: DataFrame) -> DataFrame:
    """Traverse the trees top-down to find leaves that are corrupt or differ between replicas."""
    suspect_nodes = archive_replicas.selectExpr(
        "archive", "0L AS parent", "size(holders) AS copies"
    )
    has_mismatch = expr(
        "size(collect_set(digest)) > 1 OR size(collect_set(replica)) < copies"
    )
    for level in range(_ROOT_LEVEL, -1, -1):
        suspect_nodes = broadcast_if_small(
            trees.where(col("level") == level)
            .withColumn("parent", shiftright("node", _FANOUT_BITS))
            .join(suspect_nodes, ["archive", "parent"])
            .groupBy("archive", "node", "copies")
            .agg((has_mismatch | F.max("flawed")).alias("suspect"))
            .where("suspect")
            .select("archive", col("node").alias("parent"), "copies")
        )
    leaves = trees.where(col("level") == 0).withColumn("parent", col("node"))
    return leaves.join(suspect_nodes, ["archive", "parent"], "semi").drop("parent")


def _classify_fault(replica_version: Column, versions: Column) -> Column:
    """Classify a replica's record against all ``versions`` at that offset, ranked best first."""
    best, runner_up = versions[0], get(versions, 1)
    absent_by_consensus = size("holders") - size(flatten(versions.held_by)) > best.votes
    return (
        when(
            replica_version.isNull(),
            when(best.intact & ~absent_by_consensus, "missing"),
        )
        .when(replica_version.oversized, "unchecked")
        .when(~replica_version.intact, "damaged")
        .when(absent_by_consensus, "extra")
        .when(replica_version.votes < best.votes, "altered")
        .when(runner_up.intact & (runner_up.votes == best.votes), "disputed")
    )


def _build_findings(leaves: DataFrame, archive_replicas: DataFrame) -> DataFrame:
    records = materialize(leaves.select(*_COPY_KEYS, inline("extents")))
    metadata_cols = ("digest", "length", "record_id", "uri")
    votes = size("held_by").alias("votes")
    version = F.struct("intact", votes, *metadata_cols, "oversized", "held_by")
    versions_by_offset = (
        records.groupBy("archive", "offset", "intact", "oversized", *metadata_cols)
        .agg(sort_array(collect_set("replica")).alias("held_by"))
        .groupBy("archive", "offset")
        .agg(sort_array(collect_list(version), asc=False).alias("versions"))
        .join(archive_replicas, "archive")
        .withColumn("replica", explode("holders"))
    )
    versions = col("versions")
    replica_version = col("own")
    finding = col("finding")
    matching_versions = F.filter(
        versions, lambda v: array_contains(v.held_by, col("replica"))
    )
    is_repairable = finding.isin("missing", "damaged", "altered") & versions[0].intact
    findings = (
        versions_by_offset.withColumn("own", get(matching_versions, 0))
        .withColumn("finding", _classify_fault(replica_version, versions))
        .where(finding.isNotNull())
        .select(
            *_COPY_KEYS,
            "finding",
            "offset",
            *(
                coalesce(replica_version[name], versions[0][name]).alias(name)
                for name in metadata_cols
            ),
            when(is_repairable, versions[0].held_by[0]).alias("repair_from"),
        )
    )

    # Report a missing record found at another offset as moved, and drop its "extra" finding there.
    actual_offsets = records.groupBy(*_COPY_KEYS, "digest").agg(
        F.min("offset").alias("lies_at")
    )
    is_moved = (finding == "missing") & col("lies_at").isNotNull()
    return (
        findings.join(actual_offsets, [*_COPY_KEYS, "digest"], "left")
        .withColumn(
            "has_moved", F.max(is_moved).over(Window.partitionBy(*_COPY_KEYS, "digest"))
        )
        .where((finding != "extra") | ~col("has_moved"))
        .select(
            *_COPY_KEYS,
            when(is_moved, "moved").otherwise(finding).alias("finding"),
            "offset",
            *metadata_cols[1:],
            when(is_moved, col("lies_at")).alias("moved_to"),
            "repair_from",
        )
    )


def audit_replicas(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Report one row per fault in each archive replica, or one ``intact`` row if it has none.

    Returns ``archive``, ``replica``, ``root``, ``finding``, ``offset``, ``length``, ``record_id``,
    ``uri``, ``moved_to`` and ``repair_from``. At each offset, the readable record present in the
    most replicas is the reference. A faulty record is ``damaged`` (unreadable, or failing its own
    checksum), ``altered``, ``missing``, ``moved`` or ``extra``; tied readable versions are all
    ``disputed``. Corruption is detected even if every replica shares it.

    An archive missing from one of ``replicas`` is reported as ``absent`` there. Files hashed twice
    count once, and empty input returns no rows. Records with headers over 1 MiB are ``unchecked``;
    compare the root hashes to see whether their replicas match.
    """
    roots = trees.where(col("level") == _ROOT_LEVEL).groupBy(_COPY_KEYS)
    roots = materialize(roots.agg(F.min(lower(F.hex("digest"))).alias("root")))
    archive_replicas = materialize(
        roots.groupBy("archive").agg(collect_set("replica").alias("holders"))
    )
    expected_replica = explode(
        array_union("holders", string_array_literal(replicas))
    ).alias("replica")
    default_finding = when(col("root").isNull(), "absent").otherwise("intact")
    # Findings can be skewed (one archive replica may account for a third of them), so keep them
    # on the side of the join that Spark can split.
    findings = materialize(
        _build_findings(find_suspect_leaves(trees, archive_replicas), archive_replicas)
    )
    without_findings = (
        archive_replicas.select("archive", expected_replica)
        .join(findings.select(_COPY_KEYS).distinct(), _COPY_KEYS, "anti")
        .join(roots, _COPY_KEYS, "left")
        .withColumn("finding", default_finding)
    )
    return without_findings.unionByName(
        join_on(findings, roots, _COPY_KEYS, "left"), allowMissingColumns=True
    )
