"""Near-duplicate document clustering by weighted Jaccard similarity of shingles.

Exact duplicates are first collapsed into one node. Nodes that share a band of their BagMinHash
signatures are grouped under the LSH bucket's minimum node ID (the leader), and each group is
compared exactly in size-bounded tiles. Each tile returns a spanning forest, so no step enumerates
all pairs in a group. Groups that span multiple tiles and still contain multiple components are
regrouped by their rarest shingles (prefix filtering), which loses no edges.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from cohortloom.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from cohortloom.llm.batches import (
    Batches,
    rebatch_by_bytes,
    sizes_to_offsets,
    list_array,
    concat_ranges,
)
from cohortloom.llm.components import connected_components, update_components
from cohortloom.llm.frames import match_documents, text_digest, select_text_columns
from cohortloom.llm.prefix_filter import find_candidate_groups
from cohortloom.operators.dedup import dedup_first
from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.sources.workspace import materialize_with_metrics

_SIGNATURE_BATCH_BYTES = 1 << 20
# Minimum size counted for each text, which bounds the number of texts per tile.
_MIN_BYTES = 1 << 10
# First-pass tiles replicate only the leader, so they can be small enough to distribute evenly.
_FIRST_TILE_TEXTS = 200


def _materialize(df: DataFrame) -> DataFrame:
    return materialize_with_metrics(df)[0]


def _compute_lsh_keys(
    batches: Batches, width: int, bands: int, band_slots: int
) -> Batches:
    for batch in rebatch_by_bytes(batches, _SIGNATURE_BATCH_BYTES):
        keys = compute_band_keys(
            compute_signatures(
                build_shingle_bags(batch["text"], width), bands * band_slots
            ),
            bands,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "buckets": list_array(np.arange(len(batch) + 1) * bands, keys.ravel()),
            }
        )


def _list_shingles(batches: Batches, width: int) -> Batches:
    for batch in rebatch_by_bytes(batches, _SIGNATURE_BATCH_BYTES):
        shingles, offsets = build_shingle_bags(batch["text"], width).occurrences()
        shingle_lists = list_array(offsets, shingles.view(np.int64))
        yield batch.select(["node", "root", "bytes"]).append_column(
            "items", shingle_lists
        )


def _link_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return an edge from each non-root node to the minimum node of its component in the tile."""
    tile = tile.sort_by("node")
    shingles, offsets = build_shingle_bags(
        tile["text"].combine_chunks(), width
    ).occurrences()
    shingles = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    doc_freq = np.bincount(shingles)
    # Prune texts that share too few shingles to reach the threshold with any other text.
    pending = np.flatnonzero(
        np.add.reduceat(doc_freq[shingles] > 1, offsets[:-1]) / sizes >= threshold
    )
    pending_shingles = shingles[concat_ranges(offsets[pending], sizes[pending])]

    root = np.arange(len(tile))
    in_current = np.zeros(len(doc_freq), bool)
    stack = []
    while len(pending):
        if stack:
            current = stack.pop()
        else:
            current, pending, pending_shingles = (
                pending[0],
                pending[1:],
                pending_shingles[sizes[pending[0]] :],
            )
        current_shingles = shingles[offsets[current] : offsets[current + 1]]
        pending_sizes = sizes[pending]
        in_current[current_shingles] = True
        overlap = np.add.reduceat(
            in_current.take(pending_shingles), sizes_to_offsets(pending_sizes)[:-1]
        )
        in_current[current_shingles] = False
        is_similar = (
            overlap / (len(current_shingles) + pending_sizes - overlap) >= threshold
        )
        if is_similar.any():
            root[pending[is_similar]] = root[current]
            stack.extend(pending[is_similar])
            pending = pending[~is_similar]
            pending_shingles = pending_shingles[np.repeat(~is_similar, pending_sizes)]
    nodes = tile["node"].to_numpy()
    return pa.table({"node": nodes, "root": nodes[root]}).filter(nodes != nodes[root])


def _assign_leaders(nodes: DataFrame) -> DataFrame:
    """Return ``(leader, node, bytes)`` rows, where nodes in the same bucket share a leader."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    leaders = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("members"))
        .filter("members > 1")
    )
    assignments = node_buckets.join(
        broadcast_if_small(leaders.drop("members")), "bucket"
    )
    node_sizes = nodes.select("node", greatest("bytes", lit(_MIN_BYTES)).alias("bytes"))
    return assignments.select("leader", "node").distinct().join(node_sizes, "node")


def _chunk_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _build_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Hash-partition each leader's group into tiles, replicating the leader to every tile."""
    chunks = when(col("node") == col("leader"), sequence(lit(0), col("chunks") - 1))
    chunked = candidates.withColumn(
        "chunk", explode(chunks.otherwise(array(_chunk_id("chunks"))))
    )
    return chunked.select(
        "node", "leader", col("chunk").alias("row"), col("chunk").alias("col")
    )


def _outsider_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Build tiles that pair nodes outside a group's largest component with all other members."""
    tile_plan = (
        members.groupBy("leader", "root")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("leader")
        .agg(
            F.max(struct("bytes", "root"))["root"].alias("largest"),
            ceil((F.sum("bytes") - F.max("bytes")) / tile_bytes).alias("outer"),
            ceil(F.max("bytes") / tile_bytes).alias("inner"),
        )
        .filter(col("outer") > 0)
    )
    outside_largest = col("root") != col("largest")
    n_outer_chunks = col("outer")
    chunk = when(outside_largest, _chunk_id("outer")).otherwise(
        n_outer_chunks + _chunk_id("inner")
    )
    n_pairs = when(outside_largest, n_outer_chunks + col("inner")).otherwise(
        n_outer_chunks
    )
    return (
        join_on(members, tile_plan, ["leader"], "inner")
        .withColumn("partner", explode(sequence(lit(0), n_pairs - 1)))
        .select(
            "node",
            "leader",
            least(chunk, "partner").alias("row"),
            greatest(chunk, "partner").alias("col"),
        )
    )


@dataclass(frozen=True)
class _ExactComparator:
    """Exact similarity checks that fetch text only for the nodes being compared."""

    nodes: DataFrame
    texts: DataFrame
    width: int
    threshold: float

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        rows = broadcast_if_small(rows)
        node_digests = broadcast_if_small(
            self.nodes.select("digest", "node").join(rows, "node", "semi")
        )
        node_texts = (
            self.texts.join(node_digests, "digest").select("node", "text").distinct()
        )
        return node_texts.join(rows, "node")

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return edges connecting the similar texts within each tile."""
        width, threshold = self.width, self.threshold
        return (
            self._with_texts(tiles)
            .groupBy("leader", "row", "col")
            .applyInArrow(
                lambda tile: _link_tile(tile, width, threshold), "node long, root long"
            )
        )

    def may_link(self, members: DataFrame) -> DataFrame:
        """Return nodes that could match a text in another component, with their shingle ``items``.

        Runs in linear time and prunes the many texts that share only boilerplate.
        """
        shingled = self._with_texts(
            members.select("node", "root", "bytes").distinct()
        ).mapInArrow(
            partial(_list_shingles, width=self.width),
            "node long, root long, bytes long, items array<long>",
        )
        with_sizes = _materialize(shingled).withColumn("size", F.size("items"))
        shingles = with_sizes.select(
            "node", "root", "size", explode("items").alias("item")
        )
        shingle_flags = shingles.groupBy("item").agg(
            (F.min("root") < F.max("root")).alias("crosses")
        )
        cross_component = join_on(
            shingles, shingle_flags.filter("crosses"), ["item"], "left_semi"
        )
        overlaps = cross_component.groupBy("node", "size").agg(
            count("*").alias("shared")
        )
        size, shared = col("size"), col("shared")
        candidates = _materialize(
            members.join(overlaps.filter(shared / size >= self.threshold), "node")
        )

        # Upper bound: assume a match has every shared shingle and is the shortest candidate left.
        min_sizes = candidates.groupBy("leader").agg(F.min("size").alias("shortest"))
        max_similarity = shared / (size + greatest("shortest", shared) - shared)
        eligible = join_on(candidates, min_sizes, ["leader"], "inner").filter(
            max_similarity >= self.threshold
        )
        return _materialize(
            with_sizes.join(
                broadcast_if_small(eligible.select("node").distinct()), "node"
            )
        )


def _find_components(
    candidates: DataFrame, comparator: _ExactComparator, tile_bytes: int
) -> DataFrame:
    """Return the connected components of the similarity edges within all candidate groups."""
    required_chunks = greatest(
        F.sum("bytes") / tile_bytes, count("*") / _FIRST_TILE_TEXTS
    )
    chunk_counts = candidates.groupBy("leader").agg(
        ceil(required_chunks).alias("chunks")
    )
    candidates = _materialize(join_on(candidates, chunk_counts, ["leader"], "inner"))
    roots = connected_components(comparator.links(_build_leader_tiles(candidates)))

    # Groups that fit in one tile or now form a single component need no second pass.
    members = candidates.filter("chunks > 1").join(roots, "node", "left")
    members = members.withColumn("root", coalesce("root", "node"))
    group_flags = members.groupBy("leader").agg(
        (F.min("root") < F.max("root")).alias("divided")
    )
    members = _materialize(
        join_on(members, group_flags.filter("divided"), ["leader"], "left_semi")
    )
    if members.isEmpty() or (unresolved := comparator.may_link(members)).isEmpty():
        return roots
    groups = find_candidate_groups(unresolved, comparator.threshold)
    members = _materialize(
        groups.join(unresolved.select("node", "root", "bytes"), "node")
    )
    return update_components(
        roots, comparator.links(_outsider_tiles(members, tile_bytes))
    )


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_slots: int = 5,
    tile_bytes: int = 2 << 20,
) -> DataFrame:
    """Assign each row to a class (cluster) of near-duplicates.

    Returns ``doc_id``, ``digest``, ``class_id``, ``class_size`` and ``representative``.

    Two texts share an edge if their shingle multisets have a Jaccard similarity of at least
    ``threshold``, and each connected component is a class. Every edge is verified exactly. With
    the default bands, the false negative rate is three in a million for a pair with similarity
    0.8, and less than one in a trillion at 0.9.

    The document with the smallest ``doc_id`` is the representative and provides the class ID. Ties
    are broken by digest, and null IDs sort last. Identical texts always share a class, with null
    treated as empty text. Duplicate rows are preserved and counted in ``class_size``. Empty input
    returns no rows. Texts are never truncated, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = select_text_columns(docs).withColumn("digest", text_digest())
    compute_keys = partial(
        _compute_lsh_keys, width=shingle_words, bands=bands, band_slots=band_slots
    )
    hashed_docs = _materialize(
        texts.mapInArrow(
            compute_keys, "doc_id long, digest binary, bytes long, buckets array<long>"
        )
    )
    nodes = _materialize(
        hashed_docs.groupBy("digest", "bytes", "buckets")
        .agg(F.min("doc_id").alias("least_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    comparator = _ExactComparator(nodes, texts, shingle_words, threshold)
    roots = _find_components(_assign_leaders(nodes), comparator, tile_bytes)

    members = nodes.drop("buckets").join(roots, "node", "left")
    members = members.withColumn("root", coalesce("root", "node"))
    classes = members.groupBy("root").agg(
        F.min(struct(isnull("least_id"), "least_id", "digest")).alias("head"),
        F.sum("copies").alias("class_size"),
    )
    has_min_id = col("doc_id").eqNullSafe(col("head.least_id"))
    return (
        hashed_docs.select("doc_id", "digest")
        .join(join_on(members, classes, ["root"], "inner"), "digest")
        .select(
            "doc_id",
            "digest",
            col("head.least_id").alias("class_id"),
            "class_size",
            (has_min_id & (col("digest") == col("head.digest"))).alias(
                "representative"
            ),
        )
    )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Deduplicate ``docs`` to exactly one representative row per class, keeping all columns."""
    duplicates = _materialize(
        near_duplicate_classes(docs, **settings).filter("class_size > 1")
    )
    representatives = match_documents(docs, duplicates.filter("representative"), "semi")
    representatives = representatives.select(struct("*").alias("row"), text_digest())
    deduplicated = dedup_first(
        representatives, ["digest"], xxhash64(to_json("row"))
    ).select("row.*")
    return match_documents(docs, duplicates, "anti").union(deduplicated)
