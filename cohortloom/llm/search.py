"""Exact BM25 top-k search over a sharded inverted index.

The corpus is indexed without a shuffle, in shards of bounded size. Queries are batched into bounded
blocks that include the corpus-wide weights of their terms. Each task reads one shard and one block
from storage and searches that pair, then the per-shard top hits are merged. All shards score with
the same statistics, so the merged result matches that of a single index.

A few pilot shards are searched first, then the rest in waves of increasing size. A query's k-th
best score so far is its initial threshold in the next wave, which prunes documents, or even whole
shards, that cannot reach it.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    lit,
    log1p,
    percentile_approx,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortloom.llm.batches import (
    Batches,
    binary_array,
    sizes_to_offsets,
    list_array,
    single_row_list_array,
    parent_indices,
    make_block_mapper,
    run_offsets,
)
from cohortloom.llm.block_max import ShardSearcher
from cohortloom.llm.frames import partition_into_groups, select_text_columns
from cohortloom.llm.postings import PostingLists, blocks_per_list
from cohortloom.llm.words import count_pairs, tokenize_texts
from cohortloom.sources.workspace import materialize, resolve_output_dir

# Serialized ``PostingLists`` arrays. Each binary column holds unsigned little-endian integers of
# the narrowest type that fits its largest value.
_SHARD_SCHEMA = (
    "shard long, doc_ids array<long>, lengths array<long>, n_words long, "
    "terms array<string>, sizes array<int>, docs binary, counts binary, "
    "peak_counts binary, peak_lengths binary"
)
_QUERY_BLOCK_SCHEMA = "block long, query_ids array<long>, asked array<string>, term_counts array<int>, codes binary"
# Hits sort best first: by descending score, then by id with nulls last.
_HITS_SCHEMA = (
    "block long, ordinal int, query_id long, shard long, "
    "hits array<struct<negated: double, unnamed: boolean, doc_id: long>>"
)
_MERGE_FAN_IN = 256
# Cumulative fraction of shards searched after each pilot wave.
_PILOT_FRACTIONS = (1 / 512, 1 / 64, 1 / 8)


def _encode_ints(values: np.ndarray) -> pa.BinaryArray:
    downcast = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    return binary_array(np.array([0, downcast.nbytes]), downcast)


def _decode_ints(encoded: pa.BinaryScalar, count: int) -> np.ndarray:
    data = encoded.as_buffer()
    return np.frombuffer(data, f"<u{len(data) // count if count else 1}")


def _index_shard(shard: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_texts(batch["text"])
    pa.default_memory_pool().release_unused()
    # Number documents by length, so each posting block has similar lengths and a tight score bound.
    lengths = np.diff(words.bounds)
    length_order = np.argsort(lengths, kind="stable")
    doc_numbers = np.argsort(length_order).astype(np.int32)
    term_codes, docs, counts = count_pairs(words.codes, np.repeat(doc_numbers, lengths))
    posting_lists = PostingLists.with_peaks(
        lengths[length_order], np.diff(run_offsets(term_codes)), docs, counts
    )
    return pa.record_batch(
        {
            "shard": [shard],
            "doc_ids": single_row_list_array(batch["doc_id"].take(length_order)),
            "lengths": single_row_list_array(posting_lists.lengths),
            "n_words": [len(words.codes)],
            "terms": single_row_list_array(words.vocabulary.view(pa.string())),
            "sizes": single_row_list_array(posting_lists.sizes.astype(np.int32)),
            "docs": _encode_ints(posting_lists.docs),
            "counts": _encode_ints(posting_lists.counts),
            "peak_counts": _encode_ints(posting_lists.peak_counts),
            "peak_lengths": _encode_ints(posting_lists.peak_lengths),
        }
    )


def _load_posting_lists(shard: dict[str, pa.Scalar]) -> PostingLists:
    lengths, sizes = (shard[name].values.to_numpy() for name in ("lengths", "sizes"))
    n_postings = sizes.sum()
    n_blocks = blocks_per_list(sizes).sum()
    postings = (_decode_ints(shard[name], n_postings) for name in ("docs", "counts"))
    peaks = (
        _decode_ints(shard[name], n_blocks) for name in ("peak_counts", "peak_lengths")
    )
    return PostingLists(lengths, sizes, *postings, *peaks)


def _build_query_block(block: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_texts(batch["text"])
    query_indices, codes, _ = count_pairs(parent_indices(words.bounds), words.codes)
    return pa.record_batch(
        {
            "block": [block],
            "query_ids": single_row_list_array(batch["doc_id"]),
            "asked": single_row_list_array(words.vocabulary.view(pa.string())),
            "term_counts": single_row_list_array(
                np.bincount(query_indices, minlength=len(batch)).astype(np.int32)
            ),
            "codes": _encode_ints(codes),
        }
    )


def _search_cell(
    cell: dict[str, pa.Scalar], k: int, k1: float, b: float, mean: float
) -> pa.RecordBatch:
    doc_ids = cell["doc_ids"].values
    posting_lists = _load_posting_lists(cell)
    term_indices = (
        pc.index_in(cell["asked"].values, cell["terms"].values).fill_null(-1).to_numpy()
    )
    weights = np.zeros(len(posting_lists.sizes))
    weights[term_indices[term_indices >= 0]] = (k1 + 1) * cell["idf"].values.to_numpy()[
        term_indices >= 0
    ]
    searcher = ShardSearcher(
        posting_lists,
        weights,
        norm=lambda lengths: k1 * (1 - b + b * np.maximum(lengths, 1) / mean),
        precedence=pc.rank(doc_ids).to_numpy(),
    )
    query_offsets = sizes_to_offsets(cell["term_counts"].values.to_numpy())
    thresholds = np.zeros(len(query_offsets) - 1)
    if "floors" in cell and cell["floors"].is_valid:
        ordinals, kth_scores = cell["floors"].values.flatten()
        thresholds[ordinals.to_numpy()] = kth_scores.to_numpy()
    results = list(
        searcher.search(
            term_indices[_decode_ints(cell["codes"], query_offsets[-1])],
            query_offsets,
            k,
            thresholds,
        )
    )
    top_docs, scores = zip(*results)
    hit_ids = doc_ids.take(np.concatenate(top_docs))
    n_hits = np.array([len(docs) for docs in top_docs])
    hits = pa.StructArray.from_arrays(
        [-np.concatenate(scores), hit_ids.is_null(), hit_ids],
        ["negated", "unnamed", "doc_id"],
    )
    return pa.record_batch(
        {
            "block": pa.repeat(cell["block"], len(results)),
            "ordinal": np.arange(len(results), dtype=np.int32),
            "query_id": cell["query_ids"].values,
            "shard": pa.repeat(cell["shard"], len(results)),
            "hits": list_array(sizes_to_offsets(n_hits), hits),
        }
    ).filter(n_hits > 0)


def _search_cells(batches: Batches, **settings: float) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            yield _search_cell(
                {name: batch[name][row] for name in batch.column_names}, **settings
            )
            pa.default_memory_pool().release_unused()


def _shard_hits(shards: DataFrame, blocks: DataFrame, **settings: float) -> DataFrame:
    """Return the per-shard hits for every query in the materialized ``blocks``."""
    blocks = blocks.coalesce(max(blocks.count(), 1))
    # The hint forces a Cartesian product of stored partitions, with no shuffle or broadcast.
    cells = shards.hint("shuffle_replicate_nl").join(blocks)
    return cells.mapInArrow(partial(_search_cells, **settings), _HITS_SCHEMA)


def _with_score_thresholds(blocks: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add to ``blocks`` the ``k``-th best score of each query that already has ``k`` hits."""
    threshold = struct("ordinal", (-element_at("hits", k)["negated"]).alias("score"))
    queries_with_k_hits = hits.filter(size("hits") == k)
    thresholds = queries_with_k_hits.groupBy("block").agg(
        collect_list(threshold).alias("floors")
    )
    return materialize(blocks.hint("merge").join(thresholds, "block", "left"))


def _merge_top_k(hits: DataFrame, shards: int, k: int) -> DataFrame:
    """Merge each query's top ``k`` hits, using tree aggregation to keep group sizes bounded."""
    top_k = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while shards > 1:
        shards = -(-shards // _MERGE_FAN_IN)
        bucket = pmod(xxhash64("shard"), lit(shards)).alias("shard")
        hits = hits.groupBy("block", "ordinal", "query_id", bucket).agg(top_k)
    return hits


def _shard_wave_filters(pilot_cutoffs: list[int] | None, n_shards: int) -> list[Column]:
    """Return one shard predicate per wave, given the last shard id of each pilot fraction."""
    *early_cutoffs, last_cutoff = pilot_cutoffs or [0]
    cutoffs = [
        cutoff
        for cutoff, fraction in zip(early_cutoffs, _PILOT_FRACTIONS)
        if fraction * n_shards >= 1
    ]
    cumulative_filters = [
        lit(False),
        *(col("shard") <= cutoff for cutoff in [*cutoffs, last_cutoff]),
        lit(True),
    ]
    return [current & ~previous for previous, current in pairwise(cumulative_filters)]


@dataclass(frozen=True)
class SearchIndex:
    """A persisted inverted index of a corpus, with one shard per row."""

    shards: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, shard_bytes: int = 32 << 20
    ) -> "SearchIndex":
        """Index every word of ``docs`` into the new directory ``path`` (default: shared storage).

        Each row is a document, including duplicates. Null text is treated as an empty document,
        and long text is not truncated. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        path = resolve_output_dir(docs.sparkSession, path, "search-index")
        writer = (
            select_text_columns(docs)
            .mapInArrow(make_block_mapper(_index_shard, shard_bytes), _SHARD_SCHEMA)
            .write
        )
        options = {"maxRecordsPerFile": "1", "parquet.enable.dictionary": "false"}
        writer.options(**options).parquet(path, compression="zstd")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path))

    def _weighted_blocks(
        self, queries: DataFrame, n_docs: int, block_bytes: int
    ) -> DataFrame:
        """Batch queries into blocks, each with the inverse document frequencies of its terms."""
        block_mapper = make_block_mapper(_build_query_block, block_bytes)
        texts = select_text_columns(
            queries.select(col("query_id").alias("doc_id"), "text")
        )
        blocks = materialize(
            partition_into_groups(texts, block_bytes).mapInArrow(
                block_mapper, _QUERY_BLOCK_SCHEMA
            )
        )
        doc_frequencies = (
            self.shards.select(
                inline(arrays_zip("terms", "sizes")).alias("term", "size")
            )
            .groupBy("term")
            .agg(F.sum("size").alias("df"))
        )
        idf = log1p((n_docs - zeroifnull("df") + 0.5) / (zeroifnull("df") + 0.5))
        sorted_weights = sort_array(collect_list(struct("code", idf.alias("idf"))))
        weights = (
            blocks.select("block", posexplode("asked").alias("code", "term"))
            .join(doc_frequencies.hint("shuffle_hash"), "term", "left")
            .groupBy("block")
            .agg(sorted_weights["idf"].alias("idf"))
        )
        return materialize(blocks.hint("merge").join(weights, "block"))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_bytes: int = 32 << 20,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` hits.

        ``queries`` has an integer ``query_id`` and a ``text`` of any length, whose distinct words
        count once each. A term's weight is ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are
        broken by ``doc_id``, nulls last. Only documents that share a word with the query are hits,
        so a null or empty query has none. Duplicate query rows each get their own results. An
        empty index or empty ``queries`` returns no rows. Other columns are ignored.
        """
        if k < 1 or k1 <= 0 or not 0 <= b <= 1:
            raise ValueError("k and k1 must be positive, and b between 0 and 1")
        *totals, pilot_cutoffs = self.shards.agg(
            F.count("*"),
            F.sum(size("lengths")),
            F.sum("n_words"),
            percentile_approx("shard", _PILOT_FRACTIONS),
        ).first()
        n_shards, n_docs, n_words = (total or 1 for total in totals)
        blocks = self._weighted_blocks(queries, n_docs, block_bytes)
        search_shards = partial(_shard_hits, k=k, k1=k1, b=b, mean=n_words / n_docs)
        first_wave, *later_waves = (
            self.shards.filter(predicate)
            for predicate in _shard_wave_filters(pilot_cutoffs, n_shards)
        )
        top_hits = _merge_top_k(search_shards(first_wave, blocks), n_shards, k)
        for shards in later_waves:
            previous_hits = materialize(top_hits)
            wave_hits = search_shards(
                shards, _with_score_thresholds(blocks, previous_hits, k)
            )
            top_hits = _merge_top_k(previous_hits.unionByName(wave_hits), n_shards, k)
        return top_hits.select(
            "query_id", posexplode("hits").alias("place", "hit")
        ).select(
            "query_id",
            (col("place") + 1).alias("rank"),
            "hit.doc_id",
            (-col("hit.negated")).alias("score"),
        )
