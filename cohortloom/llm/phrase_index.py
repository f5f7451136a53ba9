"""A positional inverted index in Parquet, for exact phrase and proximity search.

Each input partition is indexed in size-bounded segments, so building requires no shuffle and
posting lists stay bounded even for very common terms. Each row holds one term's positions in one
segment. A phrase is routed only to segments that contain its rarest term. A task loads a segment's
posting lists once and reuses them for a stream of any number of phrases.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    zeroifnull,
)

from cohortloom.llm.batches import (
    Batches,
    sizes_to_offsets,
    list_array,
    parent_indices,
    make_block_mapper,
    concat_ranges,
    run_offsets,
    group_sorted_batches,
)
from cohortloom.llm.frames import text_digest, select_text_columns
from cohortloom.llm.words import count_pairs, sort_pairs, tokenize_texts
from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.sources.workspace import materialize, resolve_output_dir

_INDEX_SCHEMA = (
    "segment long, term string, n int, positions array<int>, "
    "documents array<struct<doc_id: long, digest: binary, n_words: long>>"
)
_MATCH_SCHEMA = "phrase long, segment long, ordinal int, start long, stop long"
# Sentinel term (never a real word) whose row lists a segment's documents and their start positions.
_DIRECTORY_TERM = ""
_CANDIDATE_BATCH_SIZE = 1 << 19


def _index_segment(segment: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = tokenize_texts(batch["text"])
    term_ids, positions = sort_pairs(
        tokens.codes, np.arange(len(tokens.codes), dtype=np.int32)
    )
    sizes = np.concatenate([[len(tokens.bounds)], np.diff(run_offsets(term_ids))])
    positions = np.concatenate([tokens.bounds.astype(np.int32), positions])
    documents = pa.StructArray.from_arrays(
        [batch["doc_id"], batch["digest"], np.diff(tokens.bounds)],
        ["doc_id", "digest", "n_words"],
    )
    return pa.record_batch(
        {
            "segment": np.full(len(sizes), segment),
            "term": pa.concat_arrays(
                [pa.array([_DIRECTORY_TERM]), tokens.vocabulary.view(pa.string())]
            ),
            "n": sizes.astype(np.int32),
            "positions": list_array(sizes_to_offsets(sizes), positions),
            "documents": list_array(
                np.sign(np.arange(len(sizes) + 1)) * len(batch), documents
            ),
        }
    )


class _Segment:
    """A subset of a segment's posting lists, as one sorted array of (term ID, position) keys."""

    def __init__(self, postings: pa.Table) -> None:
        self.terms = postings["term"].combine_chunks()
        positions = postings["positions"].combine_chunks()
        self.sizes = positions.value_lengths().to_numpy()
        self.bounds = sizes_to_offsets(self.sizes)
        keys = (
            parent_indices(self.bounds).astype(np.int64) << 33
            | positions.flatten().to_numpy()
        )
        self.keys = np.append(keys, len(postings) << 33)
        self.starts = positions[
            self.terms.index(_DIRECTORY_TERM).as_py()
        ].values.to_numpy()

    def seek(self, term_ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``position``, or an out-of-range value if none."""
        base = term_ids.astype(np.int64) << 33
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + position)] - base, 1 << 32
        )

    def intersect(
        self, terms: np.ndarray, freq_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, first position and last position of each match.

        ``terms`` holds one phrase per row, all of the same length.
        """
        rarest = terms[np.arange(len(terms)), freq_order[:, 0]]
        phrase_idx = parent_indices(sizes_to_offsets(self.sizes[rarest]))
        anchors = (
            self.keys[concat_ranges(self.bounds[rarest], self.sizes[rarest])]
            & 0xFFFFFFFF
        )
        first = (
            (anchors - freq_order[phrase_idx, 0])[:, None] - np.arange(slop + 1)
        ).ravel()
        phrase_idx, first, _ = count_pairs(
            np.repeat(phrase_idx, slop + 1)[first >= 0], first[first >= 0]
        )
        for offsets in freq_order.T[1:]:
            expected_pos = first + offsets[phrase_idx]
            within_slop = (
                self.seek(terms[phrase_idx, offsets[phrase_idx]], expected_pos)
                <= expected_pos + slop
            )
            phrase_idx = phrase_idx[within_slop]
            first = first[within_slop]
        if not slop:
            return phrase_idx, first, first + terms.shape[1] - 1
        last = self.seek(terms[phrase_idx, 0], first)
        first_term_matches = last == first
        for next_terms in terms.T[1:]:
            last = self.seek(next_terms[phrase_idx], last + 1)
        is_match = first_term_matches & (last - first < terms.shape[1] + slop)
        return phrase_idx[is_match], first[is_match], last[is_match]


def _find_phrases(segment: _Segment, phrases: pa.RecordBatch, slop: int) -> Batches:
    term_ids = (
        pc.index_in(phrases["terms"].flatten(), segment.terms).fill_null(-1).to_numpy()
    )
    lengths = phrases["terms"].value_lengths().to_numpy()
    phrase_starts = sizes_to_offsets(lengths)[:-1]
    has_all_terms = np.minimum.reduceat(term_ids, phrase_starts) >= 0

    for length in np.unique(lengths[has_all_terms]):
        rows = np.flatnonzero(has_all_terms & (lengths == length))
        terms = term_ids[phrase_starts[rows, None] + np.arange(length)]
        freq_order = np.argsort(segment.sizes[terms], axis=1, kind="stable")
        cumulative_candidates = segment.sizes[terms].min(axis=1).cumsum() * (slop + 1)
        for start, stop in pairwise(
            run_offsets(cumulative_candidates // _CANDIDATE_BATCH_SIZE)
        ):
            phrase_idx, first, last = segment.intersect(
                terms[start:stop], freq_order[start:stop], slop
            )
            ordinal = np.searchsorted(segment.starts, first, side="right") - 1
            matches = {
                "phrase": phrases["phrase"].take(rows[start + phrase_idx]),
                "segment": pa.repeat(phrases["segment"][0], len(phrase_idx)),
                "ordinal": ordinal.astype(np.int32),
                "start": (first - segment.starts[ordinal]).astype(np.int64),
                "stop": (last - segment.starts[ordinal] + 1).astype(np.int64),
            }
            yield pa.record_batch(matches).filter(last < segment.starts[ordinal + 1])


def _search_segments(batches: Batches, slop: int) -> Batches:
    """Search each segment. Rows must be sorted by segment, with posting lists before phrases."""
    for _, segment_batches in group_sorted_batches(batches, "segment"):
        postings, segment = [], None
        for batch in segment_batches:
            if n_lists := batch["phrase"].null_count:
                postings.append(batch.slice(0, n_lists))
            if n_lists < len(batch):
                segment = segment or _Segment(pa.Table.from_batches(postings))
                yield from _find_phrases(segment, batch.slice(n_lists), slop)


class PhraseMatches(NamedTuple):
    """Match locations for distinct phrases, and the mapping from phrases to queries.

    ``places`` has ``phrase``, ``segment``, ``ordinal``, ``start`` and ``stop``, and ``askers`` has
    ``phrase`` and ``query_id``. Keeping them separate avoids join fan-out.
    """

    places: DataFrame
    askers: DataFrame


@dataclass(frozen=True)
class PhraseIndex:
    """The stored postings of a corpus. Documents are keyed by ``(segment, ordinal)``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 16 << 20
    ) -> "PhraseIndex":
        """Index every word of ``docs`` into a new directory at ``path`` (default: shared storage).

        Each row is a separate document, including duplicates. Null text has no words, a document
        is never split across segments, and columns other than ``doc_id`` and ``text`` are ignored.
        """
        path = resolve_output_dir(docs.sparkSession, path, "phrase-index")
        texts = select_text_columns(docs).withColumn("digest", text_digest())
        postings = texts.mapInArrow(
            make_block_mapper(_index_segment, segment_bytes), _INDEX_SCHEMA
        )
        # Parquet v2 pages store the sorted positions as bit-packed deltas.
        options = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
        postings.write.options(**options).parquet(path, compression="zstd")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``segment``, ``ordinal``, ``doc_id``, ``digest`` and ``n_words`` per document."""
        directories = self.postings.filter(col("term") == _DIRECTORY_TERM)
        entries = directories.select(
            "segment", posexplode("documents").alias("ordinal", "entry")
        )
        return entries.select("segment", "ordinal", "entry.*")

    def workload(self, phrases: DataFrame) -> DataFrame:
        """Build the search tasks' input rows for ``phrases``, keyed by ``segment``.

        A row is either a ``phrase`` with its ``terms``, or a ``term`` with its ``positions``. Each
        posting list appears at most once, regardless of how many phrases need it.
        """
        term = explode(array_append("terms", _DIRECTORY_TERM)).alias("term")
        required_terms = broadcast_if_small(phrases.select(term).distinct())
        postings = self.postings.join(required_terms, "term", "semi")
        segment_terms = materialize(postings.select("term", "segment", "n"))
        term_counts = segment_terms.groupBy("term").agg(F.sum("n").alias("n"))
        phrase_terms = phrases.select("phrase", explode("terms").alias("term"))
        rarest_terms = (
            join_on(phrase_terms, term_counts, ["term"], "left")
            .groupBy("phrase")
            .agg(F.min(struct(zeroifnull("n"), "term"))["term"].alias("term"))
        )
        routed = phrases.join(rarest_terms, "phrase").join(segment_terms, "term")
        routed = materialize(routed.select("segment", "phrase", "terms"))
        target_segments = broadcast_if_small(routed.select("segment").distinct())
        postings = postings.join(target_segments, "segment", "semi").select(
            "segment", "term", "positions"
        )
        return postings.unionByName(routed, allowMissingColumns=True)

    def locate(self, queries: DataFrame, slop: int = 0) -> PhraseMatches:
        """Find all matches for ``queries``, searching each distinct phrase only once."""
        has_valid_terms = forall(
            "terms", lambda term: coalesce(term != _DIRECTORY_TERM, lit(False))
        )
        valid_queries = queries.select("query_id", "terms").filter(
            has_valid_terms & (size("terms") > 0)
        )
        valid_queries = materialize(
            valid_queries.distinct().withColumn("no", monotonically_increasing_id())
        )
        phrases = materialize(
            valid_queries.groupBy("terms").agg(F.min("no").alias("phrase"))
        )
        locations = (
            self.workload(phrases)
            .repartition("segment")
            .sortWithinPartitions("segment", col("phrase").asc_nulls_first())
            .mapInArrow(partial(_search_segments, slop=slop), _MATCH_SCHEMA)
        )
        return PhraseMatches(
            locations, valid_queries.join(phrases, "terms").select("phrase", "query_id")
        )

    def search(self, queries: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``query_id``, ``doc_id``, ``start`` and ``stop`` (0-based word offsets) per match.

        ``queries`` has a ``query_id`` and an array of ``terms``, as produced by ``tokenize``. A
        match starts at the first term, contains the others in order with at most ``slop``
        intervening words in total, and ends as early as possible. Queries are deduplicated. A query
        with no terms, or with a null or empty term, matches nothing.
        """
        locations, phrase_queries = self.locate(queries, slop)
        doc_matches = locations.join(self.documents(), ["segment", "ordinal"])
        matches = doc_matches.join(broadcast_if_small(phrase_queries), "phrase")
        return matches.select("query_id", "doc_id", "start", "stop")
