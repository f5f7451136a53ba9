"""Detect training documents that overlap with a benchmark, to prevent evaluation data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from cohortloom.llm.frames import match_documents
from cohortloom.llm.phrase_index import PhraseIndex
from cohortloom.llm.words import tokenize
from cohortloom.operators.joins import broadcast_if_small
from cohortloom.sources.workspace import materialize


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return one query per ``width``-word n-gram of each item. Shorter items yield one query."""
    items = benchmark.select("item_id", tokenize(col("text"))).toDF("query_id", "words")
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, width))
    return items.select("query_id", explode(ngrams).alias("terms"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc.stop, span.stop)
        added_words = stop - greatest(acc.stop, span.start)
        return struct(stop.alias("stop"), (acc.words + added_words).alias("words"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("stop"), zero.alias("words")), merge_span
    ).words


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    one_in: int = 20,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with the benchmark items.

    Returns one row per indexed row with ``doc_id``, ``digest``, ``n_words``, ``n_hit``, the sorted
    word ``spans`` and ``item_ids`` of the matches, and ``contaminated``, which is true when at least
    one word matches and the matched fraction is at least ``1 / one_in``.

    Null and empty texts have no words, in both documents and items. Duplicate items count once.
    Items with a null ``item_id`` contribute matches but are omitted from ``item_ids``. An empty
    benchmark matches nothing, and an empty index returns no rows. Texts and items are searched in
    full, regardless of length. Extra benchmark columns are ignored.
    """
    doc_keys = ["segment", "ordinal"]
    matches, phrase_queries = index.locate(
        benchmark_windows(benchmark, window_words), slop
    )
    doc_matches = materialize(
        matches.groupBy(doc_keys).agg(
            sort_array(collect_set(struct("start", "stop"))).alias("spans"),
            collect_set("phrase").alias("phrases"),
        )
    )
    matched_items = (
        doc_matches.select(*doc_keys, explode("phrases").alias("phrase"))
        .join(broadcast_if_small(phrase_queries), "phrase")
        .groupBy(doc_keys)
        .agg(sort_array(collect_set("query_id")).alias("item_ids"))
    )
    hits = doc_matches.join(matched_items, doc_keys).withColumn(
        "n_hit", _count_covered_words(col("spans"))
    )
    n_hit = zeroifnull("n_hit")
    return (
        index.documents()
        .join(hits, doc_keys, "left")
        .select(
            "doc_id",
            "digest",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (one_in * n_hit >= col("n_words"))).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``measure_contamination``, leaving the rest unchanged."""
    report = measure_contamination(PhraseIndex.build(docs), benchmark, **settings)
    return match_documents(docs, report.filter("contaminated"), "anti")
