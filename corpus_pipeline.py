"""Corpus pipeline: language filtering, near-deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are materialized as Parquet and read back, so executor loss never recomputes an earlier stage.

The first three stages only filter rows and preserve all columns. They identify documents by id and
text together, so null and duplicate ids are safe. Every stage treats null text as empty, processes
long texts without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm.decontamination import drop_contaminated
from cohortloom.llm.jobs import tokenize_round_trip
from cohortloom.llm.language import drop_unidentified, fit_languages
from cohortloom.llm.near_duplicates import drop_near_duplicates
from cohortloom.sources.tables import read_table, store_table
from cohortloom.sources.workspace import resolve_output_dir


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no language covering at least half the text.

    The language model is fitted on all rows with a ``lang`` label. If a non-empty corpus has no
    labels, ``ValueError`` is raised instead of dropping every row.
    """
    model = fit_languages(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has a lang to learn the languages from")
    return drop_unidentified(docs, model)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact or near duplicates.

    Null ids sort last, and identical rows are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text."""
    return tokenize_round_trip(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each result under ``output``, and return the last."""
    output_dir = resolve_output_dir(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
