"""Jobs that run the corpus operators on a directory of tables with production settings.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from cohortloom.llm.alignment import align_tokenizers
from cohortloom.llm.conversations import (
    build_edit_script,
    build_repair_report,
    apply_edit_script,
)
from cohortloom.llm.decontamination import measure_contamination
from cohortloom.llm.encoders import BYTE_MODEL, PIECE_MODEL, load_encoder
from cohortloom.llm.fixity import audit_replicas, build_merkle_trees, read_replicas
from cohortloom.llm.language import LanguageModel, fit_languages, identify_languages
from cohortloom.llm.licences import load_known_licences, scan_licences
from cohortloom.llm.near_duplicates import near_duplicate_classes
from cohortloom.llm.packing import write_packed
from cohortloom.llm.phrase_index import PhraseIndex
from cohortloom.llm.pieces import PieceModel, encode
from cohortloom.llm.search import SearchIndex
from cohortloom.llm.sharding import shuffle_into_shards, write_shards
from cohortloom.llm.token_counts import count_tokens
from cohortloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from cohortloom.sources.tables import read_table, store_table
from cohortloom.sources.workspace import resolve_output_dir

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Keywords that indicate gambling, drug and adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
SHARDS = 16
QUERY_SAMPLE_INTERVAL = 20
CONTEXT_TOKENS = 4_096

# DuckDB SQL equivalent of ``benchmark_contamination``.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), words AS (
    SELECT is_item, id, row_no, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), hits AS (
    SELECT doc.row_no, item.id::VARCHAR AS item,
           unnest(range(doc.place, doc.place + len(item.run))) AS place
    FROM (FROM runs WHERE NOT is_item) AS doc
    JOIN (FROM runs WHERE is_item AND len(run) = least(n_words, 13)) AS item
      ON doc.word = item.word AND doc.run[:len(item.run)] = item.run
), totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
WHERE NOT is_item
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, before its content is processed.

    When no rule matches, a spam keyword in the URL serves as a weak label. It blocks a page only if
    nearly all URLs with the same template contain one, so an article about casinos is kept.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    has_spam_word = col("url").rlike(
        f"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    return classify_urls(pages, URL_RULES, has_spam_word).drop("url")


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 20th document, using its full text as the query."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.select(col("doc_id").alias("query_id"), "text")
    return SearchIndex.build(docs).search(
        queries.filter(col("query_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, for deduplicating training data."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def document_licences(
    spark: SparkSession, data_dir: str, texts: str | None = None
) -> DataFrame:
    """Detect the licences in each document, which determine whether it may be used.

    ``texts`` is a directory of additional licence texts, such as those from the SPDX licence list.
    """
    return scan_licences(
        read_table(spark, data_dir, "documents"), load_known_licences(spark, texts)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as training sequences of 2,048 token ids, and return them as stored."""
    return write_packed(
        read_table(spark, data_dir, "documents"), PieceModel(spark), output
    )


def archive_audit(
    spark: SparkSession, replicas: Sequence[str], load: bool = False
) -> DataFrame:
    """Compare WARC files across replica directories and report the records that need repair.

    Files are streamed by default. Set ``load`` to have Spark read each file in full, for storage
    systems that require it.
    """
    files = read_replicas(spark, {path: path for path in replicas}, load)
    return audit_replicas(build_merkle_trees(files), replicas)


def shard_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 16 shuffled, equal-sized shards and return a manifest.

    The manifest lists each document's position, size and checksum. It is built from the files under
    ``output``, so it reflects what was actually written. The size includes a trailing separator.
    Null text counts as zero bytes.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = coalesce("text", lit(""))
    return write_shards(shuffle_into_shards(docs, SHARDS), output).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the labelled documents that are not held out."""
    return fit_languages(docs.filter(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary language and language mixture of each document."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_corpus_language_model(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "mixture"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def tokenize_round_trip(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, their count, and digests of ids and decoded text."""
    return encode(docs, PieceModel(docs.sparkSession), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests for comparing runs."""
    return tokenize_round_trip(read_table(spark, data_dir, "documents")).drop("ids")


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None
) -> DataFrame:
    """Align the output of two tokenizers for each document and report link frequency statistics.

    ``a`` and ``b`` are tokenizer files, defaulting to the byte-level and SentencePiece models in
    ``$TOKENIZER_DIR``. Special token strings are treated as plain text.
    """
    encoders = (
        load_encoder(spark, a, BYTE_MODEL, plain_specials=True),
        load_encoder(spark, b, PIECE_MODEL, plain_specials=True),
    )
    size_columns = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    return align_tokenizers(
        read_table(spark, data_dir, "documents"), *encoders
    ).per_document(
        *(
            size(array_col).cast("long").alias(name)
            for name, array_col in size_columns.items()
        ),
        *("n_links", "n_best", "count_sum"),
        expr("if(groups = '', '', sha2(groups, 256)) AS groups_sha256"),
    )


def conversation_repairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair each conversation and report its errors and repair cost.

    The ``edits`` and the repaired ``turns`` are stored under ``output``.
    """
    output_dir = resolve_output_dir(spark, output, "conversations")
    edits = store_table(
        build_edit_script(read_table(spark, data_dir, "conversations")),
        output_dir,
        "edits",
    )
    store_table(apply_edit_script(edits), output_dir, "turns")
    return build_repair_report(edits)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length ``limit``.

    ``tokenizer`` is a ``.json`` or ``.model`` file. If omitted, the default tokenizer in
    ``$TOKENIZER_DIR`` is used.
    """
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_encoder(spark, tokenizer)
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
