"""Licence detection by matching digests of canonical text.

Case, layout, punctuation, copyright notices, holder names and spelling variants do not change a
licence's meaning, so they are normalised, broadly following the SPDX matching guidelines. The
result must match a known text exactly: one changed word, such as an added "not", prevents a match.

A licence may be a whole document or embedded in one, so each paragraph and line is also looked up,
as is each run of lines that has a known text's prefix and length and ends at a paragraph boundary.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    btrim,
    col,
    collect_set,
    concat,
    count_if,
    expr,
    flatten,
    from_json,
    lit,
    lower,
    make_valid_utf8,
    map_keys,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortloom.llm.frames import select_text_columns
from cohortloom.llm.licence_texts import LONG_TEXTS, standard_licences
from cohortloom.operators.joins import broadcast_if_small
from cohortloom.sources.tables import create_literal_table
from cohortloom.sources.workspace import materialize

# Maximum number of distinct (prefix, length) pairs of multi-paragraph texts in one query plan.
MAX_RUNS = 10_000

_PREFIX_CHARS = 12
# Match copyright notices. A line that only begins "copyright notice ..." is licence text. A notice
# ends with its sentence or line, or where licence terms begin; a dot within a name does not end it.
_DATED_COPYRIGHT_PATTERN = r"copyright(?=[ \t:]*+(?:\(c\)|©|[0-9]{4}))"
_COPYRIGHT_PATTERN = (
    r"\n[^\p{L}\p{N}\n©(]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\)[ \t]*+[0-9]{4})"
    r"(?:(?<=\b(?:\p{L}|dr|mr|ms|st))\.|\.(?= ++(?:[&<(0-9]|(?:and|et al|inc|ltd)\b))"
    r"|(?![.;!]\s|\b(?:licen[cs]ed|released|distributed|permission|redistribution|spdx)\b)[^\n])*+"
    r"(?:[^\p{L}\p{N}]*+all rights reserved)?+"
)
# Normalise clause numbers and holder names in canonical BSD and MIT text. A space in a pattern
# matches an optional line break.
_CLAUSE_REPLACEMENTS = {
    r"\n[0-9a-c](?=redistributions|neither the name)": "\n",
    r"neither the names? of(?s:.{1,100}?)nor the names of(?s:.{0,40}?)contributors": "noholder",
    r"software is provided by(?s:.{1,100}?)as is and any": "softwareisprovidedasisandany",
    r"event shall(?s:.{1,100}?)be liable": "eventshalltheholderbeliable",
    r"copyright( )owner": "copyright$1holder",
}
# Spelling variants mapped to their canonical form.
_SPELLINGS = {
    "&": "and",
    "©": "copyright",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "dgement": "dgment",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "labour": "labor",
    "licenc": "licens",
    "logue": "log",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def _canonical_lines(text: Column) -> Column:
    """Strip copyright notices and normalise ``text`` to lower-case letters, digits and newlines."""
    text = replace(lower(make_valid_utf8(text)), lit("\r\n"), lit("\n"))
    text = concat(lit("\n"), replace(text, lit("\r"), lit("\n")))
    text = regexp_replace(
        regexp_replace(text, _DATED_COPYRIGHT_PATTERN, "\n$0"), _COPYRIGHT_PATTERN, "\n"
    )
    for variant, replacement in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(replacement))
    text = regexp_replace(replace(text, lit(" ")), r"[^\p{L}\p{N}\n]+", "")
    for pattern, replacement in _CLAUSE_REPLACEMENTS.items():
        text = regexp_replace(text, pattern.replace(" ", r"\n?"), replacement)
    return btrim(text, lit("\n"))


def _digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n")), 256)


def _text_prefix(lines: Column) -> Column:
    head = replace(substring(lines, 1, 4 * _PREFIX_CHARS), lit("\n"))
    return substring(head, 1, _PREFIX_CHARS)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the canonical form of ``text``."""
    return _digest(_canonical_lines(text))


def licence_digests(licences: DataFrame) -> DataFrame:
    """Return the ``licence``, ``digest``, ``opening`` and ``length`` of each known licence text.

    ``opening`` is the text prefix and is only set for multi-paragraph texts. Each row of
    ``licences`` has a ``licence`` and either its ``text`` or the other three columns precomputed.
    """
    lines = col("lines")
    digests = licences.select(
        "licence", _canonical_lines(col("text")).alias("lines")
    ).select(
        "licence",
        when(lines != "", _digest(lines)).alias("digest"),
        when(lines.contains("\n\n"), _text_prefix(lines)).alias("opening"),
        F.length(replace(lines, lit("\n"))).alias("length"),
    )
    return (
        digests.union(licences.select(digests.columns))
        if "digest" in licences.columns
        else digests
    )


def load_known_licences(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Load the built-in licences (long ones as digests) and any ``<licence>.txt`` in ``folder``."""
    texts = create_literal_table(
        spark, list(standard_licences()), "licence string, text string"
    )
    if folder is not None:
        licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
        texts = texts.union(
            spark.read.text(folder, wholetext=True).select(licence_id, "value")
        )
    schema = "licence string, opening string, length int, digest string"
    return texts.unionByName(
        create_literal_table(spark, LONG_TEXTS, schema), allowMissingColumns=True
    )


def _candidate_runs(digests: DataFrame) -> Column:
    """Extract runs of ``lines`` that may match a known text, prefiltering on ``parts`` prefixes."""
    prefix_lengths = (
        digests.select("opening", "length").dropna().distinct().take(MAX_RUNS + 1)
    )
    if len(prefix_lengths) > MAX_RUNS:
        raise ValueError(f"more than {MAX_RUNS} known texts have several paragraphs")
    patterns = defaultdict(list)
    for prefix, length in prefix_lengths:
        prefix_regex = r"\n*+".join(prefix)
        tail_len = length - len(prefix)
        patterns[prefix].append(
            rf"(?m)^(?=({prefix_regex}(?:\n*+[^\n]){{{tail_len}}}+)(?:\n\n|\z))"
        )
    pattern_map = from_json(lit(json.dumps(patterns)), "map<string, array<string>>")
    matched_prefixes = array_intersect(
        map_keys(pattern_map), transform("parts", _text_prefix)
    )
    candidate_patterns = flatten(
        transform(matched_prefixes, lambda prefix: pattern_map[prefix])
    )
    return flatten(
        transform(
            candidate_patterns, lambda pattern: regexp_extract_all("lines", pattern, 1)
        )
    )


def scan_licences(docs: DataFrame, known_licences: DataFrame) -> DataFrame:
    """Find the known licences that match all or part of each document.

    Returns ``doc_id``, the ``digest`` of the full canonical text, the ``licence`` matching the full
    text (if any), the sorted ``licences`` matching the text or its parts, and ``copies``. Duplicate
    rows are collapsed and counted in ``copies``. If several licences share a text, ``licence`` is
    the first in sort order. Null and empty texts match nothing, and known texts that are null,
    empty or unnamed are ignored. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    fingerprints = materialize(licence_digests(known_licences)).dropna(
        subset=["licence", "digest"]
    )
    digests = broadcast_if_small(fingerprints.select("licence", "digest").distinct())

    texts = select_text_columns(docs).select(
        "doc_id",
        xxhash64("text").alias("version"),
        _canonical_lines(col("text")).alias("lines"),
    )
    texts = texts.withColumn(
        "parts", concat(split("lines", "\n\n+"), split("lines", "\n"))
    )
    full_text = array("lines")
    parts = array_except(concat("parts", _candidate_runs(fingerprints)), full_text)
    candidates = posexplode(concat(full_text, parts)).alias("place", "unit")
    is_full_text = col("place") == 0
    return (
        texts.select("doc_id", "version", candidates)
        .withColumn("digest", _digest(col("unit")))
        .drop("unit")
        .join(digests, "digest", "left")
        .filter(is_full_text | col("licence").isNotNull())
        .groupBy("doc_id", "version")
        .agg(
            F.min(when(is_full_text, col("digest"))).alias("digest"),
            collect_set(when(is_full_text, col("licence"))).alias("entire"),
            sort_array(collect_set("licence")).alias("licences"),
            count_if(is_full_text).alias("rows"),
        )
        .select(
            "doc_id",
            "digest",
            array_min("entire").alias("licence"),
            "licences",
            expr("rows div greatest(size(entire), 1)").alias("copies"),
        )
    )
