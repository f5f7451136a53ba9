"""Classify URLs using explicit rules and per-host path templates learned from labelled URLs.

The paths of each host form a tree. Variable segments become wildcards and sibling branches with
similar label rates are merged, leaving a few templates with enough labelled URLs to classify. The
tree is built from counts per distinct path shape, so a large host is distributed across partitions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Wildcards for merged branches: many rare segments, mostly bad siblings, or mostly good siblings.
_ANY, _BAD, _GOOD = "*", "{bad}", "{good}"
# Path parts recognised as variable by their format alone, in replacement order.
_WILDCARD_PATTERNS = (
    (r"[{}*]", "{sign}"),
    (r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}", "{hex}"),
    (r"[0-9]+", "{n}"),
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")
# A tree node is keyed by its host hash, depth and path prefix hash.
_PARENT_KEYS = ["site", "depth", "parent"]


class UrlRule(NamedTuple):
    """A verdict for the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for merging branches and rejecting templates."""

    # A segment with fewer than ``min_support`` URLs is rare. At least ``min_variants`` rare
    # siblings are needed to form a wildcard.
    min_support: int = 5
    min_variants: int = 8
    # Number of standard errors beyond which two bad-label rates are significantly different.
    z_score: float = 1.96
    # A host's bad-label rate is smoothed towards ``prior`` and a template's towards its host's,
    # each with a pseudocount of ``smoothing`` labels.
    prior: float = 0.1
    smoothing: float = 5.0
    reject_from: float = 0.8


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, or empty strings."""
    text = coalesce(url, lit(""))
    host, path = (
        regexp_extract(text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith("." + rule.host))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def path_shape(path: Column) -> Column:
    """Replace numbers and long hexadecimal ids in ``path`` with wildcards."""
    for pattern, wildcard in _WILDCARD_PATTERNS:
        path = regexp_replace(path, pattern, wildcard)
    return path


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _prefix_hashes() -> Column:
    """Compute a hash of the preceding path prefix for each element of ``segments``.

    Each pass doubles the span that a hash covers, so a path of n segments costs O(n log n).
    """

    def double_span(hashes: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            hashes,
            lambda value, i: when(i < stride, value).otherwise(
                xxhash64(hashes[i - stride], value)
            ),
        )

    initial_hashes = transform(
        "segments", lambda _, i: xxhash64(get("segments", i - 1))
    )
    return aggregate(
        expr("sequence(0, int(log2(size(segments))) + 1)"), initial_hashes, double_span
    )


def _steps(paths: DataFrame) -> DataFrame:
    """Explode paths into one row per segment, with its parent node in the host's tree."""
    hashed_paths = paths.withColumn("parents", _prefix_hashes())
    steps = posexplode(arrays_zip("parents", "segments")).alias("depth", "step")
    return hashed_paths.select("path_no", "site", *_COUNT_COLUMNS, steps).selectExpr(
        "path_no",
        "site",
        *_COUNT_COLUMNS,
        "depth",
        "step.parents AS parent",
        "step.segments AS segment",
    )


def _find_mergeable_branches(steps: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the branches to merge with their siblings, and the ``wildcard`` replacing each."""
    n_labelled = col("labelled")
    n_bad = col("bad")
    has_significant_majority = F.abs(2 * n_bad - n_labelled) > settings.z_score * sqrt(
        n_labelled
    )
    wildcard = (
        when(has_significant_majority & (2 * n_bad > n_labelled), _BAD)
        .when(has_significant_majority, _GOOD)
        .when(col("urls") < settings.min_support, _ANY)
    )
    branches = (
        steps.groupBy(*_PARENT_KEYS, "segment")
        .agg(*_sum_counts())
        .withColumn("wildcard", wildcard)
    )
    pooled_counts = branches.groupBy(*_PARENT_KEYS, "wildcard").agg(
        count("*").alias("size"), *_sum_counts("pool_")
    )

    # Two-proportion z-test of each branch against the rest of its pool.
    n_other_labelled = col("pool_labelled") - n_labelled
    pooled_rate = try_divide("pool_bad", "pool_labelled")
    rate_diff = try_divide(n_bad, n_labelled) - try_divide(
        col("pool_bad") - n_bad, n_other_labelled
    )
    variance = try_divide(
        pooled_rate * (1 - pooled_rate) * col("pool_labelled"),
        1.0 * n_labelled * n_other_labelled,
    )
    has_similar_rate = F.abs(rate_diff) <= settings.z_score * sqrt(variance)
    has_enough_variants = col("size") >= settings.min_variants
    should_merge = when(col("wildcard") == _ANY, has_enough_variants).otherwise(
        has_similar_rate
    )
    return (
        join_on(
            branches,
            pooled_counts.dropna(subset="wildcard"),
            [*_PARENT_KEYS, "wildcard"],
            "inner",
        )
        .filter(should_merge & ~col("segment").isin(_ANY, _BAD, _GOOD))
        .select(*_PARENT_KEYS, "segment", "wildcard")
    )


def _generalise_paths(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Merge branches from the root down until no mergeable branches remain.

    Each pass changes only the first mergeable segment of a path, so deeper segments are evaluated
    on the counts of the merged subtrees. A host with no merges has converged and is excluded from
    later passes, so one deep tree does not force all the others to be reprocessed.
    """
    converged_paths = []
    while not (
        merges := materialize(_find_mergeable_branches(_steps(paths), settings))
    ).isEmpty():
        active_sites = broadcast_if_small(merges.select("site").distinct())
        converged_paths.append(join_on(paths, active_sites, ["site"], "anti"))
        paths = join_on(paths, active_sites, ["site"], "semi")
        first_merges = (
            _steps(paths)
            .join(merges, [*_PARENT_KEYS, "segment"])
            .groupBy("path_no")
            .agg(F.min(struct("depth", "wildcard")).alias("first"))
        )
        depth, wildcard = col("first.depth"), col("first.wildcard")
        segments = transform(
            "segments", lambda segment, i: when(i == depth, wildcard).otherwise(segment)
        )
        updated_paths = paths.join(first_merges, "path_no", "left").withColumn(
            "segments", segments
        )
        paths = materialize(updated_paths.drop("first"))
    return (
        materialize(reduce(DataFrame.unionByName, converged_paths, paths))
        if converged_paths
        else paths
    )


def learn_templates(
    urls: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return the ``template`` of each distinct ``(host, shape)`` and its smoothed bad-label rate.

    The boolean ``label`` is true for a bad URL and null for an unlabelled one.
    """
    paths = urls.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("label").alias("labelled"),
        count_if("label").alias("bad"),
    )
    path_columns = {
        "path_no": monotonically_increasing_id(),
        "site": xxhash64("host"),
        "segments": split("shape", "/"),
    }
    paths = _generalise_paths(materialize(paths.withColumns(path_columns)), settings)
    paths = paths.withColumn("template", array_join("segments", "/"))

    def smoothed_bad_rate(prior: Column | float) -> Column:
        weight = settings.smoothing
        return (col("bad") + weight * prior) / (col("labelled") + weight)

    host_stats = paths.groupBy("host").agg(*_sum_counts())
    host_stats = host_stats.select(
        "host", smoothed_bad_rate(settings.prior).alias("rate")
    )
    template_keys = ["host", "template"]
    templates = join_on(
        paths.groupBy(template_keys).agg(*_sum_counts()), host_stats, ["host"], "inner"
    )
    template_rates = templates.select(
        *template_keys, smoothed_bad_rate(col("rate")).alias("purity")
    )
    return join_on(
        paths.select("shape", *template_keys), template_rates, template_keys, "inner"
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to ``pages``.

    Existing columns with these names are replaced. The longest rule matching a ``url`` sets its
    verdict. Other URLs are blocked if their template's purity is at least ``settings.reject_from``.
    A URL's label is its rule's verdict, falling back to the nullable ``is_bad``; without labels
    nothing is blocked. A null URL, or one without ``://``, has an empty host and path. Duplicate
    rows are preserved and each is counted. URLs are not truncated. Empty input gives empty output.
    """
    host, path = parse_host_and_path(col("url").cast("string"))
    input_label = (lit(None) if is_bad is None else is_bad).cast("boolean")
    urls = (
        pages.select(struct("*"), host, path, input_label)
        .toDF("row", "host", "path", "label")
        .withColumn("shape", path_shape(col("path")))
        .withColumn("ruled", match_longest_rule(col("host"), col("path"), rules))
        .withColumn("label", coalesce(col("ruled.verdict") == BLOCK, "label"))
    )
    template_verdict = when(col("purity") >= settings.reject_from, BLOCK).otherwise(
        ALLOW
    )
    output_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("ruled.rule"))
        .withField("verdict", coalesce("ruled.verdict", template_verdict))
        .withField("template", col("template"))
        .withField("purity", col("purity"))
    )
    templates = broadcast_if_small(learn_templates(urls, settings))
    return (
        urls.join(templates, ["host", "shape"])
        .select(output_row.alias("row"))
        .select("row.*")
    )
