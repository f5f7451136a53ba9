"""Dictionary version history and variable lineage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    length,
    lower,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    transform,
    when,
)

from cohortloom.functions.recode import first_match
from cohortloom.operators.graph import shortest_hops
from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.operators.reshape import union_by_name
from cohortloom.operators.sequences import OrderedGroups
from cohortloom.plans.dictionary.lint import description_links, variable_names
from cohortloom.sources.dictionaries import VARIABLES, filter_by_kind, parse_files
from cohortloom.sources.tables import read_table
from cohortloom.sources.workspace import materialize
from cohortloom.study import DICTIONARY_KEY, dictionary_files

# A variable counts as edited when any of these fields changes.
DEFINING_FIELDS = (
    "display_name",
    "description",
    "var_type",
    "domain_id",
    "units",
    "calculation",
)

# Versions that are not major.minor.patch are excluded from the ordering.
_THREE_PART_VERSION_PATTERN = r"\A[0-9]+\.[0-9]+\.[0-9]+\z"


def _version_sort_key(version: Column) -> Column:
    """Build a key that sorts version components numerically, regardless of their length."""

    def numeric_sort_key(digits: Column) -> Column:
        significant_digits = regexp_replace(digits, r"\A0+", "")
        return struct(length(significant_digits), significant_digits)

    return transform(split(version, r"\."), numeric_sort_key)


def numbered_versions(files: DataFrame) -> DataFrame:
    """Return dictionaries with a three-part version, sortable by ``numbers``, then version text."""
    return (
        files.select(*DICTIONARY_KEY)
        .distinct()
        .filter(col("dict_version").rlike(_THREE_PART_VERSION_PATTERN))
        .withColumn("numbers", _version_sort_key(col("dict_version")))
    )


def consecutive_version_pairs(files: DataFrame) -> DataFrame:
    """Pair each ``old_version`` with the next higher ``new_version`` of the same study."""
    return (
        OrderedGroups.by_value(
            numbered_versions(files), ["study"], "numbers", "dict_version"
        )
        .with_previous(["dict_version"])
        .filter("previous IS NOT NULL")
        .selectExpr(
            "study",
            "previous.dict_version AS old_version",
            "dict_version AS new_version",
        )
    )


def variable_changes(files: DataFrame, version_pairs: DataFrame) -> DataFrame:
    """Return the variables ``added``, ``removed``, ``edited`` or ``moved`` in each version pair.

    Each variable file is joined to the one or two pairs that include its version. A single
    aggregation then picks the first file on each side and compares the two.
    """
    pair_key = ["study", "old_version", "new_version"]
    versions = explode(array("old_version", "new_version"))
    exploded_pairs = version_pairs.withColumn("dict_version", versions)
    # With auto-broadcast enabled, Spark's size estimate would make it broadcast the variables.
    if not version_pairs.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        exploded_pairs = broadcast_if_small(exploded_pairs)
    definition_hash = sha2(to_json(array(*DEFINING_FIELDS)), 256).alias("definition")
    file = struct("file_id", definition_hash, "file_path").alias("file")
    variables = parse_files(filter_by_kind(files, VARIABLES)).filter("loadable")
    old, new = (
        F.min(when(col("dict_version") == col(version_col), col("file")))
        for version_col in ("old_version", "new_version")
    )
    change_kind = first_match(
        [
            (old.isNull(), "added"),
            (new.isNull(), "removed"),
            (old["definition"] != new["definition"], "edited"),
            (old["file_path"] != new["file_path"], "moved"),
        ]
    )
    return (
        join_on(
            variables.select(*DICTIONARY_KEY, "file_stem", file),
            exploded_pairs,
            DICTIONARY_KEY,
            "inner",
        )
        .groupBy(*pair_key, "file_stem")
        .agg(change_kind.alias("change_kind"))
        .filter("change_kind IS NOT NULL")
    )


def dictionary_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each study's changelog of variables that differ between consecutive versions.

    A variable is ``added``, ``removed``, ``edited`` in one of its defining fields, or only
    ``moved`` to another directory. JSON formatting is ignored.
    """
    version_pairs = consecutive_version_pairs(
        read_table(spark, data_dir, "dictionary_files")
    )
    return variable_changes(dictionary_files(spark, data_dir), version_pairs)


def dictionary_version_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed variables per version pair and flag versioning policy violations.

    Data released as 0.1.0 must work with every dictionary 0.1.x, so adding or removing a variable
    requires a minor or major version bump. A ``patch`` bump that does either is ``breaking``.
    """
    version_pairs = materialize(
        consecutive_version_pairs(read_table(spark, data_dir, "dictionary_files"))
    )
    pair_key = ["study", "old_version", "new_version"]
    counts = {
        f"n_{kind}": count_if(col("change_kind") == kind)
        for kind in ("added", "removed", "edited", "moved")
    }
    old, new = (_version_sort_key(col(name)) for name in ("old_version", "new_version"))
    bump_level = first_match(
        [(old[0] != new[0], "major"), (old[1] != new[1], "minor")], "patch"
    )
    return (
        union_by_name(
            version_pairs,
            variable_changes(dictionary_files(spark, data_dir), version_pairs),
        )
        .groupBy(*pair_key)
        .agg(
            bump_level.alias("level"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn("breaking", expr("level = 'patch' AND n_added + n_removed > 0"))
    )


def variable_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's ancestors via description links, with the minimum ``hops`` to each.

    Supports impact analysis when a variable turns out to be wrong. Links may form cycles and
    chains of any length.
    """
    files = dictionary_files(spark, data_dir)
    links = description_links(files).select(
        *DICTIONARY_KEY,
        lower("file_stem").alias("variable"),
        col("target").alias("ancestor"),
    )
    defined_names = (
        variable_names(files).withColumnRenamed("name", "ancestor").distinct()
    )
    resolved_links = join_on(
        links, defined_names, [*DICTIONARY_KEY, "ancestor"], "left_semi"
    )
    return shortest_hops(resolved_links, DICTIONARY_KEY, "variable", "ancestor")
