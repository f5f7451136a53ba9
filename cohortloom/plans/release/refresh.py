"""Incremental refresh of the main dataset, avoiding a full rebuild for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom import __version__
from cohortloom.operators.checksums import KeyRanges
from cohortloom.operators.columns import select_by_manifest
from cohortloom.plans.release.current import RECIPES, VERSION, file_name
from cohortloom.plans.release.datasets import (
    ORDER_AND_KEY_COLUMNS,
    build_main,
    read_extracts,
)
from cohortloom.sources.releases import (
    PART,
    published_parts,
    read_release_csv,
    replace_parts,
)
from cohortloom.sources.workspace import resolve_output_dir
from cohortloom.study import VISIT_KEY

VISITS_PER_PART = 250_000


def refresh_main_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = VERSION,
    visits_per_part: int = VISITS_PER_PART,
) -> DataFrame:
    """Publish the main dataset, rewriting only the partitions whose input rows have changed.

    Each partition covers a range of visit keys and is named by a checksum of the extract rows in
    that range. A single scan finds the partitions with inserted, updated or deleted rows; only
    these are joined and sorted, then replaced in one commit. The output matches a full rebuild.
    Returns the dataset as read back from the published files.
    """
    root = resolve_output_dir(spark, output, "release")
    name = file_name("main")
    *extracts, manifest = read_extracts(spark, data_dir, RECIPES["main"].needs).values()
    visits, drugs, covariates = extracts
    checksum_inputs = (
        visits.drop("received_at"),
        drugs,
        select_by_manifest(covariates, manifest, ORDER_AND_KEY_COLUMNS),
    )
    key_ranges = KeyRanges.of(visits, VISIT_KEY, visits_per_part)
    labels = key_ranges.labels(checksum_inputs, __version__)

    published_labels = published_parts(spark, root, name, version)
    stale_part_ids = [
        str(part_id)
        for part_id, label in enumerate(labels)
        if label not in published_labels
    ]
    if stale_part_ids:
        part_column = key_ranges.number().alias(PART)
        if len(stale_part_ids) < len(labels):
            stale_filter = f"{PART} IN ({', '.join(stale_part_ids)})"
            extracts = [
                extract.select("*", part_column).filter(stale_filter).drop(PART)
                for extract in extracts
            ]
        replace_parts(
            build_main(*extracts, manifest, part_column), labels, root, name, version
        )
    return read_release_csv(spark, root, name, version)
