"""Command-line entry point for the corpus jobs: ``python -m cohortloom.llm JOB DATA_DIR``."""

import sys

from cohortloom.cli import main
from cohortloom.llm import jobs

COMMANDS = (
    jobs.url_verdicts,
    jobs.related_documents,
    jobs.duplicate_classes,
    jobs.document_licences,
    jobs.packed_sequences,
    jobs.archive_audit,
    jobs.shard_manifest,
    jobs.document_languages,
    jobs.benchmark_contamination,
    jobs.token_digests,
    jobs.tokenizer_alignment,
    jobs.conversation_repairs,
    jobs.token_counts,
)

if __name__ == "__main__":
    sys.exit(main(jobs=COMMANDS))
