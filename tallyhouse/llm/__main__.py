"""CLI entry point that adds the corpus jobs to the library's ``run`` command."""

from tallyhouse.cli import main
from tallyhouse.llm import jobs
from tallyhouse.llm.fixity import audit_replica

CORPUS_JOBS = (
    jobs.document_quality,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_classes,
    jobs.embedding_duplicates,
    jobs.personal_data_report,
    jobs.secrets_report,
    jobs.target_likeness,
    jobs.byte_pair_round_trip,
    jobs.document_packing,
    audit_replica,
)

if __name__ == "__main__":
    main(further_jobs=CORPUS_JOBS)
