"""CLI entry point for the corpus jobs: ``python -m tillbook.llm JOB CORPUS_DIR ...``."""

from tillbook.cli import main
from tillbook.llm import queries

JOBS = (
    queries.token_counts,
    queries.archived_pages,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.quality_scores,
    queries.rule_verdicts,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.document_licences,
    queries.stored_tokens,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
