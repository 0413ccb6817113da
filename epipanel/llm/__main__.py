"""CLI entry point for corpus jobs. Run ``python -m epipanel.llm --help`` to list them."""

from epipanel.cli import main
from epipanel.llm import queries

JOBS = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.near_copy_groups,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.unigram_token_counts,
    queries.byte_token_round_trip,
    queries.stored_token_ids,
    queries.closest_embeddings,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
