"""Command-line entry point for this subpackage's queries: ``python -m threshmill.llm``."""

from threshmill.cli import main
from threshmill.llm import queries

JOBS = (
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.url_verdicts,
    queries.similar_text_components,
    queries.similar_vector_components,
    queries.repeated_byte_removal,
    queries.packing_layout,
    queries.license_findings,
    queries.quality_scores,
    queries.toxicity_scores,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
