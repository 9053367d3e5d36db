"""Run a corpus job from the command line."""

from foresift.cli import main
from foresift.llm import jobs

AVAILABLE_JOBS = (
    jobs.toxicity,
    jobs.url_filter,
    jobs.lm_scoring,
    jobs.exact_dedup,
    jobs.jaccard_join,
    jobs.simhash_dedup,
    jobs.substring_dedup,
    jobs.spelling_variants,
    jobs.source_mixing,
    jobs.packing,
    jobs.token_files,
    jobs.merkle_manifest,
    jobs.manifest_audit,
    jobs.top_k_search,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in AVAILABLE_JOBS})
