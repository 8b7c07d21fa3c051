"""CLI entry point for the corpus jobs: ``python -m marketlens.llm JOB DATA_DIR [options]``."""

from marketlens.catalog import discover_jobs
from marketlens.cli import main
from marketlens.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
