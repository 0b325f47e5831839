"""Command-line entry point for the corpus jobs."""

from rowtrail.cli import main
from rowtrail.llm import queries
from rowtrail.plans import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
