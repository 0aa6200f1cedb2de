"""CLI entry point for the corpus jobs: ``python -m ticketrail.llm <job> --data-dir ...``."""

from ticketrail.cli import main
from ticketrail.llm.jobs import JOBS

if __name__ == "__main__":
    main(commands=JOBS)
