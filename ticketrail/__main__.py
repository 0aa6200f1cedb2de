"""Entry point for running a job from the command line or with ``spark-submit``."""

from ticketrail.cli import main

if __name__ == "__main__":
    main()
