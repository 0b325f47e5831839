"""Run a job from the command line: ``python -m rowtrail JOB DATA_DIR [options]``."""

from rowtrail.cli import main

if __name__ == "__main__":
    main()
