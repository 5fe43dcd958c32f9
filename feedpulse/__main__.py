"""Run a job: ``python -m feedpulse JOB DATA_DIR [options]``."""

from feedpulse.cli import main

if __name__ == "__main__":
    main()
