"""Run a corpus job: ``python -m feedpulse.llm JOB DATA_DIR``."""

from feedpulse.cli import main
from feedpulse.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
