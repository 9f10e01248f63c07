"""Entry point for running the corpus jobs with ``python -m tillroll.llm``."""

from tillroll.cli import main
from tillroll.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS))
