"""Command-line entry point for corpus jobs: ``python -m tallyward.llm <job> <input>``."""

from tallyward.cli import main
from tallyward.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
