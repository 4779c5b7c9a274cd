"""Command-line entry point for the corpus jobs: ``python -m supplycast.llm JOB --input-dir FOLDER``."""

import sys

from supplycast.cli import main
from supplycast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
