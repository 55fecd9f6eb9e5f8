"""Command-line entry point for the corpus jobs: ``python -m offerlens.llm JOB [options]``."""

import sys

from offerlens.cli import main
from offerlens.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
