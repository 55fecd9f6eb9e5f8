"""Entry point for ``python -m offerlens`` and for ``spark-submit``."""

import sys

from offerlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
