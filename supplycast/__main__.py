"""Entry point for ``python -m supplycast`` and ``spark-submit``."""

import sys

from supplycast.cli import main

if __name__ == "__main__":
    sys.exit(main())
