"""CLI entry point for ``python -m platerank`` and ``spark-submit``."""

import sys

from platerank.cli import main

if __name__ == "__main__":
    sys.exit(main())
