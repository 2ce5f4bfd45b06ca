"""CLI entry point for ``python -m rxgap`` and ``spark-submit``."""

import sys

from rxgap.cli import main

if __name__ == "__main__":
    sys.exit(main())
