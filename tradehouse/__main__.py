"""CLI entry point for ``python -m tradehouse`` and ``spark-submit``."""

import sys

from tradehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
