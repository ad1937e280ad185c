"""CLI entry point for ``python -m pricewatch`` and ``spark-submit``."""

import sys

from pricewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
