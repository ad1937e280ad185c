"""CLI entry point for ``python -m pricewatch.llm`` and ``spark-submit``."""

import sys

from pricewatch.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
