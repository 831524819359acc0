"""CLI entry point for ``python -m foldsmith`` and spark-submit."""

import sys

from foldsmith.cli import main

if __name__ == "__main__":
    sys.exit(main())
