"""Entry point for ``python -m lendlens COMMAND ...``; can also be run with ``spark-submit``."""

import sys

from lendlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
