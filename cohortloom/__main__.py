"""Entry point for ``python -m cohortloom`` and ``spark-submit``."""

import sys

from cohortloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
