"""Entry point for ``python -m ratingflow`` and for spark-submit."""

import sys

from ratingflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
