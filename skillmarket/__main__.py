"""Entry point for ``python -m skillmarket`` and ``spark-submit``."""

import sys

from skillmarket.cli import main

if __name__ == "__main__":
    sys.exit(main())
