"""Entry point for ``python -m skillmarket.llm``, which exposes the corpus reports as subcommands."""

import sys

from skillmarket.cli import main
from skillmarket.llm import queries
from skillmarket.queries.catalog import build_catalog

if __name__ == "__main__":
    sys.exit(main(queries=build_catalog(queries)))
