"""Command-line interface that exposes each query as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from skillmarket.queries.catalog import QUERIES, Catalog
from skillmarket.reporting import log
from skillmarket.session import build_session
from skillmarket.sources.jdbc import Database


def read_database(path: str) -> Database:
    """Read JDBC connection settings from a ``key=value`` file, keeping the password off the command line."""
    lines = [
        line
        for line in Path(path).read_text(encoding="utf-8").splitlines()
        if not line.startswith("#")
    ]
    properties = {
        key.strip(): value.strip()
        for key, _, value in (line.partition("=") for line in lines)
        if key
    }
    return Database(properties.pop("url"), properties)


# Type converter and help text for query parameters that need custom parsing or a description.
_OPTIONS = {
    "output": (
        str,
        "folder for the tables and reports that the query writes (default: none are kept)",
    ),
    "statement": (str, "SQL over companies, jobs and job_skills"),
    "database": (read_database, "file of key=value lines with url, user and password"),
    "model": (resolve_name, "text model as package.module:function"),
}


def _add_query_subcommand(
    subparsers, name: str, query: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(query)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument(
        "data_dir", help="folder that holds the input tables as <name>.parquet"
    )
    for param in list(inspect.signature(query).parameters.values())[2:]:
        inferred_type = str if param.default is None else type(param.default)
        arg_type, help_text = _OPTIONS.get(
            param.name, (inferred_type, "default: %(default)s")
        )
        kwargs = {"nargs": "+"} if arg_type is tuple else {"type": arg_type}
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            **kwargs,
            default=param.default,
            help=help_text,
        )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )
    parser.add_argument("--log-file", help="append the run log to this file as well")


def main(argv: Sequence[str] | None = None, queries: Catalog = QUERIES) -> int:
    """Run the query selected by ``argv``. Return exit code 0 on success or 1 if the query fails."""
    parser = argparse.ArgumentParser(
        prog="skillmarket", description="Job-posting and skill-demand analytics."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in queries.items():
        _add_query_subcommand(subparsers, name, query)
    options = vars(parser.parse_args(argv))
    name, save_path, n_rows, log_file = (
        options.pop(key) for key in ("query", "save", "rows", "log_file")
    )

    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file, encoding="utf-8")] if log_file else []),
    ]
    log.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
        log.addHandler(handler)
    try:
        if "output" in options and not options["output"]:
            log.warning(
                "%s: without --output, the tables that it writes are removed when it ends",
                name,
            )
        result_df = queries[name](build_session(), **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(n_rows, truncate=80)
    except Exception:
        log.exception("%s failed", name)
        return 1
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()
    return 0
