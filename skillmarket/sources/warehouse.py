"""Warehouse storage: the ``companies``, ``jobs`` and ``job_skills`` Parquet tables in one folder."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skillmarket.schemas import PRIMARY_KEYS, TABLE_SCHEMAS
from skillmarket.session import run_concurrently
from skillmarket.sources.filesystem import exists
from skillmarket.sources.tables import (
    append,
    append_new_rows,
    empty_table,
    read_table_or_empty,
    get_table_path,
    resolve_warehouse_folder,
)


class Warehouse(NamedTuple):
    """The three warehouse tables as of the time they were opened, in load order."""

    companies: DataFrame
    jobs: DataFrame
    job_skills: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.jobs.sparkSession

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return self._asdict()

    def register_views(self) -> None:
        """Register the tables as the temporary views ``companies``, ``jobs`` and ``job_skills``."""
        for name, table in self.by_name().items():
            table.createOrReplaceTempView(name)

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run ad hoc SQL over the tables. ``:name`` markers are bound as parameters, never interpolated."""
        self.register_views()
        return self.spark.sql(statement, args=parameters)


WAREHOUSE_TABLES = Warehouse._fields


def _resolve_table_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return each table's path. The current build is resolved once, so all three come from the same build."""
    build_folder = resolve_warehouse_folder(spark, folder)
    return {name: get_table_path(build_folder, name) for name in WAREHOUSE_TABLES}


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open an existing warehouse. Reopen it to see rows from later loads."""
    return Warehouse(
        *(
            spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
            for name, path in _resolve_table_paths(spark, folder).items()
        )
    )


def open_warehouse_or_empty(spark: SparkSession, folder: str) -> Warehouse:
    """Open a warehouse, treating missing tables as empty."""
    return Warehouse(
        *(
            read_table_or_empty(spark, path, TABLE_SCHEMAS[name])
            for name, path in _resolve_table_paths(spark, folder).items()
        )
    )


def create_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create any missing tables with their declared schemas, then open the warehouse."""
    missing_tables = [
        name
        for name, path in _resolve_table_paths(spark, folder).items()
        if not exists(spark, path)
    ]
    run_concurrently(
        spark,
        *(
            partial(insert, empty_table(spark, TABLE_SCHEMAS[name]), folder, name)
            for name in missing_tables
        ),
    )
    return open_warehouse(spark, folder)


def copy_warehouse(warehouse: Warehouse, folder: str) -> None:
    """Create a working copy in ``folder``, or resume an interrupted copy. A completed copy is left unchanged."""

    def copy_table(name: str, rows: DataFrame) -> None:
        path = _resolve_table_paths(warehouse.spark, folder)[name]
        if not exists(warehouse.spark, f"{path}/_SUCCESS"):
            append_new_rows(rows, path, PRIMARY_KEYS[name])

    run_concurrently(
        warehouse.spark,
        *(
            partial(copy_table, name, rows)
            for name, rows in warehouse.by_name().items()
        ),
    )


def insert(rows: DataFrame, folder: str, name: str) -> int:
    """Append ``rows`` to the warehouse table ``name`` and return the number of rows written."""
    return append(
        rows.select(*TABLE_SCHEMAS[name].names),
        _resolve_table_paths(rows.sparkSession, folder)[name],
    )
