"""Test helpers for building input tables and comparing results against DuckDB."""

import json
import math
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skillmarket.schemas import TABLE_SCHEMAS
from skillmarket.sources.tables import get_table_path
from skillmarket.sources.warehouse import Warehouse

Rows = Sequence[Mapping[str, object]]


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``. Omitted columns default to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_table_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def postings(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    """Build a ``raw_postings`` DataFrame, defaulting to sequential ``ingest_seq`` values and snapshot 1."""
    return make_table_df(
        spark,
        "raw_postings",
        [{"ingest_seq": i, "snapshot_id": 1, **row} for i, row in enumerate(rows, 1)],
    )


def make_response(page: int, *hits: Mapping[str, object], **overrides: object) -> dict:
    """Build a ``search_pages`` row, defaulting to a successful first attempt with one hit."""
    body = json.dumps({"results": hits or [{"title": "Analyst"}]})
    return {
        "snapshot_id": 1,
        "query_idx": 0,
        "page": page,
        "attempt": 1,
        "status": 200,
        "body": body,
        **overrides,
    }


def make_warehouse(
    spark: SparkSession, skills_by_company: Mapping[str, Sequence[str]]
) -> Warehouse:
    """Build a warehouse with one job per company."""
    indexed_companies = list(enumerate(skills_by_company.items()))
    return Warehouse(
        make_table_df(
            spark,
            "companies",
            [
                {"company_id": i, "company_name": name}
                for i, (name, _) in indexed_companies
            ],
        ),
        make_table_df(
            spark,
            "jobs",
            [
                {"job_id": i, "title": "Analyst", "company_id": i}
                for i, _ in indexed_companies
            ],
        ),
        make_table_df(
            spark,
            "job_skills",
            [
                {"job_id": i, "skill_name": s}
                for i, (_, skills) in indexed_companies
                for s in skills
            ],
        ),
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass ``df`` through unchanged, failing each task at the end of its first attempt to force a retry."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            get_table_path(str(folder), table_name),
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{get_table_path(data_dir, table_name)}'"
            )
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:z.5f}" if isinstance(value, float) else value for value in row]
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(result: DataFrame | pa.Table, expected: Sequence[tuple]) -> None:
    """Assert that rows are equal, ignoring row order and allowing for floating-point error."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} instead of {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``statement``."""

    def get_normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).removeprefix("large_").partition("[")[0])
            for field in table.schema
        ]

    expected = run_sql(statement, data_dir)
    assert get_normalized_schema(actual) == get_normalized_schema(
        expected
    ), f"{get_normalized_schema(actual)} instead of {get_normalized_schema(expected)}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including per-node details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no keyless joins, unpartitioned windows, row-wise Python UDFs or repeated parsing."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )
    for expensive_expr in ("lower(description", "from_json(", "from_csv("):
        assert all(line.count(expensive_expr) <= 1 for line in plan.splitlines())
        assert not any(
            expensive_expr in line
            for line in plan.splitlines()
            if line.startswith("Condition")
        )
