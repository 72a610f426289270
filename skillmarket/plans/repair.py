"""Write a repaired copy of the warehouse, with an audit trail of all changes."""

from functools import partial

from pyspark.sql.functions import lit

from skillmarket.operators.repair import RepairResult, plan_repair
from skillmarket.operators.validation import count_constraint_violations
from skillmarket.plans.load import require_no_violations
from skillmarket.reporting import logged
from skillmarket.schemas import PRIMARY_KEYS
from skillmarket.session import run_concurrently
from skillmarket.sources.scratch import working_tables
from skillmarket.sources.tables import BUILDS_DIR, read_table_or_empty
from skillmarket.sources.versions import new_version
from skillmarket.sources.warehouse import Warehouse, copy_warehouse, open_warehouse


def repair_warehouse(warehouse: Warehouse, folder: str) -> RepairResult:
    """Publish a repaired copy of ``warehouse`` as the current build in ``folder`` and return the written tables.

    The audit tables ``removed_jobs``, ``changed_jobs`` and ``changed_skills`` are written to the same build. The build
    is published only if it satisfies the primary and foreign key constraints and jobs are unique by title and company.
    Companies are copied unchanged.
    """
    spark = warehouse.spark
    with logged("repair"), working_tables(), new_version(
        spark, f"{folder}/{BUILDS_DIR}"
    ) as build_dir:
        repaired, *audit_dfs = plan_repair(warehouse)
        paths = [f"{build_dir}/{name}" for name in RepairResult._fields[1:]]
        write_tasks = (
            partial(df.write.parquet, path) for df, path in zip(audit_dfs, paths)
        )
        run_concurrently(
            spark, partial(copy_warehouse, repaired, build_dir), *write_tasks
        )

        staged = open_warehouse(spark, build_dir)
        duplicates = (
            staged.jobs.dropna(subset="company_id")
            .groupBy("title", "company_id")
            .count()
            .filter("count > 1")
        )
        violations = duplicates.groupBy(lit("unique jobs(title, company_id)")).sum(
            "count"
        )
        require_no_violations(
            count_constraint_violations(staged, tuple(PRIMARY_KEYS.items())).union(
                violations
            )
        )
    return RepairResult(
        staged,
        *(
            read_table_or_empty(spark, path, df.schema)
            for df, path in zip(audit_dfs, paths)
        ),
    )
