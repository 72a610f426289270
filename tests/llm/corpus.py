"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_sorted_rows

# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "text_hash",
    "words",
    "start",
    "digest",
    "size",
    "row",
    "found",
    "salt",
    "partner",
    "a.b",
)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id`` and ``text``. IDs default to a sequence starting at 0."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_native_execution(plans: Iterable[str]) -> None:
    assert not any(
        node in plan
        for plan in plans
        for node in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
    )


def assert_no_text_is_shuffled(plans: Iterable[str]) -> None:
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning",
        "\n".join(plans),
    )
    assert shuffles and not any(re.search(r"\btext#", columns) for columns in shuffles)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnoprstuäé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), n_words))


def load_sample_texts(
    data_dir: str, table_name: str = "documents"
) -> dict[int, str | None]:
    """Load a sample table as a mapping from ID to text, in ascending ID order."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table["text"].to_pylist())))


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return collect_sorted_rows(pa.table(connection.sql(query)))
