"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skillmarket.sources.scratch import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import fail_first_task_attempt

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
NOTICE = "All rights reserved."
ITEM = generate_text(0, 12)

# Synthetic documents chosen to exercise every stage.
TEXTS = [
    (1, f"{generate_text(1, 80)}\n{NOTICE}"),
    (2, f"{NOTICE}\n{generate_text(2, 80)}"),
    (3, f"{generate_text(1, 80)} again"),
    (4, f"{generate_text(4, 40)} {ITEM}"),
    (5, "12345 67890"),
    (6, None),
    (7, ""),
    (8, generate_text(8, 30_000)),
    (8, generate_text(8, 30_000)),
    (None, generate_text(9, 80)),
]


def write_corpus(folder, texts) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xx" if doc_id != 2 else None}
        for doc_id, text in texts
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_handles_edge_cases_and_task_retries(spark, tmp_path):
    data_dir = write_corpus(tmp_path, TEXTS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == spark.createDataFrame(SCHEMA.empty_table()).schema
        input_df = with_conflicting_columns(
            fail_first_task_attempt(docs), "score", "kept_text", "n_tokens"
        )
        docs = materialize(stage(spark, input_df, data_dir), name)
        rows_by_stage[name] = sorted(docs.collect(), key=lambda row: row.doc_id or 0)

    assert [[row.doc_id for row in rows] for rows in rows_by_stage.values()] == [
        [None, 1, 2, 3, 4, 8, 8],
        [None, 1, 2, 3, 4, 8, 8],
        [1, 2, 4, 8],
        [1, 2, 8],
        [1, 2, 8],
    ]
    assert (
        rows_by_stage["line_dedup"][2].text,
        rows_by_stage["line_dedup"][2].n_chars,
    ) == (generate_text(2, 80), len(generate_text(2, 80)))
    assert all(
        row.lossless and len(row.token_ids) == 4 * row.n_tokens > 0
        for row in rows_by_stage["bpe_encoding"]
    )


@pytest.mark.parametrize(
    ("texts", "ids"), [(TEXTS[:4], [1, 2]), ([], [])], ids=["some", "none"]
)
def test_pipeline_end_to_end(spark, tmp_path, texts, ids):
    assert (
        sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, write_corpus(tmp_path, texts)
            ).collect()
        )
        == ids
    )
