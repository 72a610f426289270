"""Tests for line deduplication against a brute-force reference, and for Bloom filter candidate selection."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size, when, xxhash64

from skillmarket.llm import queries
from skillmarket.llm.bloom import find_duplicate_candidates
from skillmarket.llm.line_dedup import dedup_lines
from skillmarket.llm.statements import DEDUPLICATED_LINES_SQL
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    fetch_sql_rows,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_line_dedup(texts: dict[int, str | None]) -> list[tuple]:
    first_doc_by_key, rows = {}, []
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        rows.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return rows


def test_sample_corpus_matches_brute_force_and_sql(spark, corpus_dir):
    expected = [
        (*counts, sha256(text.encode()).hexdigest())
        for *counts, text in brute_force_line_dedup(load_sample_texts(corpus_dir))
    ]
    report = queries.deduplicated_lines(spark, corpus_dir).toArrow()
    assert_rows_equal(report, expected)
    assert_rows_equal(report, fetch_sql_rows(DEDUPLICATED_LINES_SQL, corpus_dir))


@pytest.mark.parametrize("bits_per_line", [1, 16])
def test_result_is_independent_of_bloom_filter_size(
    spark, nothing_is_small, bits_per_line
):
    rng = random.Random(0)
    variants = [
        "ten points",
        " TEN points\r",
        "ten  points",
        "nine only",
        "Überschrift",
        "überschrift",
        "🚀" * 9,
        "",
    ]
    line_pool = [
        *variants,
        "\N{NO-BREAK SPACE}ten points",
        *(generate_text(seed, 3) for seed in range(300)),
    ]
    texts = [
        None,
        "",
        "\n",
        *("\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(150)),
    ]
    texts += [
        "\n".join(variants),
        "\n".join(rng.choices(line_pool, k=30_000)),
        "x" * 500_000,
        "X" * 500_000,
    ]
    result = dedup_lines(make_documents_df(spark, texts), bits_per_line=bits_per_line)
    expected = brute_force_line_dedup(dict(enumerate(texts)))
    assert_rows_equal(
        result.select("doc_id", "n_lines", size("dropped_lines"), "kept_text"), expected
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    docs = spark.range(0, 60_000, numPartitions=4).toDF("doc_id")
    value = when(col("doc_id") % 3 == 0, -1).otherwise(col("doc_id") % 57_000)
    candidate_ids = {
        row.doc_id for row in find_duplicate_candidates(docs, xxhash64(value)).collect()
    }
    duplicate_ids = {i for i in range(60_000) if i % 3 == 0 or i % 57_000 < 3000}
    assert duplicate_ids <= candidate_ids
    assert len(candidate_ids - duplicate_ids) < 0.01 * (60_000 - len(duplicate_ids))


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    line = "the same long line"
    docs = make_documents_df(
        spark,
        [line, line, f"a\n{line}", f"{line}\nb", f"{line}\nb", f"c\n{line}"],
        [None, 1, 1, 2, 2, 2],
    )
    rows = dedup_lines(
        with_conflicting_columns(docs, "kept_text", "dropped_lines", "N_LINES")
    ).collect()
    expected = [(0, line), (1, f"a\n{line}"), (1, line), (2, "b"), (2, "b"), (2, "c")]
    assert sorted((row.doc_id or 0, row.kept_text) for row in rows) == expected
    assert_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
