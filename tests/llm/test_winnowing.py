"""Tests that winnowing matches a reference implementation and meets its detection guarantee."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillmarket.llm.hashing import RollingHash, code_points
from skillmarket.llm.winnowing import compare_texts, fingerprint_documents, winnow
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def find_rightmost_minima(values: list[int], window_size: int) -> list[int]:
    windows = (
        range(start, min(start + window_size, len(values)))
        for start in range(max(len(values) - window_size + 1, 1))
    )
    return sorted(
        {min(indices, key=lambda i: (values[i], -i)) for indices in windows if indices}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), max_size=60), st.integers(1, 12))
def test_selects_rightmost_minimum_per_window(values, window_size):
    assert winnow(
        np.array(values, np.uint64) << np.uint64(16), window_size
    ).tolist() == find_rightmost_minima(values, window_size)


def test_handles_windows_spanning_block_boundaries():
    values = random.Random(0).choices(range(50), k=140_000)
    assert winnow(
        np.array(values, np.uint64) << np.uint64(16), 5
    ).tolist() == find_rightmost_minima(values, 5)


def test_rolling_hash_depends_only_on_k_gram():
    text = "abracadabra 🚀 abracadabra"
    rolling_hash = RollingHash(4)
    hashes = rolling_hash(code_points(text)).tolist()
    assert hashes == [
        rolling_hash(code_points(text[pos : pos + 4])).item()
        for pos in range(len(text) - 3)
    ]
    assert len(set(hashes)) == len(
        {text[pos : pos + 4] for pos in range(len(text) - 3)}
    )


def test_detects_shared_substring_of_guaranteed_length_at_correct_offset(spark):
    shared_text = generate_text(0, 20)[:32]
    texts = [
        f"🚀{generate_text(seed, seed)}{shared_text}{generate_text(-seed, 9)}"
        for seed in range(1, 60)
    ]
    fingerprints = []
    for row in fingerprint_documents(make_documents_df(spark, texts)).collect():
        start = row.text.index(shared_text)
        fingerprints.append(
            {
                (hash_value, position - start)
                for hash_value, position in zip(*row.fingerprint)
            }
        )
    assert any(0 <= offset <= 32 - 12 for _, offset in set.intersection(*fingerprints))


def test_similarity_is_proportional_to_overlap(spark):
    text = generate_text(0, 2000)
    pairs = [
        (text, text),
        (text, text[: len(text) // 2]),
        (text, generate_text(1, 2000)),
        (None, ""),
        ("a", ""),
        ("a", "a"),
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    similarities = [
        row.near_other for row in compare_texts(pairs_df, {"other": "other"}).collect()
    ]
    assert similarities == [1, pytest.approx(0.5, abs=0.05), 0, 1, 0, 1]


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(
        spark, [None, "", "short", "short", "x" * 300_000], [None, 1, 2, 2, 3]
    )
    rows = fingerprint_documents(
        with_conflicting_columns(docs, "fingerprint")
    ).collect()
    assert sorted(len(row.fingerprint.hashes) for row in rows) == [
        0,
        0,
        1,
        1,
        300_000 - 31,
    ]
    assert_columns_preserved(rows)
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []
