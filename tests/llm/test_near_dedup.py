"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from skillmarket.llm import links, queries
from skillmarket.llm.minmax_hash import MinMaxHasher
from skillmarket.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    generate_words,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_near_dedup(texts: dict[int, str | None]) -> list[tuple]:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = {i: get_shingles(text) for i, text in texts.items()}
    component = {i: i for i in texts}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        intersection_size = len(left & right)
        if intersection_size and 100 * intersection_size >= 75 * (
            len(left) + len(right) - intersection_size
        ):
            low, high = sorted((component[a], component[b]))
            component.update({i: low for i in component if component[i] == high})
    return [(i, len(shingle_sets[i]), component[i], component[i] == i) for i in texts]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate texts with many pairs on both sides of the similarity threshold.

    Includes edited copies, overlapping sliding windows, texts with shared boilerplate and repetitive texts.
    """
    original, boilerplate, window_source = (
        generate_words(rng, count) for count in (120, 60, 400)
    )
    edit_rates = [rng.uniform(0, 0.05) for _ in range(150)]
    copies = [
        [
            generate_words(rng, 1)[0] if rng.random() < rate else word
            for word in original
        ]
        for rate in edit_rates
    ]
    sliding_windows = [
        window_source[start : start + 100] for start in range(0, 300, 13)
    ]
    with_boilerplate = [
        generate_words(rng, rng.randint(5, 40)) + boilerplate for _ in range(120)
    ]
    repetitive = [rng.choices("ab", k=rng.randint(3, 60)) for _ in range(120)]
    texts = [
        " ".join(words)
        for words in copies + sliding_windows + with_boilerplate + repetitive
    ]
    return rng.sample(texts, len(texts))


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    assert_rows_equal(
        queries.near_duplicates(spark, corpus_dir),
        brute_force_near_dedup(load_sample_texts(corpus_dir)),
    )


def test_large_clusters_match_brute_force(spark, nothing_is_small):
    words = generate_text(1, 9).split()
    exactly_at_threshold = [
        " ".join(words[:7]),
        " ".join(words[:8]).upper(),
        " ".join(words[:8]),
    ]
    short_texts = [
        None,
        "",
        " \t\n",
        "",
        "Ein Wort",
        "ein\twort ",
        "ein\N{NO-BREAK SPACE}wort",
        "Ä",
        "ä",
    ]
    texts = [
        *generate_near_duplicates(random.Random(0)),
        *exactly_at_threshold,
        *short_texts,
        generate_text(2, 60_000),
        generate_text(2, 50_000),
    ]
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, texts)),
        brute_force_near_dedup(dict(enumerate(texts))),
    )


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_columns(spark):
    text = generate_text(0, 50)
    other_text = generate_text(1, 50)
    docs = make_documents_df(
        spark,
        [text, text, f"{text} more", other_text, None, None, other_text],
        [4, 4, 7, None, 8, 9, 2**62],
    )
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(docs, "component_id", "n_rows")
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [4, 8, 9, 2**62]
    assert {row.component_id for row in deduplicated_rows} == {"mine"}
    assert_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(links, "LINKS_PER_TASK", 20)
    edges = spark.createDataFrame(
        [(i + 1, i) for i in range(60) if i != 40], "a bigint, b bigint"
    )
    assert_rows_equal(
        links.build_components(edges),
        [(i, 0 if i <= 40 else 41) for i in range(61) if i not in (0, 41)],
    )


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    words = generate_text(3, 16).split()
    estimates = []
    for seed in range(2000):
        hasher = MinMaxHasher(bands=8, rows=2, seed=seed)
        left, right = (
            hasher.signature(hasher.shingle_set(" ".join(part)))
            for part in (words[:7], words[1:8])
        )
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * 0.25 / 16
