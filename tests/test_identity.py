"""Tests for connected components and near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from skillmarket.operators.components import connected_components
from skillmarket.operators.near_duplicates import find_near_duplicate_descriptions
from skillmarket.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    postings,
    collect_sorted_rows,
    make_table_df,
)


def find_connected_components(nodes, has_edge) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def test_connected_components_handles_long_chains_cycles_and_hubs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = {
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(350, 450)),
        (500, 501),
        (501, 502),
        (502, 500),
    }
    expected = find_connected_components(
        range(503), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    components = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows_equal(
        components,
        [(node, min(group)) for node, group in expected.items() if node != min(group)],
    )


@pytest.fixture(scope="module")
def edited_ads() -> list[str | None]:
    """Generate clusters of near-duplicate ads, including one large cluster, and many ads with shared boilerplate."""
    rng = random.Random(0)

    def generate_words(length: int) -> list[str]:
        return [f"wört{rng.randrange(5000)}" for _ in range(length)]

    ads = [
        None,
        "",
        "zwei Worte",
        "Zwei Worte!",
        "genau drei Worte",
        "Genau, drei Worte.",
    ]
    boilerplate = generate_words(60)
    for cluster_size in [3] * 60 + [40]:
        original = generate_words(rng.randint(30, 90))
        for pos in rng.choices(range(len(original)), k=cluster_size):
            ads.append(
                " ".join(
                    original[:pos]
                    + generate_words(rng.randint(0, 2))
                    + original[pos + rng.randint(0, 2) :]
                )
            )
    return (
        ads
        + [
            " ".join(boilerplate + generate_words(rng.randint(4, 14)))
            for _ in range(80)
        ]
        + ads[:20]
    )


def find_similar_pairs(ads: list[str | None], threshold: float) -> set[tuple]:
    tokenized = {ads.index(text) + 1: words(text) for text in ads if text}
    shingles = {
        seq: set(zip(tokens, tokens[1:], tokens[2:]))
        for seq, tokens in tokenized.items()
        if len(tokens) >= 3
    }
    jaccard_scores = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    ]
    return {pair for pair in jaccard_scores if pair[2] >= threshold}


@pytest.mark.parametrize(
    ("threshold", "max_paired_bucket"), [(0.8, 1000), (0.8, 16), (0.8, 1), (0.5, 4)]
)
def test_near_duplicates_have_no_false_positives_and_high_recall(
    spark, edited_ads, threshold, max_paired_bucket
):
    raw = postings(spark, *[{"description": text} for text in edited_ads])
    actual = collect_sorted_rows(
        find_near_duplicate_descriptions(raw, threshold, max_paired_bucket)
    )
    expected = find_similar_pairs(edited_ads, threshold)
    assert len(actual) == len(set(actual))
    assert set(actual) <= expected
    assert len(actual) >= 0.99 * len(expected) > 500
