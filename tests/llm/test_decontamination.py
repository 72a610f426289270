"""Tests that compare decontamination with a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from skillmarket.llm import lookups, queries
from skillmarket.llm.decontamination import drop_contaminated, mark_contamination
from skillmarket.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpus import (
    assert_native_execution,
    assert_no_text_is_shuffled,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    fetch_sql_rows,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_decontamination(texts: dict, items: dict) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in zip(items, map(words_of, items.values())):
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index[words[i : i + 10]].add(item_id)
    rows, lengths = [], set(map(len, ngram_index))
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        hit_spans = [
            (i, i + n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        item_ids = {
            item_id
            for start, end in hit_spans
            for item_id in ngram_index[words[start:end]]
        }
        rows.append(
            (
                doc_id,
                len(words),
                len({i for span in hit_spans for i in range(*span)}),
                sorted(item_ids),
            )
        )
    return rows


def make_benchmark_df(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def test_sample_corpus_matches_reference_without_python_udfs(
    spark, corpus_dir, written_plans
):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_decontamination(
            load_sample_texts(corpus_dir), load_sample_texts(corpus_dir, "benchmark")
        )
    ]
    assert any(row[-1] for row in expected)
    report = queries.benchmark_contamination(spark, corpus_dir)
    assert_native_execution([get_physical_plan(report), *written_plans])
    assert_rows_equal(report, expected)
    assert_rows_equal(report, fetch_sql_rows(BENCHMARK_CONTAMINATION_SQL, corpus_dir))


@pytest.mark.parametrize(
    "broadcast", [True, False], ids=["small benchmark", "large benchmark"]
)
def test_repetitive_texts_and_varied_item_lengths_match_brute_force(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)

    def make_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "é", "7🚀"], k=n_words)
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    items = [
        None,
        "",
        "?!",
        "É",
        "rare pair",
        "a " * 12,
        *(make_text(length) for length in (4, 5, 6, 9, 10, 11, 40, 300)),
    ]
    texts = [
        None,
        "",
        "É",
        "Rare-PAIR rare",
        "a " * 9,
        *items[5:],
        *(make_text(rng.randrange(80)) for _ in range(200)),
    ]
    texts.append(f"{generate_text(0, 100_000)} {items[-1]}")
    marked = mark_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    expected = brute_force_decontamination(
        dict(enumerate(texts)), dict(enumerate(items))
    )
    assert_rows_equal(marked.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_salts_hot_keys_and_keeps_all_matches_with_saturated_filter(
    spark, nothing_is_small, written_plans, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_FILTER_WORDS", 1)
    items = [generate_text(seed, 30) for seed in range(20)]
    texts = [
        f"{generate_text(100 + n, n)} {items[0] if n % 3 else ''} {generate_text(200 + n, 7)}"
        for n in range(60)
    ] + [None] * 30
    marked = mark_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    report = marked.select("doc_id", "n_words", "n_hit", "item_ids")
    assert_rows_equal(
        report,
        brute_force_decontamination(dict(enumerate(texts)), dict(enumerate(items))),
    )
    assert (
        len(
            [
                plan
                for plan in written_plans
                if re.search(r"hashpartitioning\(key_hash.*salt#", plan)
            ]
        )
        == 2
    )
    assert_native_execution(written_plans)
    assert_no_text_is_shuffled([get_physical_plan(report), *written_plans])


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    item = generate_text(0, 12)
    texts = [f"one two {item}", item, item, "clean", "clean", None]
    ids = [None, 1, 1, 1, None, 2]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "n_hit", "seeds", "item_ids"
    )
    items = make_benchmark_df(spark, [item] * 4, [None, 7, 7, 8])
    rows = mark_contamination(docs, items).collect()
    hits = sorted(
        (row.doc_id or 0, row.hit_spans, row.item_ids) for row in rows if row.n_hit
    )
    assert (len(rows), hits) == (
        6,
        [(0, [(2, 14)], [7, 8]), (1, [(0, 12)], [7, 8]), (1, [(0, 12)], [7, 8])],
    )
    assert_columns_preserved(rows)
    clean_docs = drop_contaminated(docs, items).select("doc_id", "text", "n_hit")
    assert_rows_equal(
        clean_docs, [(1, "clean", "mine"), (None, "clean", "mine"), (2, None, "mine")]
    )


def test_handles_empty_tables(spark):
    assert (
        mark_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, ["an item"])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, ["a text"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
