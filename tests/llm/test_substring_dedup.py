"""Tests that passage deduplication removes repeated passages and preserves all other text."""

import random
import re

from skillmarket.llm import queries
from skillmarket.llm.substring_dedup import dedup_passages
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    generate_words,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)


def find_repeated_ngram_starts(
    texts: dict[int, str], ngram_size: int
) -> dict[int, list[int]]:
    """Return, per document, the start positions of word n-grams that occur earlier in the corpus."""
    first_seen, starts_by_doc = {}, {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        ngrams = (
            (pos, hash(tuple(words[pos : pos + ngram_size])))
            for pos in range(len(words) - ngram_size + 1)
        )
        starts_by_doc[doc_id] = [
            pos
            for pos, ngram_hash in ngrams
            if first_seen.setdefault(ngram_hash, (doc_id, pos)) != (doc_id, pos)
        ]
    return starts_by_doc


def assert_sound_and_complete(
    texts: dict[int, str], results: dict[int, tuple[list, str]]
) -> None:
    allowed_removals = find_repeated_ngram_starts(texts, 32)
    required_removals = find_repeated_ngram_starts(texts, 50)
    assert results.keys() == texts.keys() and any(required_removals.values())
    for doc_id, (spans, kept_text) in results.items():
        text, removed_offsets = texts[doc_id], {
            pos for start, end in spans for pos in range(start, end)
        }
        assert kept_text == "".join(
            character
            for pos, character in enumerate(text)
            if pos not in removed_offsets
        )
        removed_word_indices = {
            i
            for i, word in enumerate(re.finditer(r"\S+", text))
            if word.start() in removed_offsets
        }
        assert removed_word_indices <= {
            pos + offset for pos in allowed_removals[doc_id] for offset in range(32)
        }
        assert all(
            len(removed_word_indices.intersection(range(pos, pos + 50))) >= 32
            for pos in required_removals[doc_id]
        )


def test_deduplicates_sample_corpus(spark, corpus_dir):
    results = {
        row.doc_id: (
            [
                tuple(map(int, span))
                for span in re.findall(r"(\d+):(\d+)", row.removed_spans)
            ],
            row.text,
        )
        for row in queries.deduplicated_passages(spark, corpus_dir).collect()
    }
    assert_sound_and_complete(
        {i: text or "" for i, text in load_sample_texts(corpus_dir).items()}, results
    )


def test_detects_duplicate_passages_within_and_across_lines(spark, nothing_is_small):
    rng = random.Random(0)
    passages = [generate_words(rng, 50) for _ in range(40)]

    def generate_document() -> str:
        words = [
            "🚀",
            *generate_words(rng, rng.randrange(60)),
            *rng.choice(passages),
            *generate_words(rng, 9),
        ]
        separators = [" "] * 9 + ["\n", "\t ", "\r\n"]
        return "".join(
            rng.choice((word, word.upper())) + rng.choice(separators) for word in words
        )

    texts = [generate_document() for _ in range(200)] + [
        generate_text(1, 40_000),
        generate_text(1, 30_000),
        "ho " * 500,
    ]
    rows = dedup_passages(make_documents_df(spark, texts)).collect()
    assert_sound_and_complete(
        dict(enumerate(texts)),
        {row.doc_id: (row.removed_spans, row.kept_text) for row in rows},
    )


def test_removes_exact_line_spans_from_all_but_lowest_doc_id(spark):
    passage = "\n".join(generate_text(seed, 12) for seed in range(4))
    prefix = f"Größe {generate_text(9, 40)}\n"
    text_with_duplicate = f"{prefix}{passage}\nend"
    docs = make_documents_df(
        spark,
        [passage, text_with_duplicate, text_with_duplicate, passage, passage, None, ""],
        [None, 5, 5, 3, 3, 1, 2],
    )
    rows = dedup_passages(
        with_conflicting_columns(docs, "kept_text", "removed_spans")
    ).collect()
    changed = [
        (row.doc_id, row.kept_text, row.removed_spans)
        for row in rows
        if row.kept_text != (row.text or "")
    ]
    assert (
        changed
        == [(5, f"{prefix}end", [(len(prefix), len(text_with_duplicate) - 3)])] * 2
    )
    assert len(rows) == 7
    assert_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert dedup_passages(make_documents_df(spark, [])).collect() == []
