"""Tests for tree-reduced BPE: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skillmarket.llm import queries
from skillmarket.llm.bpe import (
    ID_TYPE,
    SPLIT_PATTERN,
    TreeCodec,
    decode_documents,
    encode_documents,
)
from skillmarket.llm.merges import Vocabulary
from skillmarket.llm.rank_files import read_codec
from skillmarket.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *"aabet 019 \n\t\r'.=!\0\x1c\x85\xa0ßé中　🚀",
    "'s",
    "'ll",
    "tion",
    "   ",
    "<|endoftext|>",
    "a" * 23,
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_rank_file(resolve_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("leaf_size", [1, 3, 16, 2048])
def test_encoding_matches_tiktoken_for_any_leaf_size(
    vocabulary, expected_ids, leaf_size
):
    rng = random.Random(leaf_size)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 60))) for _ in range(200)
    ]
    texts += [
        "a" * 3001,
        "=" * 1027,
        "0" * 999,
        " " * 700,
        generate_text(0, 500).replace(" ", ""),
        generate_text(1, 900),
    ]
    codec = TreeCodec(vocabulary, leaf_size=leaf_size)
    encoded = codec.encode(texts)
    assert [ids.tolist() for ids in encoded] == list(map(expected_ids, texts))
    assert [codec.decode(ids).decode() for ids in encoded] == texts


@settings(deadline=None, database=None)
@given(parts=st.lists(st.text("abehinst", max_size=12), min_size=3, max_size=3))
def test_join_is_associative_and_matches_whole_text_encoding(vocabulary, parts):
    codec = TreeCodec(vocabulary)
    unbounded = (100, 100)
    a, b, c = (np.array(vocabulary.merge(part.encode()), ID_TYPE) for part in parts)
    expected = vocabulary.merge("".join(parts).encode())
    assert codec.join(codec.join(a, b, *unbounded), c, *unbounded).tolist() == expected
    assert codec.join(a, codec.join(b, c, *unbounded), *unbounded).tolist() == expected


def test_pretokenization_matches_tiktoken_across_unicode_versions(expected_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s ".join(characters[start : start + 1000])
        for start in range(0, len(characters), 1000)
    ]
    encoded = read_codec(resolve_tokenizer_path(queries.RANK_FILE)).encode(texts)
    assert [
        i for i, text in enumerate(texts) if encoded[i].tolist() != expected_ids(text)
    ] == []


def test_vocabulary_rejects_unreachable_token():
    with pytest.raises(ValueError, match="cannot produce"):
        Vocabulary({bytes([value]): value for value in range(256)} | {b"abc": 256})


def test_sample_corpus_matches_tiktoken_and_round_trips(
    spark, corpus_dir, expected_ids
):
    def compute_count_and_digests(text):
        ids = np.array(expected_ids(text), ID_TYPE)
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, *compute_count_and_digests(text or ""))
        for doc_id, text in load_sample_texts(corpus_dir).items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    codec = TreeCodec(vocabulary)
    docs = make_documents_df(
        spark,
        [None, "", "twice", "twice", generate_text(0, 400_000)],
        [None, 1, 2, 2, 3],
    )
    encoded = encode_documents(
        with_conflicting_columns(docs, "token_ids", "N_TOKENS", "decoded"), codec
    )
    rows = decode_documents(encoded, codec).collect()
    assert len(rows) == 5 and all(
        row.decoded.decode() == (row.text or "") for row in rows
    )
    assert all(row.n_tokens == len(expected_ids(row.text or "")) for row in rows)
    assert_columns_preserved(rows)
    assert (
        encode_documents(make_documents_df(spark, [None]), codec).first().n_tokens == 0
    )
    assert encode_documents(make_documents_df(spark, []), codec).collect() == []
