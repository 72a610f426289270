"""Tests for token record encoding, framing and indexing."""

import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skillmarket.llm import queries, token_records
from skillmarket.llm.tables import resolve_tokenizer_path
from skillmarket.llm.token_records import (
    frame_record,
    read_token_records,
    unframe_record,
    write_token_records,
)
from skillmarket.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def vocabulary_file() -> Path:
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


def encode_with_reference_tokenizer(path: Path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *"ab1   \n\t\r\v'.\x1c\x7f\x85\xa0  　é中—あ🚀",
        "'s",
        "tion",
        "<|endoftext|>",
    ]
    texts = [
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1000)),
    ]
    encoder = TextEncoder(resolve_tokenizer_path(name).read_text(encoding="utf-8"))
    for batch in (texts[:500], texts, texts):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch))
        ] == encode_with_reference_tokenizer(resolve_tokenizer_path(name), batch)
    assert [ids.tolist() for ids in encoder.encode(pa.array(["", ""]))] == [[], []]


def test_sample_corpus_matches_reference(spark, corpus_dir, vocabulary_file):
    texts = load_sample_texts(corpus_dir)
    encoded = [
        np.array([*ids, 0], "<u4")
        for ids in encode_with_reference_tokenizer(vocabulary_file, texts.values())
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = list(zip(texts, offsets, map(len, encoded), map(zlib.crc32, encoded)))
    assert_rows_equal(queries.token_files(spark, corpus_dir), expected)


def test_edge_case_rows_round_trip_in_order_with_and_without_index(
    spark, folder, vocabulary_file
):
    ids = [None, -5, 2, 2, 2, 7, 2**62]
    texts = ["no id", None, "a", "a", "b", "", generate_text(0, 50_000)]
    write_token_records(
        with_conflicting_columns(make_documents_df(spark, texts, ids), "file"),
        folder,
        vocabulary_file,
        shards=3,
    )
    expected = [
        [*encoded, 0]
        for encoded in encode_with_reference_tokenizer(vocabulary_file, texts)
    ]
    records = read_token_records(spark, folder).collect()
    assert [(row.doc_id, unpack_token_ids(row)) for row in records] == list(
        zip(ids, expected)
    )

    data = b"".join(
        path.read_bytes() for path in sorted(Path(folder, "records").iterdir())
    )
    streamed = []
    while data:
        frame_size = 16 + struct.unpack_from("<Q", data)[0]
        streamed.append(
            np.frombuffer(unframe_record(data[:frame_size]), "<u2").tolist()
        )
        data = data[frame_size:]
    assert streamed == expected


def test_shuffled_reads_are_deterministic_and_ignore_orphan_files(
    spark, folder, vocabulary_file
):
    write_token_records(
        make_documents_df(spark, [generate_text(i, 5) for i in range(50)]),
        folder,
        vocabulary_file,
        end_id=70_000,
    )
    Path(folder, "records/shard-000000000-lost.rec").write_bytes(
        frame_record(b"half a shard")[:-3]
    )
    unshuffled, shuffled, same_seed_rows, other_seed_rows = (
        read_token_records(spark, folder, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert (
        sorted(shuffled)
        == sorted(other_seed_rows)
        == unshuffled
        != shuffled
        == same_seed_rows
        != other_seed_rows
    )
    assert [unpack_token_ids(row)[-1] for row in unshuffled] == [70_000] * 50


def test_rejects_corrupt_and_truncated_records():
    framed = frame_record(b"made-up ids")
    bit_flipped = (
        framed[:pos] + bytes([framed[pos] ^ 1]) + framed[pos + 1 :]
        for pos in range(len(framed))
    )
    for corrupt_record in (*bit_flipped, framed[:-1], b""):
        with pytest.raises(ValueError, match="damaged"):
            unframe_record(corrupt_record)


def test_handles_empty_input_and_rejects_overwrite(spark, folder, vocabulary_file):
    write_token_records(make_documents_df(spark, []), folder, vocabulary_file)
    assert (
        token_records.read_index(spark, folder).isEmpty()
        and read_token_records(spark, folder).collect() == []
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_records(make_documents_df(spark, ["text"]), folder, vocabulary_file)
