"""Storage of token ids as length-delimited binary records, with a separate index for random access.

``records/`` contains shards of consecutive documents. Each record has the following little-endian layout::

    uint64  length of the payload in bytes
    uint32  masked CRC-32 of the length
    payload token ids, two bytes each if the vocabulary fits, otherwise four
    uint32  masked CRC-32 of the payload

Checksums are masked so that they stay reliable for data with embedded CRCs. ``index/`` is a Parquet table with the
file and offset of every record. Each task attempt writes a uniquely named file, and Spark commits index rows only for
successful attempts. A failed or retried task can therefore leave an orphaned file, but never an indexed corrupt one.
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from skillmarket.llm.batches import slice_by_bytes, sanitize_text
from skillmarket.llm.tokenizing import TextEncoder
from skillmarket.operators.relational import get_shuffle_partitions
from skillmarket.schemas import BIGINT, INT, STRING, record
from skillmarket.sources.filesystem import qualify_path
from skillmarket.sources.tables import create_literal_df

# ``start`` is a record's token offset: relative to its file when stored, and global across files when read.
INDEX = record(
    doc_id=BIGINT,
    file=STRING,
    offset=BIGINT,
    id_bytes=INT,
    n_tokens=BIGINT,
    start=BIGINT,
)
RECORDS = record(doc_id=BIGINT, start=BIGINT, n_tokens=BIGINT, token_ids=BinaryType())

# The constant that LevelDB and TFRecord files add to a rotated checksum.
_MASK_DELTA = 0xA282EAD8
_HEADER_BYTES, _FOOTER_BYTES = 12, 4
# Larger encoding batches have a higher share of duplicate words.
_ENCODE_BYTES = 8 * 1024 * 1024
_RECORD_BATCH_SIZE = 512


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame_record(payload: bytes) -> bytes:
    """Frame ``payload`` as a record with a length prefix and checksums."""
    length = struct.pack("<Q", len(payload))
    return length + _checksum(length) + payload + _checksum(payload)


def unframe_record(framed: bytes) -> bytes:
    """Return a record's payload, raising ``ValueError`` on a length or checksum mismatch."""
    payload = framed[_HEADER_BYTES:-_FOOTER_BYTES]
    if frame_record(payload) != framed:
        raise ValueError(
            "A token record is damaged: its length or a checksum does not match."
        )
    return payload


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``_ENCODE_BYTES``, regardless of input batch size."""
    buffer = []
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        buffer.append(chunk)
        if sum(buffered.nbytes for buffered in buffer) >= _ENCODE_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the records to the new directory ``path``.

    Records are sorted by ascending ``doc_id``. Texts are shuffled once, into ``shards`` range partitions, and
    executors write the records through ``pyarrow.fs``.

    A null or empty text yields a record containing only ``end_id``, and texts may have any length. Every row produces
    a record, including duplicates: null ids sort first, and rows that share an id are ordered by text. Empty input
    yields an empty index. Only ``doc_id`` and ``text`` are read.
    """
    # Python workers reuse broadcast values across tasks, so storing the encoder here preserves it and its cache.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    uri = qualify_path(docs.sparkSession, f"{path}/records")
    index_schema = to_arrow_schema(INDEX)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        if "encoder" not in tokenizer_bc.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"]
            )
        encoder = tokenizer_bc.value["encoder"]
        id_bytes = 2 if max(encoder.highest_id, end_id) < 2**16 else 4
        file_name = (
            f"shard-{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.rec"
        )
        start = 0
        filesystem, records_dir = FileSystem.from_uri(uri)
        filesystem.create_dir(records_dir)
        with filesystem.open_output_stream(
            f"{records_dir}/{file_name}", buffer_size=2**20
        ) as shard:
            for batch in _rebatch(chain([first_batch], batches)):
                entries = []
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
                ):
                    entries.append(
                        (doc_id, file_name, shard.tell(), id_bytes, len(ids) + 1, start)
                    )
                    shard.write(
                        frame_record(
                            ids.astype(f"<u{id_bytes}").tobytes()
                            + end_id.to_bytes(id_bytes, "little")
                        )
                    )
                    start += len(ids) + 1
                yield pa.record_batch(list(zip(*entries)), schema=index_schema)

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    partitioned = texts.repartitionByRange(
        shards or get_shuffle_partitions(docs), "doc_id"
    )
    partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, INDEX
    ).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index and convert ``start`` to a global offset. Only one total per file is collected to the driver."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    tokens_per_file = dict(sorted(index.groupBy("file").sum("n_tokens").collect()))
    offsets = list(
        zip(tokens_per_file, accumulate(tokens_per_file.values(), initial=0))
    )
    joined = index.join(
        broadcast(
            create_literal_df(spark, offsets, record(file=STRING, earlier=BIGINT))
        ),
        "file",
    )
    return joined.withColumn("start", col("start") + col("earlier")).select(
        *INDEX.names
    )


def fetch_records(entries: DataFrame, path: str) -> DataFrame:
    """Read and verify the records for the index ``entries``, preserving order and widening ids to four bytes."""
    uri = qualify_path(entries.sparkSession, f"{path}/records")
    schema = to_arrow_schema(RECORDS)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, records_dir = FileSystem.from_uri(uri)
        for chunk in (
            b[i : i + _RECORD_BATCH_SIZE]
            for b in batches
            for i in range(0, len(b), _RECORD_BATCH_SIZE)
        ):
            rows = chunk.to_pylist()
            for file_name in chunk["file"].unique().to_pylist():
                with filesystem.open_input_file(f"{records_dir}/{file_name}") as shard:
                    for row in (row for row in rows if row["file"] == file_name):
                        size = (
                            _HEADER_BYTES
                            + row["n_tokens"] * row["id_bytes"]
                            + _FOOTER_BYTES
                        )
                        ids = np.frombuffer(
                            unframe_record(shard.read_at(size, row["offset"])),
                            f"<u{row['id_bytes']}",
                        )
                        row["token_ids"] = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_pylist(rows, schema)

    return entries.select(*INDEX.names).mapInArrow(fetch_partition, RECORDS)


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    Records are returned in write order, or in a random order seeded by ``shuffle_seed``. Only the index is shuffled.
    """
    index = read_index(spark, path)
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    return fetch_records(
        index.repartitionByRange(
            get_shuffle_partitions(index), sort_key
        ).sortWithinPartitions(sort_key),
        path,
    )
