"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``, with the empty sequence as identity. Each
text is recursively split into short leaves, leaves from many texts are encoded in one batch, and adjacent encodings
are joined bottom-up.

A join re-encodes a window of tokens around the split point, doubling the window until its outermost tokens are
unchanged. All tokens outside the window are then final, because a sequence is the encoding of its bytes if and only
if every adjacent token pair is the encoding of its own bytes (Berglund and van der Merwe, 2023): pairs inside the
window come from the re-encoding, and all others are unchanged from the two halves. Tokens never cross a
pre-tokenization boundary, so the window also stops there.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from skillmarket.llm.batches import (
    encode_distinct,
    flatten_to_bytes,
    make_batch_text_udf,
    with_struct_fields,
)
from skillmarket.llm.merges import Vocabulary
from skillmarket.schemas import BIGINT, record

# GPT-2 pre-tokenization regex. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")
ENCODED = record(token_ids=BinaryType(), n_tokens=BIGINT)
ROUND_TRIP = record(ENCODED, decoded=BinaryType())

# Merging a leaf takes one step per byte of its longest piece, so pieces longer than this are split further.
_LONG_PIECE = 64

_NONCHARACTER = "\uffff"

# A leaf is None; an internal node is (left subtree, split offset, right subtree).
_Tree = tuple | None


class TreeCodec:
    """BPE codec that recursively splits its input into leaves of at most ``leaf_size`` bytes or token IDs.

    ``pattern`` must have no capturing groups and should match every character, as text between matches is skipped.
    Characters in ``unassigned`` are treated as neither letters nor numbers, to emulate an older Unicode version.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        pattern: str = SPLIT_PATTERN,
        leaf_size: int = 2048,
        unassigned: Iterable = (),
    ):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(pattern)
        self.leaf_size = leaf_size
        self.unassigned = frozenset(unassigned)

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` into pieces that are encoded independently."""
        if text.isascii() or self.unassigned.isdisjoint(text):
            return self.pattern.findall(text)
        masked = "".join(
            _NONCHARACTER if char in self.unassigned else char for char in text
        )
        return [
            text[match.start() : match.end()] for match in self.pattern.finditer(masked)
        ]

    def _window(
        self, ids: np.ndarray, width: int, remaining_bytes: int
    ) -> tuple[list[bytes], bool]:
        """Return up to ``width`` leading tokens, and whether they exhaust ``ids`` or ``remaining_bytes``."""
        tokens = []
        for token in self.vocabulary.tokens[ids[:width]]:
            if remaining_bytes > 0:
                tokens.append(token)
                remaining_bytes -= len(token)
        return tokens, remaining_bytes <= 0 or len(tokens) == len(ids)

    def join(
        self, left: np.ndarray, right: np.ndarray, bytes_before: int, bytes_after: int
    ) -> np.ndarray:
        """Join two adjacent encodings.

        ``bytes_before`` and ``bytes_after`` give the extent of the piece at the split point on each side of it.
        """
        tokens, width = self.vocabulary.tokens, 2
        while bytes_before and bytes_after and len(left) and len(right):
            tail, left_done = self._window(left[::-1], width, bytes_before)
            head, right_done = self._window(right, width, bytes_after)
            merged = self.vocabulary.merge(b"".join(tail[::-1] + head))
            if (left_done or tokens[merged[0]] == tail[-1]) and (
                right_done or tokens[merged[-1]] == head[-1]
            ):
                return np.concatenate(
                    [left[: -len(tail)], np.array(merged, ID_TYPE), right[len(head) :]]
                )
            width *= 2
        return np.concatenate([left, right])

    def _trees(
        self, text_bounds: list[int], piece_bounds: np.ndarray
    ) -> tuple[list[_Tree], list[int]]:
        """Return the split tree for each text and the boundary offsets of all leaves."""
        long_idx = np.flatnonzero(np.diff(piece_bounds) > _LONG_PIECE)
        long_starts = piece_bounds[long_idx].tolist()
        long_ends = piece_bounds[long_idx + 1].tolist()
        leaf_bounds = [0]

        def build_tree(start: int, end: int) -> _Tree:
            overlaps_long_piece = bisect_left(long_starts, end) > bisect_right(
                long_ends, start
            )
            if end - start <= (
                min(_LONG_PIECE, self.leaf_size)
                if overlaps_long_piece
                else self.leaf_size
            ):
                leaf_bounds.append(end)
                return None
            mid = (start + end) // 2
            return build_tree(start, mid), mid, build_tree(mid, end)

        return [
            build_tree(start, end) for start, end in pairwise(text_bounds)
        ], leaf_bounds

    def _reduce(
        self, tree: _Tree, leaves: Iterator[np.ndarray], piece_bounds: np.ndarray
    ) -> np.ndarray:
        if tree is None:
            return next(leaves)
        left, mid, right = tree
        piece_idx = piece_bounds.searchsorted(mid, "right")
        start, end = piece_bounds[piece_idx - 1 : piece_idx + 1].tolist()
        encodings = [
            self._reduce(subtree, leaves, piece_bounds) for subtree in (left, right)
        ]
        return self.join(*encodings, mid - start, end - mid)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Encode each text to token IDs, without special tokens."""
        pieces, first_piece_idx = [], [0]
        for text in texts:
            pieces += self.split(text)
            first_piece_idx.append(len(pieces))
        data, piece_bounds = flatten_to_bytes(pa.array(pieces, pa.large_string()))
        trees, leaf_bounds = self._trees(
            piece_bounds[first_piece_idx].tolist(), piece_bounds
        )
        leaves = iter(
            encode_distinct(
                data, piece_bounds, np.array(leaf_bounds), self.vocabulary.merge_many
            )
        )
        return [self._reduce(tree, leaves, piece_bounds) for tree in trees]

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token IDs to bytes. An out-of-vocabulary ID raises an error."""
        if len(ids) <= self.leaf_size:
            return b"".join(self.vocabulary.tokens[ids].tolist())
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


def encode_documents(
    docs: DataFrame, codec: TreeCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed little-endian 32-bit integers) and ``n_tokens`` columns.

    If ``round_trip`` is set, the IDs are also decoded in the same pass into a binary ``decoded`` column.

    Null or empty text has no tokens, and texts and words may have any length. Only ``text`` is read, so null IDs and
    duplicate rows pass through, and empty input produces empty output. Output columns replace existing columns of
    the same name.
    """

    def encode_batch(texts: pa.Array) -> list[list]:
        encoded = codec.encode(texts.to_pylist())
        columns = [
            [ids.astype(ID_TYPE, copy=False).tobytes() for ids in encoded],
            list(map(len, encoded)),
        ]
        return [*columns, list(map(codec.decode, encoded))] if round_trip else columns

    schema = ROUND_TRIP if round_trip else ENCODED
    return with_struct_fields(
        docs, make_batch_text_udf(encode_batch, schema)("text"), schema
    )


def decode_documents(df: DataFrame, codec: TreeCodec) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null input decodes to empty bytes."""

    @arrow_udf(BinaryType())
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array(
            [
                codec.decode(np.frombuffer(ids or b"", ID_TYPE))
                for ids in packed.to_pylist()
            ],
            pa.binary(),
        )

    return df.withColumn("decoded", decode("token_ids"))
