"""Byte-level BPE vocabulary and merge algorithm.

Starting from single bytes, repeatedly merge the adjacent token pair whose concatenation has the lowest rank, taking
the leftmost pair on ties, until no concatenation is in the vocabulary. A token's rank is also its id.
"""

import base64
import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from skillmarket.llm.batches import flatten_to_bytes, lengths_to_offsets

_NO_MERGE = 2**31 - 1


class Vocabulary:
    """BPE tokens indexed by rank. All 256 bytes must be present, and each token's bytes must encode to that token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = np.full(max(ranks.values()) + 1, None, object)
        self.tokens[list(ranks.values())] = np.array(list(ranks), object)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pairs), dtype=np.int64)
        self._pair_ranks = np.array([*pairs.values(), _NO_MERGE])
        non_empty_tokens = [token for token in ranks if token]
        if len(self.merge_many(pa.array(non_empty_tokens)).values) != len(
            non_empty_tokens
        ):
            raise ValueError("The vocabulary has tokens that merging cannot produce.")

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merge(self, data: bytes) -> list[int]:
        """Encode a single byte string as token ids."""
        ends = list(range(1, len(data) + 1))
        starts = list(range(-1, len(data)))
        heap = []

        def push_candidate(start: int, end: int) -> None:
            if (rank := self.ranks.get(data[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(len(data) - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < end and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                if start:
                    push_candidate(starts[start], end)
                if end < len(data):
                    push_candidate(start, ends[end])
        return [self.ranks[data[start:end]] for start, end in enumerate(ends) if end]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]

    def merge_many(self, strings: pa.Array) -> pa.LargeListArray:
        """Encode a batch of short, non-empty byte strings. Each vectorized step applies one merge per string."""
        data, bounds = flatten_to_bytes(strings)
        lengths = np.diff(bounds)
        ids = self._byte_ids[data]
        row_indices = np.repeat(np.arange(len(strings)), lengths)
        ranks = self._rank_of(ids, np.roll(ids, -1))
        ranks[bounds[1:] - 1] = _NO_MERGE
        finished = [(ids[:0], row_indices[:0])]
        while len(ids):
            bounds = lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            active = np.repeat(can_merge, lengths)
            finished.append((ids[~active], row_indices[~active]))

            pos = best_pairs[can_merge] & 0xFFFFFFFF
            ids[pos], ranks[pos], active[pos + 1] = ranks[pos], _NO_MERGE, False
            pos_with_prev = pos[pos > bounds[:-1][can_merge]]
            pos_with_next = pos[pos + 2 < bounds[1:][can_merge]]
            ranks[pos_with_prev - 1] = self._rank_of(
                ids[pos_with_prev - 1], ids[pos_with_prev]
            )
            ranks[pos_with_next] = self._rank_of(
                ids[pos_with_next], ids[pos_with_next + 2]
            )
            ids = ids[active]
            ranks = ranks[active]
            row_indices = row_indices[active]
            lengths = lengths[can_merge] - 1

        ids, row_indices = map(np.concatenate, zip(*finished))
        offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(strings)))
        return pa.LargeListArray.from_arrays(
            offsets, ids[np.argsort(row_indices, kind="stable")].astype(np.uint32)
        )
