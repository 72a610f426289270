"""Encode text to token ids with a ``tokenizers`` definition, caching repeated fragments for speed.

Plain byte-level BPE splits a text into pre-tokens and encodes each independently. Some byte pairs always have a
pre-token boundary before or between them, regardless of context. Texts are split at those points, and only uncached
fragments are sent to the library. Other tokenizer types fall back to encoding whole texts.
"""

import json
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skillmarket.llm.batches import (
    encode_distinct,
    flatten_to_bytes,
    lengths_to_offsets,
)
from skillmarket.llm.text import ASCII_SPACE

# Each encoder's cache stops growing at this many fragments (about 50 MB), enough to cover all common ones.
FRAGMENT_CACHE_SIZE = 1_000_000

_BYTES = np.arange(256)
_LETTER, _SPACE = (
    np.isin(_BYTES, list(characters.encode()))
    for characters in (ascii_letters, ASCII_SPACE)
)
# Leading bytes of non-whitespace characters. The four excluded bytes can start non-ASCII whitespace in UTF-8.
_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))

# Lookup tables indexed by byte pair: whether a pre-token starts at the first byte, and whether one starts at the second.
_SPLIT_AT_FIRST = np.outer(_SPACE, _VISIBLE).ravel()
_SPLIT_AT_SECOND = (
    np.outer(_SPACE & (_BYTES != 0x20), _VISIBLE)
    | np.outer(_LETTER, ~_LETTER & (_BYTES < 0x80))
).ravel()

# The library is fastest on small batches of short texts.
_FRAGMENTS_PER_TEXT = 32
_TEXTS_PER_CALL = 32


def _is_plain_byte_level(config: dict) -> bool:
    splitter = config["pre_tokenizer"] or {}
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    return (
        is_byte_level
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    positions = np.flatnonzero((_SPLIT_AT_FIRST | _SPLIT_AT_SECOND)[byte_pairs])
    split_pairs = byte_pairs[positions]
    return np.concatenate(
        [
            positions[_SPLIT_AT_FIRST[split_pairs]],
            positions[_SPLIT_AT_SECOND[split_pairs]] + 1,
        ]
    )


class TextEncoder:
    """Encodes whole texts. Special tokens are never added, and any in the input are treated as ordinary text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_fragment = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))
        self.highest_id = len(self._token_bytes) - 1

    def _ids(self, text: str | list[str]) -> np.ndarray:
        pretokenized = isinstance(text, list)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _encode_new(self, fragments: pa.Array) -> pa.LargeListArray:
        """Encode uncached fragments.

        A fragment starting with a space and a non-whitespace character can safely be concatenated to the previous one.
        """
        data, offsets = flatten_to_bytes(fragments)
        can_merge = (
            (np.diff(offsets) > 1)
            & (data[offsets[:-1]] == 0x20)
            & _VISIBLE[np.roll(data, -1)[offsets[:-1]]]
        )
        can_merge[::_FRAGMENTS_PER_TEXT] = False
        raw_bytes = data.tobytes()
        text_offsets = offsets[np.append(~can_merge, True)].tolist()
        texts = [raw_bytes[start:end].decode() for start, end in pairwise(text_offsets)]
        batches = (
            texts[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = np.concatenate([np.empty(0, np.uint32), *map(self._ids, batches)])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.LargeListArray:
        cache_indices = (
            pc.index_in(fragments, self._known).fill_null(-1).to_numpy().copy()
        )
        uncached = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._known_ids, self._encode_new(uncached)])
        if len(self._known) < FRAGMENT_CACHE_SIZE:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._by_fragment:
            return [self._ids(text) for text in texts.to_pylist()]
        data, text_offsets = flatten_to_bytes(texts)
        return encode_distinct(
            data, _find_safe_split_points(data), text_offsets, self._encode_fragments
        )
