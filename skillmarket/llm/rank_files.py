"""Codecs for tiktoken rank files that match tiktoken's pre-tokenization exactly."""

import sys
from functools import cache
from pathlib import Path

import regex
import tiktoken

from skillmarket.llm.bpe import TreeCodec
from skillmarket.llm.merges import Vocabulary

_LETTER_OR_NUMBER = r"[\p{L}\p{N}]"


@cache
def _get_tiktoken_unsupported_chars() -> frozenset[str]:
    """Return letters and numbers from Unicode versions that ``regex`` supports but the installed tiktoken does not."""
    assigned_chars = "".join(
        regex.findall(_LETTER_OR_NUMBER, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "bytes",
        pat_str=_LETTER_OR_NUMBER,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return frozenset(assigned_chars).difference(
        bytes(encoding.encode_ordinary(assigned_chars)).decode()
    )


def read_codec(path: str | Path) -> TreeCodec:
    """Load a codec from the rank file at ``path``."""
    return TreeCodec(
        Vocabulary.from_rank_file(path), unassigned=_get_tiktoken_unsupported_chars()
    )
