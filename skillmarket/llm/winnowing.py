"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every character k-gram. Each sliding window of ``window`` hashes contributes its
minimum (the rightmost on ties) and that hash's position. A common substring of ``k + window - 1`` characters
therefore guarantees a shared fingerprint, while substrings shorter than ``k`` characters cannot produce one.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    size,
    try_divide,
)
from pyspark.sql.types import ArrayType

from skillmarket.llm.batches import make_per_text_udf
from skillmarket.llm.hashing import RollingHash, code_points
from skillmarket.schemas import BIGINT, INT, record

FINGERPRINT = record(hashes=ArrayType(BIGINT), positions=ArrayType(INT))

# Hashes are compared on their high 48 bits. The low 16 bits encode the position within a block.
_POSITION_BITS = np.uint64(16)
_BLOCK = 2**16


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each window's rightmost minimum hash, in ascending order.

    An input shorter than ``window`` is treated as a single window.
    """
    window = max(1, min(window, len(hashes)))
    selected = [np.array([-1])]
    for start in range(0, len(hashes) - window + 1, _BLOCK - window + 1):
        block = hashes[start : start + _BLOCK]
        minima = (block | np.uint64(_BLOCK - 1)) - np.arange(
            len(block), dtype=np.uint64
        )
        span = 1
        while step := min(span, window - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        selected.append(~minima.astype(np.uint16) + np.int64(start))
    positions = np.concatenate(selected)
    return positions[1:][positions[1:] != positions[:-1]]


def fingerprint(text: Column | str, k: int = 12, window: int = 21) -> Column:
    """Return a struct of the text's winnowed ``hashes`` and their ``positions`` as zero-based code point offsets.

    A text shorter than ``k`` yields a single hash of the whole text. A null or empty text yields no hashes.
    """
    if k < 1 or not 1 <= window <= _BLOCK // 2:
        raise ValueError(f"k must be positive, and window between 1 and {_BLOCK // 2}.")
    rolling_hash = RollingHash(k)

    def fingerprint_text(text: str) -> tuple[np.ndarray, np.ndarray]:
        hashes = rolling_hash(code_points(text))
        positions = winnow(hashes, window)
        return (hashes[positions] >> _POSITION_BITS).view(np.int64), positions.astype(
            np.int32
        )

    return make_per_text_udf(fingerprint_text, FINGERPRINT)(text)


def fingerprint_documents(docs: DataFrame, k: int = 12, window: int = 21) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full, untruncated ``text``.

    Only ``text`` is read, so null ids and duplicate rows pass through, and empty input gives empty output. An existing
    ``fingerprint`` column is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint("text", k, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of the hashes in two fingerprint columns, or 1 if both are empty."""
    intersection = array_intersect(left.hashes, right.hashes)
    union = array_union(left.hashes, right.hashes)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def compare_texts(
    docs: DataFrame, other_columns: dict[str, str], k: int = 12, window: int = 21
) -> DataFrame:
    """Fingerprint ``text`` as in ``fingerprint_documents`` and compare it with other text columns.

    Each ``name: column`` entry in ``other_columns`` adds ``<name>_fingerprint`` and ``near_<name>``, that column's
    Jaccard similarity to ``text``.
    """
    text_columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": column for name, column in other_columns.items()
    }
    fingerprinted = docs.withColumns(
        {name: fingerprint(column, k, window) for name, column in text_columns.items()}
    )
    return fingerprinted.withColumns(
        {
            f"near_{name}": jaccard_similarity(
                col("fingerprint"), col(f"{name}_fingerprint")
            )
            for name in other_columns
        }
    )
