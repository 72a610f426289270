"""Deduplicate lines that repeat across documents, such as menus, notices and licence texts.

Two Bloom filters rule out lines that occur only once. Only the remaining candidates are shuffled, as SHA-256
digests, to confirm the duplicates and choose which document keeps each line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    unhex,
    xxhash64,
)

from skillmarket.llm.batches import sanitize_text
from skillmarket.llm.bloom import find_duplicate_candidates
from skillmarket.llm.joins import (
    TEXT_KEY,
    join_on_text_key,
    select_keyed_texts,
    with_group_aggregates,
)
from skillmarket.llm.text import ASCII_SPACE, ascii_lower
from skillmarket.sources.scratch import materialize, working_tables


def _line_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    texts_df = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    lines_df = texts_df.select(
        *TEXT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed_df = lines_df.withColumn("line", btrim("line", lit(ASCII_SPACE))).filter(
        length("line") >= min_chars
    )
    return trimmed_df.select(
        *TEXT_KEY, "line_no", unhex(sha2(ascii_lower("line"), 256)).alias("digest")
    )


def find_duplicate_lines(
    docs: DataFrame, min_chars: int = 10, bits_per_line: int = 16
) -> DataFrame:
    """Return a materialized DataFrame of ``TEXT_KEY`` and zero-based ``dropped_lines`` for texts with lines to drop."""
    with working_tables() as keep:
        lines_df = materialize(_line_digests(docs, min_chars), "lines")
        candidates_df = materialize(
            find_duplicate_candidates(lines_df, xxhash64("digest"), bits_per_line),
            "suspects",
        )
        duplicates_df = with_group_aggregates(
            candidates_df,
            ["digest"],
            col("keeper") < col("last"),
            keeper=F.min("doc_id"),
            last=F.max("doc_id"),
        )
        drops_by_text = duplicates_df.filter(col("doc_id") > col("keeper")).groupBy(
            *TEXT_KEY
        )
        return keep(
            materialize(
                drops_by_text.agg(
                    sort_array(collect_set("line_no")).alias("dropped_lines")
                ),
                "dropped",
            )
        )


def _remove_lines(lines: Column, dropped_indices: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
    return array_join(transform(retained_indices, lambda i: lines[i]), "\n")


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, bits_per_line: int = 16
) -> DataFrame:
    r"""Deduplicate lines, adding ``kept_text``, zero-based ``dropped_lines`` and the original line count ``n_lines``.

    Texts are split on ``\n``. The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased.
    A key of at least ``min_chars`` code points that appears in several documents is kept only in the one with the
    lowest ``doc_id``, which retains all of its occurrences.

    A null or empty text counts as one empty line, and texts and lines may be of any length. Rows that share an id
    are treated as one document and are not deduplicated against each other; duplicate rows get identical results.
    Rows with a null id cannot be ranked, so they are excluded from deduplication. Empty input gives empty output.
    Other columns pass through, except that existing columns with the output names are overwritten.
    """
    joined_df = join_on_text_key(
        docs, find_duplicate_lines(docs, min_chars, bits_per_line)
    )
    split_df = joined_df.withColumns(
        {
            "dropped_lines": coalesce("dropped_lines", array()),
            "kept_text": split(sanitize_text(), "\n"),
        }
    )
    lines = col("kept_text")
    return split_df.withColumns(
        {
            "kept_text": _remove_lines(lines, col("dropped_lines")),
            "n_lines": size(lines),
        }
    )
