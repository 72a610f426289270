"""Column expressions for text and text spans."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    zip_with,
)

ASCII_SPACE = " \t\n\v\f\r"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. ASCII-only text uses the much faster ``lower``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge half-open spans into disjoint ``start``, ``end`` pairs. Both arrays must be sorted independently."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
