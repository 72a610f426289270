"""Literal term matching with configurable boundary rules.

A word character is a Unicode letter, a number or an underscore. The patterns use an explicit character class
because ``\\b`` handles umlauts, superscripts and combining marks differently across regex engines.
"""

import unicodedata
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, col, expr, lit

WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Java lookbehind steps by whole code points only if the pattern itself contains a supplementary character.
WORD_CHARACTER_BEHIND = "[\\p{L}\\p{N}_\N{MATHEMATICAL BOLD CAPITAL A}]"


class Boundary(StrEnum):
    """Boundary rule that an occurrence of a term must satisfy to match."""

    WORD = "word"
    """Each end has a word character on exactly one side: C# matches in ``C#10`` but not in ``C# und``."""
    TOKEN = "token"
    """A word character at either end must not be adjacent to another outside it: C# also matches in ``C# und``."""
    SUBSTRING = "substring"
    """No boundary check: Excel matches in ``excellent``."""


def term_pattern(term: str, boundary: Boundary = Boundary.WORD) -> str:
    """Build a Java regex that matches ``term`` in lowercased text.

    The literal comes first and the left boundary is checked after it, so the regex engine can skip
    ahead to occurrences instead of trying a lookbehind at every position.
    """
    lower_term = term.lower()
    literal = rf"\Q{lower_term}\E"
    left_sign = _lookaround_sign(lower_term[0], boundary)
    right_sign = _lookaround_sign(lower_term[-1], boundary)
    lookbehind = f"(?<{left_sign}{WORD_CHARACTER_BEHIND}{literal})" if left_sign else ""
    lookahead = f"(?{right_sign}{WORD_CHARACTER})" if right_sign else ""
    return literal + lookbehind + lookahead


def _lookaround_sign(edge_char: str, boundary: Boundary) -> str:
    """Return ``!`` to forbid an adjacent word character, ``=`` to require one, or an empty string for no check."""
    if Boundary(boundary) is Boundary.SUBSTRING:
        return ""
    if edge_char == "_" or unicodedata.category(edge_char)[0] in "LN":
        return "!"
    return "=" if boundary == Boundary.WORD else ""


def matched_terms(
    lower_text_col: str, terms: Sequence[str], boundary: Boundary = Boundary.WORD
) -> Column:
    """Return the ``terms`` found in the lowercased column ``lower_text_col``, preserving their spelling and order.

    Null text returns an empty array. A byte-level search runs before each regex, since most texts contain no term.
    """
    quoted_col = f"`{lower_text_col}`"
    match_exprs = [
        f"IF(contains(binary({quoted_col}), {_binary_literal(term.lower())})"
        f" AND {quoted_col} RLIKE string({_binary_literal(term_pattern(term, boundary))}), string({_binary_literal(term)}), '')"
        for term in dict.fromkeys(terms)
        if term
    ]
    return array_remove(
        expr(f"array({', '.join(match_exprs)})").cast("array<string>"), ""
    )


def _binary_literal(text: str) -> str:
    """Format ``text`` as a binary SQL literal, which never needs escaping."""
    return f"X'{text.encode().hex()}'"


def satisfies_boundary(boundary: Boundary) -> Column:
    """Check an occurrence of ``phrase`` against ``boundary``, using its ``word_before`` and ``word_after`` flags."""
    if Boundary(boundary) is Boundary.SUBSTRING:
        return lit(True)

    def is_valid_edge(edge_pattern: str, neighbor_col: str) -> Column:
        is_word = col("phrase").rlike(edge_pattern)
        return (
            is_word != col(neighbor_col)
            if boundary == Boundary.WORD
            else ~(is_word & col(neighbor_col))
        )

    return is_valid_edge(f"^{WORD_CHARACTER}", "word_before") & is_valid_edge(
        rf"{WORD_CHARACTER}\z", "word_after"
    )
