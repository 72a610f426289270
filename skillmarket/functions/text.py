"""Word tokenization, text fingerprinting and normalization of titles and company names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
)

# German legal entity suffixes, which appear inconsistently across variants of the same company name.
LEGAL_FORMS = ("gmbh", "ag", "se", "kg", "co", "eg", "ug")

_WORD = r"[\p{L}\p{N}]+"


def words(text: Column | str) -> Column:
    """Lowercase the text and split it into words, defined as maximal runs of Unicode letters and numbers."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def fingerprint(text: Column | str) -> Column:
    """Return the SHA-256 hex digest truncated to 128 bits, as a compact grouping or join key for long text."""
    return substring(sha2(text, 256), 1, 32)


def normalize_title(title: Column | str) -> Column:
    """Lowercase a title and strip punctuation and parenthesized text such as ``(m/w/d)``."""
    stripped_title = regexp_replace(lower(title), r"\([^)]*\)", " ")
    return array_join(regexp_extract_all(stripped_title, lit(_WORD), 0), " ")


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase a company name and strip punctuation, whitespace and legal forms."""
    return array_join(F.filter(words(name), lambda word: ~word.isin(*LEGAL_FORMS)), "")
