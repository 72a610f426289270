"""Stop-word filtering for job posting text."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, lit, split

LANGUAGES = ("german", "english")


def is_content_word(word_col: str) -> Column:
    """Check whether an already lowercased word contains a letter and is not a Spark stop word for ``LANGUAGES``."""
    stop_words = " ".join(
        word
        for language in LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )
    return col(word_col).rlike(r"\p{L}") & ~array_contains(
        split(lit(stop_words), " "), col(word_col)
    )
