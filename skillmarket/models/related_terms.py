"""Find words used in the same contexts as a known skill: synonyms, spelling variants and tools the tagger misses.

Each word is represented by its neighbours, weighted by positive pointwise mutual information (PPMI), and words
are compared by cosine similarity (Levy, Goldberg and Dagan, 2015). Unlike a trained embedding this is purely
count-based, so it runs as plain aggregations and gives the same result on any cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    get,
    inline,
    length,
    levenshtein,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from skillmarket.defaults import SKILLS
from skillmarket.functions.matching import WORD_CHARACTER, Boundary
from skillmarket.models.stop_words import is_content_word
from skillmarket.operators.relational import (
    broadcast_if_small,
    salted_join,
    get_top_n_per_group,
)
from skillmarket.operators.tagging import (
    Vocabulary,
    deduplicate_descriptions,
    extract_skills,
    build_term_table,
)
from skillmarket.sources.scratch import materialize


def related_skill_terms(
    postings: DataFrame,
    vocabulary: Vocabulary = SKILLS,
    n: int = 10,
    min_occurrences: int = 5,
) -> DataFrame:
    """Return the ``n`` out-of-vocabulary words with the most similar contexts for each skill found in the postings.

    ``similar_spelling`` flags likely spelling variants of the skill, such as ``PowerBI``.
    """
    skills = build_term_table(postings.sparkSession, vocabulary).select(
        "skill_name", lower("skill_name").alias("word")
    )
    tagged = extract_skills(
        deduplicate_descriptions(postings), vocabulary, Boundary.TOKEN
    )
    counts = materialize(_neighbour_counts(tagged), "neighbours")
    weights = materialize(_context_weights(counts, min_occurrences), "context-weights")
    norms = weights.groupBy("word", "occurrences").agg(
        sqrt(_stable_sum(col("weight") ** 2)).alias("length")
    )

    skills = broadcast_if_small(skills)
    skill_vectors = weights.join(
        broadcast_if_small(norms.join(skills, "word")), "word"
    ).select(
        "skill_name", "context", (col("weight") / col("length")).alias("skill_weight")
    )
    candidates = norms.join(skills, "word", "left_anti").filter(is_content_word("word"))
    similarities = (
        salted_join(weights, skill_vectors, "context", "word")
        .groupBy("skill_name", "word")
        .agg(_stable_sum(col("weight") * col("skill_weight")).alias("product"))
        .join(candidates, "word")
        .withColumn("similarity", col("product") / col("length"))
    )
    return (
        get_top_n_per_group(similarities, ["skill_name"], n, desc("similarity"), "word")
        .withColumn("similar_spelling", _has_similar_spelling("skill_name", "word"))
        .select(
            "skill_name",
            "place",
            "word",
            "similarity",
            "occurrences",
            "similar_spelling",
        )
    )


def _stable_sum(value: Column) -> Column:
    """Sum in fixed point (six decimal places) so the aggregate does not depend on row order."""
    return F.sum(rint(value * 1e6).cast("bigint")) / 1e6


def _tokenize(text_col: str, terms_col: str) -> Column:
    """Split text into lowercase words, keeping each term in ``terms_col`` as one token despite spaces or punctuation."""

    def build_term_pattern(term: Column) -> Column:
        end_boundary = when(
            term.rlike(rf"{WORD_CHARACTER}\z"), f"(?!{WORD_CHARACTER})"
        ).otherwise("")
        return struct(
            -length(term),
            format_string(r"\Q%s\E%s", lower(term), end_boundary).alias("pattern"),
        )

    longest_first = sort_array(transform(terms_col, build_term_pattern))["pattern"]
    return regexp_extract_all(
        lower(text_col), concat_ws("|", longest_first, lit(f"{WORD_CHARACTER}+")), 0
    )


def _neighbour_counts(descriptions: DataFrame) -> DataFrame:
    """Count co-occurrences of each ``word`` with each ``context``, the word directly before or after it."""
    bigrams = (
        descriptions.select(
            _tokenize("description", "extracted_skills").alias("tokens")
        )
        .select("tokens", posexplode_outer("tokens").alias("position", "left"))
        .groupBy("left", get("tokens", col("position") + 1).alias("right"))
        .count()
        .dropna()
    )
    word_context_pairs = array(
        struct(col("left").alias("word"), concat(lit("_ "), "right").alias("context")),
        struct(col("right").alias("word"), concat("left", lit(" _")).alias("context")),
    )
    return bigrams.select(inline(word_context_pairs), "count")


def _context_weights(counts: DataFrame, min_occurrences: int) -> DataFrame:
    """Compute the PMI ``weight`` for pairs of frequent words and contexts, keeping only positive values."""
    # Halve the total because each occurrence is counted once for each of its two neighbours.
    word_totals = counts.groupBy("word").agg(
        ceil(F.sum("count") / 2).alias("occurrences")
    )
    context_totals = counts.groupBy("context").agg(F.sum("count").alias("uses"))
    frequent_word_counts = salted_join(
        counts,
        word_totals.filter(col("occurrences") >= min_occurrences),
        "word",
        "context",
    )
    frequent_word_counts = materialize(frequent_word_counts, "common-neighbours")
    expected_count = (
        2.0 * col("occurrences") * col("uses") / counts.agg(F.sum("count")).scalar()
    )
    return (
        salted_join(
            frequent_word_counts,
            context_totals.filter(col("uses") >= min_occurrences),
            "context",
            "word",
        )
        .select(
            "word",
            "context",
            "occurrences",
            log(col("count") / expected_count).alias("weight"),
        )
        .filter(col("weight") > 0)
    )


def _has_similar_spelling(skill_col: str, word_col: str) -> Column:
    """Check whether the word contains the normalized skill name or, for longer names, is within edit distance 1."""
    normalized_skill = regexp_replace(lower(skill_col), r"[^\p{L}\p{N}]", "")
    contains_skill = (length(normalized_skill) >= 3) & col(word_col).contains(
        normalized_skill
    )
    return contains_skill | (
        (length(normalized_skill) >= 5) & (levenshtein(normalized_skill, word_col) <= 1)
    )
