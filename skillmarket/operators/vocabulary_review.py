"""Evaluate vocabulary coverage and matching rules, and suggest new terms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_overlap,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    size,
    xxhash64,
)

from skillmarket.defaults import MAX_DESCRIPTION_LENGTH, ORIGINAL_TERM_COUNT, SKILLS
from skillmarket.functions.matching import Boundary
from skillmarket.functions.text import words
from skillmarket.operators.cleaning import clean_postings
from skillmarket.operators.relational import row_count, get_top_n, get_top_n_per_group
from skillmarket.operators.tagging import (
    Vocabulary,
    deduplicate_descriptions,
    extract_skills,
    get_first_terms,
    with_missing_terms,
    tag_by_rules,
    build_term_table,
    unnest_skills,
)
from skillmarket.schemas import LISTING_KEY
from skillmarket.sources.scratch import materialize


def find_token_matches(
    postings: DataFrame, vocabulary: Vocabulary = SKILLS
) -> DataFrame:
    """Return one row per posting and token-matched skill, with ``by_word_rule`` set if the word rule also matches."""
    tagged = tag_by_rules(
        postings, vocabulary, by_token=Boundary.TOKEN, by_word=Boundary.WORD
    )
    matches_word_rule = array_contains("by_word", col("skill_name"))
    return (
        unnest_skills(tagged, "by_token")
        .withColumn("by_word_rule", matches_word_rule)
        .drop("by_token", "by_word")
    )


def match_rule_comparison(
    postings: DataFrame, vocabulary: Vocabulary = SKILLS
) -> DataFrame:
    """Count the postings that match each term as a substring, as a word and as a token."""
    rules = {
        "substring_rows": Boundary.SUBSTRING,
        "word_rows": Boundary.WORD,
        "token_rows": Boundary.TOKEN,
    }
    counts = (
        unnest_skills(tag_by_rules(postings, vocabulary, **rules), "substring_rows")
        .groupBy("skill_name")
        .agg(
            *[
                count_if(array_contains(name, col("skill_name"))).alias(name)
                for name in rules
            ]
        )
    )
    return with_missing_terms(counts, vocabulary).fillna(0)


def vocabulary_uplift(
    raw: DataFrame,
    vocabulary: Vocabulary = SKILLS,
    baseline_term_count: int = ORIGINAL_TERM_COUNT,
) -> DataFrame:
    """Return one row of company counts: matching the first ``baseline_term_count`` terms, any term, and total."""
    baseline_terms = lit(get_first_terms(vocabulary, baseline_term_count)).cast(
        "array<string>"
    )
    return (
        clean_postings(raw, vocabulary)
        .groupBy("company")
        .agg(
            bool_or(arrays_overlap("extracted_skills", baseline_terms)).alias("old"),
            bool_or(size("extracted_skills") > 0).alias("new"),
        )
        .agg(
            count_if("old").alias("covered_old"),
            count_if("new").alias("covered_new"),
            count("*").alias("total"),
        )
    )


def dedup_skill_loss(raw: DataFrame, vocabulary: Vocabulary = SKILLS) -> DataFrame:
    """Count, per term, the deduplication groups that mention it in any row, in the retained row, and the difference."""
    retained_count = count_if(array_contains("kept_skills", col("skill_name")))
    counts = (
        extract_skills(raw, vocabulary)
        .withColumn("skill_name", explode_outer("extracted_skills"))
        .groupBy("snapshot_id", *LISTING_KEY)
        .agg(
            collect_set("skill_name").alias("skills"),
            min_by("extracted_skills", "ingest_seq").alias("kept_skills"),
        )
        .transform(unnest_skills, "skills")
        .groupBy("skill_name")
        .agg(
            count("*").alias("any_row"),
            retained_count.alias("kept_row"),
            (count("*") - retained_count).alias("lost"),
        )
    )
    return with_missing_terms(counts, vocabulary).fillna(0)


def vocabulary_candidates(
    postings: DataFrame,
    vocabulary: Vocabulary = SKILLS,
    n: int = 100,
    min_texts: int = 10,
    min_share: float = 0.001,
) -> DataFrame:
    """Return the top ``n`` frequent out-of-vocabulary words, ranked by co-occurrence rate with known skills."""
    texts = deduplicate_descriptions(postings)
    known_words = build_term_table(postings.sparkSession, vocabulary).select(
        explode(words("skill_name")).alias("word")
    )
    candidates = (
        extract_skills(texts, vocabulary)
        .select("description", (size("extracted_skills") > 0).alias("tagged"))
        .select("tagged", explode(array_distinct(words("description"))).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("texts"), count_if("tagged").alias("tagged_texts"))
        .filter(
            (col("texts") >= min_texts) & (col("texts") / row_count(texts) >= min_share)
        )
        .join(known_words.distinct().withColumn("known", lit(True)), "word", "left")
        .filter(col("known").isNull())
        .select(
            "word",
            "texts",
            "tagged_texts",
            (col("tagged_texts") / col("texts")).alias("tagged_share"),
        )
    )
    return get_top_n(candidates, n, -col("tagged_share"), -col("texts"), "word")


def description_review_sample(
    postings: DataFrame,
    vocabulary: Vocabulary = SKILLS,
    per_stratum: int = 50,
    max_length: int = MAX_DESCRIPTION_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``per_stratum`` distinct descriptions per stratum, stratified by ``at_cap`` and ``has_skill``.

    Sampling is based on a content hash, so the result is deterministic for a given ``seed``.
    """
    strata = ["at_cap", "has_skill"]
    candidates = extract_skills(deduplicate_descriptions(postings), vocabulary).select(
        "ingest_seq",
        (length("description") >= max_length).alias("at_cap"),
        (size("extracted_skills") > 0).alias("has_skill"),
        xxhash64(lit(seed), "description").alias("ticket"),
    )
    candidates = materialize(candidates, "review-tickets")
    stratum_sizes = candidates.groupBy(*strata).agg(count("*").alias("stratum_texts"))
    sampled = get_top_n_per_group(
        candidates, strata, per_stratum, "ticket", "ingest_seq"
    ).join(stratum_sizes, strata)
    # Safe to broadcast: the sample has at most four strata of ``per_stratum`` rows.
    return postings.join(broadcast(sampled), "ingest_seq").select(
        "ingest_seq", *strata, "stratum_texts", "description"
    )
