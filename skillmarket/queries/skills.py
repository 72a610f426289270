"""Skill extraction and vocabulary review queries."""

from pyspark.sql import DataFrame, SparkSession

from skillmarket.operators import tagging, vocabulary_review
from skillmarket.operators.cleaning import clean_postings
from skillmarket.operators.demand import top_skills_of_postings
from skillmarket.operators.loading import conform_jobs
from skillmarket.queries.common import read_postings_and_vocabulary, read_vocabulary
from skillmarket.sources.tables import read_table


def top_skills_from_raw(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Compute the top ``n`` skills directly from raw postings, with coverage metrics."""
    return top_skills_of_postings(
        conform_jobs(clean_postings(*read_postings_and_vocabulary(spark, data_dir))), n
    )


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw posting and vocabulary term matched as a whole word in its description."""
    tagged = tagging.extract_skills(*read_postings_and_vocabulary(spark, data_dir))
    return tagging.unnest_skills(tagged).select("ingest_seq", "skill_name")


def extract_skills_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract skills using the more permissive token rule, which also matches ``C#`` and ``.NET`` in free text."""
    matches = vocabulary_review.find_token_matches(
        *read_postings_and_vocabulary(spark, data_dir)
    )
    return matches.select("ingest_seq", "skill_name", "by_word_rule")


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term's substring, whole-word and token matches to reveal false positives and false negatives."""
    return vocabulary_review.match_rule_comparison(
        *read_postings_and_vocabulary(spark, data_dir)
    )


def vocabulary_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the companies with a detected skill under the original and the full vocabulary."""
    return vocabulary_review.vocabulary_uplift(
        *read_postings_and_vocabulary(spark, data_dir)
    )


def dedup_skill_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mentions of each skill lost during deduplication."""
    return vocabulary_review.dedup_skill_loss(
        *read_postings_and_vocabulary(spark, data_dir)
    )


def vocabulary_candidates(
    spark: SparkSession, data_dir: str, n: int = 100
) -> DataFrame:
    """Suggest new vocabulary terms based on their co-occurrence with known skills."""
    raw_postings = read_table(spark, data_dir, "raw_postings")
    return vocabulary_review.vocabulary_candidates(
        raw_postings, read_vocabulary(spark, data_dir), n
    )


def description_review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 50
) -> DataFrame:
    """Return a deterministic stratified sample of descriptions for manual review of truncation and missed skills."""
    raw_postings = read_table(spark, data_dir, "raw_postings")
    return vocabulary_review.description_review_sample(
        raw_postings, read_vocabulary(spark, data_dir), per_stratum
    )
