"""Tag job descriptions with matching vocabulary terms.

A small vocabulary is compiled into a single expression, which avoids a shuffle. A large one is kept as a table and
joined on candidate start offsets, so the cost does not grow with the number of terms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from skillmarket.defaults import SKILLS
from skillmarket.functions.matching import (
    WORD_CHARACTER,
    Boundary,
    matched_terms,
    satisfies_boundary,
)
from skillmarket.functions.skill_lists import coalesce_skills
from skillmarket.functions.text import fingerprint
from skillmarket.operators.relational import broadcast_if_small
from skillmarket.schemas import TABLE_SCHEMAS
from skillmarket.sources.scratch import materialize
from skillmarket.sources.tables import create_literal_df

Vocabulary = Sequence[str] | DataFrame
"""An ordered sequence of terms, or a DataFrame of ``term_id`` and ``skill_name``."""

MAX_INLINE_TERMS = 100

# Phrases are joined on their first ``_PREFIX_BYTES`` bytes. A UTF-8 character takes at most ``_MAX_CHAR_BYTES``.
_PREFIX_BYTES = 3
_MAX_CHAR_BYTES = 4


def build_term_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Return the vocabulary as a DataFrame of ``term_id`` and ``skill_name``."""
    if isinstance(vocabulary, DataFrame):
        return vocabulary
    return create_literal_df(
        spark,
        list(enumerate(dict.fromkeys(vocabulary), 1)),
        TABLE_SCHEMAS["skill_terms"],
    )


def with_missing_terms(metrics: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Left join the vocabulary to ``metrics`` on ``skill_name``, so terms without metrics get a row of nulls."""
    terms = build_term_table(metrics.sparkSession, vocabulary).select("skill_name")
    return terms.join(metrics, "skill_name", "left")


def get_first_terms(vocabulary: Vocabulary, n: int) -> list[str]:
    """Return the first ``n`` terms of the vocabulary."""
    if isinstance(vocabulary, DataFrame):
        return [
            row.skill_name for row in vocabulary.orderBy("term_id").limit(n).collect()
        ]
    return list(vocabulary[:n])


def extract_skills(
    postings: DataFrame,
    vocabulary: Vocabulary = SKILLS,
    boundary: Boundary = Boundary.WORD,
) -> DataFrame:
    """Add ``extracted_skills``: the distinct terms found in ``description``, in vocabulary order.

    Matching is case-insensitive and literal: no stemming, synonyms or Unicode normalisation.
    """
    return tag_by_rules(postings, vocabulary, extracted_skills=boundary)


def tag_by_rules(
    postings: DataFrame, vocabulary: Vocabulary, **rules: Boundary
) -> DataFrame:
    """Add an array column per keyword argument with the terms matched in ``description`` under its boundary rule."""
    terms = get_first_terms(vocabulary, MAX_INLINE_TERMS + 1)
    if len(terms) > MAX_INLINE_TERMS:
        return _tag_by_join(postings, vocabulary, rules)
    tag_columns = {
        name: matched_terms("lowered", terms, boundary)
        for name, boundary in rules.items()
    }
    return (
        postings.withColumn("lowered", lower("description"))
        .withColumns(tag_columns)
        .drop("lowered")
    )


def unnest_skills(rows: DataFrame, skills: str = "extracted_skills") -> DataFrame:
    """Explode the array column ``skills`` into one ``skill_name`` row per element.

    A plain ``explode`` would make Spark infer a filter on the array and tag every description twice.
    """
    return rows.withColumn("skill_name", explode_outer(skills)).filter(
        col("skill_name").isNotNull()
    )


def find_phrases(
    texts: DataFrame, phrases: DataFrame, inside_words: bool = False
) -> DataFrame:
    """Return each match of a lowercase ``phrase`` in the lowercased ``description``, keeping the other input columns.

    Each match has a byte ``offset``, and ``word_before`` and ``word_after`` flags for adjacent word characters.
    Matches starting between two letters a-z are skipped unless ``inside_words`` is set. A join on the phrase prefix
    finds candidate offsets and lengths, then a semi join checks each candidate substring against the full phrases.
    Both joins are stateless, so ``texts`` may be a streaming DataFrame.
    """
    passthrough_columns = [name for name in texts.columns if name != "description"]
    phrases = (
        phrases.select(col("phrase").cast("binary"))
        .filter(F.length("phrase") > 0)
        .distinct()
    )
    prefixes = phrases.select(
        substring("phrase", 1, _PREFIX_BYTES), F.length("phrase")
    ).toDF("opening", "length")
    max_length, prefix_lengths = prefixes.agg(
        F.max("length"), collect_set(F.length("opening"))
    ).first()

    padding = lit(" " * _MAX_CHAR_BYTES)
    padded = texts.select(
        *passthrough_columns,
        concat(padding, lower("description"), padding).cast("binary").alias("text"),
    )
    text_length = F.length("text") - 2 * _MAX_CHAR_BYTES
    offsets = padded.withColumn("offset", explode_outer(sequence(lit(0), text_length)))

    def is_letter(shift: int) -> Column:
        return substring("text", col("offset") + (_MAX_CHAR_BYTES + shift), 1).between(
            b"a", b"z"
        )

    def slice_context(start: Column | int, length: Column | int) -> Column:
        return substring("nearby", start + (_MAX_CHAR_BYTES + 1), length)

    context = substring(
        "text", col("offset") + 1, (max_length or 0) + 2 * _MAX_CHAR_BYTES
    ).alias("nearby")
    before, after = (
        slice_context(start, _MAX_CHAR_BYTES).cast("string")
        for start in (-_MAX_CHAR_BYTES, col("length"))
    )
    return (
        offsets.filter(lit(inside_words) | ~(is_letter(0) & is_letter(1)))
        .select(
            *passthrough_columns,
            "offset",
            (text_length - col("offset")).alias("room"),
            context,
        )
        .withColumn(
            "opening",
            explode(
                array(*[slice_context(0, length) for length in prefix_lengths or [1]])
            ),
        )
        .join(broadcast_if_small(prefixes.distinct()), "opening")
        .filter(col("length") <= col("room"))
        .withColumn("phrase", slice_context(0, col("length")))
        .join(broadcast_if_small(phrases), "phrase", "left_semi")
        .select(
            *passthrough_columns,
            col("phrase").cast("string"),
            "offset",
            before.rlike(rf"{WORD_CHARACTER}\z").alias("word_before"),
            after.rlike(f"^{WORD_CHARACTER}").alias("word_after"),
        )
    )


def find_terms(
    texts: DataFrame, vocabulary: Vocabulary, inside_words: bool = False
) -> DataFrame:
    """Run ``find_phrases`` for a vocabulary of any size, adding ``term_id`` and ``skill_name`` to each match."""
    terms = build_term_table(texts.sparkSession, vocabulary).withColumn(
        "phrase", lower("skill_name")
    )
    return find_phrases(texts, terms, inside_words).join(
        broadcast_if_small(terms), "phrase"
    )


def explode_skill_mentions(
    postings: DataFrame, vocabulary: Vocabulary = SKILLS
) -> DataFrame:
    """Return at least one row per posting and matched ``skill_name``, without the description. Supports streaming."""
    terms = get_first_terms(vocabulary, MAX_INLINE_TERMS + 1)
    if len(terms) > MAX_INLINE_TERMS:
        matches = find_terms(postings, vocabulary).filter(
            satisfies_boundary(Boundary.WORD)
        )
    else:
        matches = unnest_skills(extract_skills(postings, terms))
    return matches.select(*postings.drop("description").columns, "skill_name")


def _tag_by_join(
    postings: DataFrame, vocabulary: Vocabulary, rules: dict[str, Boundary]
) -> DataFrame:
    def collect_ordered_terms(boundary: Boundary) -> Column:
        term_set = collect_set(
            when(satisfies_boundary(boundary), struct("term_id", "skill_name"))
        )
        return array_distinct(sort_array(term_set)["skill_name"])

    texts = (
        postings.select("description")
        .distinct()
        .withColumn("text_id", fingerprint("description"))
    )
    matches = find_terms(
        texts, vocabulary, inside_words=Boundary.SUBSTRING in rules.values()
    )
    tags = matches.groupBy("text_id").agg(
        *[
            collect_ordered_terms(boundary).alias(name)
            for name, boundary in rules.items()
        ]
    )
    # The null-safe join key forces a separate shuffle on each side, which adaptive query execution needs to split
    # partitions skewed by boilerplate descriptions.
    join_condition = fingerprint("description").eqNullSafe(col("text_id"))
    tagged = postings.drop(*rules).join(tags, join_condition, "left")
    return tagged.withColumns({name: coalesce_skills(name) for name in rules}).drop(
        "text_id"
    )


def deduplicate_descriptions(postings: DataFrame) -> DataFrame:
    """Return each distinct non-null ``description`` with its minimum ``ingest_seq`` and ``postings`` count."""
    return (
        postings.filter(col("description").isNotNull())
        .groupBy("description")
        .agg(F.min("ingest_seq").alias("ingest_seq"), count("*").alias("postings"))
    )


def count_term_postings(postings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the matching posting count and first ``ingest_seq`` for each ``term`` in a taxonomy of any size."""
    terms = materialize(
        taxonomy.select("term", lower("term").alias("phrase")), "taxonomy"
    )
    phrase_counts = (
        find_phrases(deduplicate_descriptions(postings), terms)
        .filter(satisfies_boundary(Boundary.WORD))
        .select("phrase", "ingest_seq", "postings")
        .distinct()
        .groupBy("phrase")
        .agg(
            F.sum("postings").alias("postings"),
            F.min("ingest_seq").alias("first_ingest_seq"),
        )
    )
    return (
        terms.join(phrase_counts, "phrase", "left")
        .drop("phrase")
        .fillna({"postings": 0})
    )
