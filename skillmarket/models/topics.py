"""Topic modeling of posting descriptions, to capture demand that the skill vocabulary and categories miss."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    mode,
    when,
)

from skillmarket.functions.stats import percent, sum_or_zero
from skillmarket.functions.text import words
from skillmarket.functions.values import is_unknown_category
from skillmarket.models.lda import BatchedLDA
from skillmarket.models.stop_words import is_content_word
from skillmarket.schemas import INT, STRING, record
from skillmarket.sources.scratch import materialize
from skillmarket.sources.tables import create_literal_df

# Document frequency bounds. Rarer words are names and typos; more common ones are job ad boilerplate.
TEXT_SHARE_RANGE = (0.002, 0.15)


def description_topics(
    raw: DataFrame,
    topics: int = 10,
    top_words: int = 8,
    passes: int = 15,
    text_share_range: tuple[float, float] = TEXT_SHARE_RANGE,
    seed: int = 0,
) -> DataFrame:
    """Fit a latent Dirichlet allocation model and return one row per ``topic`` with its ``top_words``.

    Each of the ``passes`` draws a corpus-sized sample with replacement and trains on the content words whose relative
    document frequency is within ``text_share_range``.

    Every distinct description is assigned to its dominant topic. ``texts``, ``postings`` and ``pct`` (of all
    postings with a description) measure the topic's size; ``unknown_category_postings`` and ``leading_category``
    compare it with the source categories. Descriptions with no in-vocabulary word have a null topic.
    """
    documents = (
        raw.filter(col("description").isNotNull())
        .groupBy("description")
        .agg(
            count("*").alias("postings"),
            count_if(is_unknown_category()).alias("unknown_category_postings"),
            min_by("category", when(~is_unknown_category(), col("ingest_seq"))).alias(
                "category"
            ),
        )
    )
    documents = materialize(
        documents.withColumn("words", words("description")).drop("description"),
        "text-words",
    )
    document_count, posting_count = documents.agg(
        count("*"), sum_or_zero("postings")
    ).first()
    vocabulary = _build_vocabulary(
        documents, *(share * document_count for share in text_share_range)
    )

    labels = []
    assigned = documents.withColumn("topic", lit(None).cast("int"))
    if vocabulary:
        vectors = CountVectorizerModel.from_vocabulary(
            vocabulary, "words", "features"
        ).transform(documents)
        model = BatchedLDA(
            k=topics, maxIter=passes, subsamplingRate=1.0, learningOffset=1.0, seed=seed
        ).fit(vectors)
        for topic, indices in enumerate(model.top_words(top_words)):
            labels.append((topic, ", ".join(vocabulary[index] for index in indices)))
        assigned = vectors.withColumn("topic", model.strongest_topic("features"))
    topic_stats = assigned.groupBy("topic").agg(
        count("*").alias("texts"),
        F.sum("postings").alias("postings"),
        percent(F.sum("postings"), lit(posting_count)).alias("pct"),
        F.sum("unknown_category_postings").alias("unknown_category_postings"),
        mode("category", deterministic=True).alias("leading_category"),
    )
    topic_labels = create_literal_df(
        raw.sparkSession, labels, record(topic=INT, top_words=STRING)
    )
    return topic_labels.join(topic_stats, "topic", "right")


def _build_vocabulary(
    documents: DataFrame, min_doc_freq: float, max_doc_freq: float
) -> list[str]:
    """Return the sorted content words whose document frequency is within the bounds.

    The vocabulary does not grow with the corpus: its size is bounded by mean document length / minimum document share.
    """
    counts = (
        documents.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    # With AND, the content word predicate would be pushed below the aggregation and evaluated for every occurrence.
    terms = counts.filter(
        when(
            col("count").between(max(min_doc_freq, 2), max_doc_freq),
            is_content_word("word"),
        )
    )
    return sorted(row.word for row in terms.collect())
