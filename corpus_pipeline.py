"""Pipeline that cleans a table of raw documents and tokenizes it into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last return the ``documents`` schema; extra columns are dropped
on entry to avoid name collisions. Texts may have any length, ``source`` and ``n_chars`` are nullable, and empty
input produces empty output.

    spark-submit corpus_pipeline.py data/ corpus/
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from skillmarket.llm.bpe import encode_documents
from skillmarket.llm.decontamination import drop_contaminated
from skillmarket.llm.language_id import fit_language_model, filter_by_language
from skillmarket.llm.line_dedup import dedup_lines
from skillmarket.llm.near_dedup import drop_near_duplicates
from skillmarket.llm.queries import RANK_FILE
from skillmarket.llm.rank_files import read_codec
from skillmarket.llm.tables import (
    read_benchmark,
    read_corpus_table,
    resolve_tokenizer_path,
)
from skillmarket.session import build_session
from skillmarket.sources.scratch import drop_materialized, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the non-null ``lang`` labels.

    Texts that are null, empty or contain no letters are dropped. Null IDs and duplicate rows get no special handling.
    If no row has a language label, every text containing a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in a document with a lower ID, and recompute ``n_chars``.

    All rows are kept, even if their text ends up empty. Null texts become empty strings. No lines are removed from
    rows with a null ID, and duplicate rows get identical results.
    """
    deduplicated_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumns(
        {"text": col("kept_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Texts without words never match another text and are kept. Duplicate rows and rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains ten consecutive words of a ``benchmark`` item, or a shorter item in full.

    Null and empty texts are kept. Null IDs and duplicate rows get no special handling.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether the round trip is lossless. Null text has no tokens."""
    codec = read_codec(resolve_tokenizer_path(RANK_FILE))
    encoded_df = encode_documents(
        docs.select(*DOCUMENT_COLUMNS), codec, round_trip=True
    )
    lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "n_tokens",
        "token_ids",
        lossless.alias("lossless"),
    )


STAGES = [
    ("language_id", filter_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dfs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(*previous_dfs)
        previous_dfs = [docs]
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output)
