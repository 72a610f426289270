"""Report queries that run each corpus operator on a data directory, replacing large outputs with digests.

The directory contains ``documents``, ``pages`` and ``benchmark`` as ``<name>.parquet``. Vocabulary files are read
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from skillmarket.llm.bpe import encode_documents
from skillmarket.llm.decontamination import mark_contamination
from skillmarket.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from skillmarket.llm.language_id import fit_language_model, identify_language
from skillmarket.llm.line_dedup import dedup_lines
from skillmarket.llm.near_dedup import near_duplicate_groups
from skillmarket.llm.rank_files import read_codec
from skillmarket.llm.secret_scan import RULES, find_secrets
from skillmarket.llm.substring_dedup import dedup_passages
from skillmarket.llm.tables import (
    read_benchmark,
    read_corpus_table,
    resolve_tokenizer_path,
)
from skillmarket.llm.token_records import read_token_records, write_token_records
from skillmarket.sources.scratch import create_scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def _array_size(array: Column | str, name: str) -> Column:
    return size(array).cast("bigint").alias(name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    codec = read_codec(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), codec, round_trip=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of lines dropped as duplicates of earlier documents, and a digest of the kept text."""
    docs = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return docs.select(
        "doc_id",
        col("n_lines").cast("bigint"),
        _array_size("dropped_lines", "n_dropped"),
        digest,
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, and their offsets in the original text."""
    docs = dedup_passages(read_corpus_table(spark, data_dir, "documents"))
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    spans = transform(
        "removed_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    return docs.select(
        "doc_id",
        (size("removed_spans") > 0).alias("has_repeat"),
        _array_size("removed_spans", "n_removed_spans"),
        n_removed.alias("n_removed_chars"),
        array_join(spans, ",").alias("removed_spans"),
        col("kept_text").alias("text"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of words that overlap benchmark passages and of benchmark items matched."""
    docs = mark_contamination(
        read_corpus_table(spark, data_dir, "documents"), read_benchmark(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids", "n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_content_model(label_by_markup(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong-rule matches."""

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    strong_kinds = [rule.kind for rule in RULES if not rule.weak]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_array_size(filter_by_kind(kind), f"n_{kind}") for kind in strong_kinds],
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as binary records, then read them back and summarize each record."""
    output_dir = output or create_scratch_folder(spark, "token-records")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_records(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    records = read_token_records(spark, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% of documents are held out of training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
