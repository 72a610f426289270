"""Read and parse landed responses from the job search service."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, get, lit, size, when
from pyspark.sql.types import ArrayType, StructType

from skillmarket.schemas import BOOLEAN, POSTING_SCHEMA, STRING, TABLE_SCHEMAS, record

# Posting fields that are nested objects in a search hit, mapped to the key that holds the value.
NESTED_FIELDS = {
    "company": "display_name",
    "location": "display_name",
    "category": "label",
}


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON Lines responses with the ``search_pages`` schema."""
    return (
        spark.read.schema(TABLE_SCHEMAS["search_pages"])
        .option("mode", "FAILFAST")
        .json(path)
    )


def parse_pages(
    responses: DataFrame, fields: Sequence[str] = tuple(POSTING_SCHEMA.names)
) -> DataFrame:
    """Replace ``body`` with its parsed ``hits`` and a ``failure`` reason, which is null for usable pages.

    Only ``fields`` are parsed from each hit. Missing and null keys become null, and unknown keys are ignored.
    """
    hits = col("body.results")
    failure_reason = (
        when(col("status").isNull(), "no_response")
        .when(col("status") != 200, "http_error")
        .when(col("body").isNull(), "bad_json")
        .when(hits.isNull() | (size(hits) == 0), "exhausted")
    )
    body_schema = record(results=ArrayType(_build_hit_schema(fields)))
    # Spark stops parsing after the first JSON value, so wrap the body in an envelope. A truncated body or
    # trailing text then keeps the parser from reaching the closing flag, or adds an element to the array.
    body_text = when(col("status") == 200, col("body"))
    envelope = concat(lit('{"values":['), body_text, lit(',{}],"whole":true}'))
    parsed_envelope = from_json(
        envelope,
        record(values=ArrayType(body_schema), whole=BOOLEAN),
        {"allowSingleQuotes": "false"},
    )
    is_valid_json = col("body.whole") & (size("body.values") == 2)
    return (
        responses.withColumn("body", parsed_envelope)
        .withColumn("body", when(is_valid_json, get("body.values", 0)))
        .withColumns({"failure": failure_reason, "hits": hits})
        .drop("body")
    )


def _build_hit_schema(fields: Sequence[str]) -> StructType:
    def get_field_type(name: str):
        return (
            record(**{NESTED_FIELDS[name]: STRING})
            if name in NESTED_FIELDS
            else POSTING_SCHEMA[name].dataType
        )

    return record(**{name: get_field_type(name) for name in fields})


def get_hit_field(hit: Column, name: str) -> Column:
    """Extract the posting field ``name`` from a parsed hit."""
    return (
        hit[name][NESTED_FIELDS[name]] if name in NESTED_FIELDS else hit[name]
    ).alias(name)
