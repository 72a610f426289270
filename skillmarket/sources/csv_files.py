"""Read and write postings as CSV.

*Delivered* files come from a collector: many small files whose record order matters, stored one per row in
a ``csv_text`` column. *Exported* files are written by this module: partitioned by snapshot, with a part file
per task and ordering columns after the posting fields. Jobs can read either format.
"""

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    ltrim,
    parse_url,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    substr,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from skillmarket.functions.skill_lists import format_skill_list, parse_skill_list
from skillmarket.functions.text import fingerprint
from skillmarket.functions.values import parse_decimal
from skillmarket.operators.relational import broadcast_if_small
from skillmarket.schemas import (
    BIGINT,
    BOOLEAN,
    CLEAN_POSTING_SCHEMA,
    DOUBLE,
    FILE_ORDER,
    INT,
    ORDER_SCHEMAS,
    POSTING_SCHEMA,
    STRING,
    record,
)
from skillmarket.sources.filesystem import qualify_path
from skillmarket.sources.tables import get_partition_overwrite_writer, create_literal_df

# Null markers used by collectors and spreadsheets, matched against the entire field.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Multiline CSV files are not splittable across tasks, so cap the size of exported part files.
MAX_RECORDS_PER_FILE = 250_000

# Escape quotes by doubling them, treat backslashes as literals, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_EXPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# A record ends at the first unquoted line break; blank lines are skipped.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_LINES_SCHEMA = record(value=STRING)

# Maps each export header to its posting schema and ordering schema.
_EXPORT_SCHEMAS_BY_HEADER = {
    ",".join(schema.names + order_schema.names): (schema, order_schema)
    for schema in (POSTING_SCHEMA, CLEAN_POSTING_SCHEMA)
    for order_schema in ORDER_SCHEMAS
}


def scan_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scan ``folder`` as input for ``read_raw_csv`` or ``read_clean_csv``. Exports are detected by their header.

    Delivered files become rows of ``file_id``, ``snapshot_id``, ``file`` and ``csv_text``. ``file`` is the relative
    path, and ``file_id`` is its position when paths are sorted by the numbers they contain. ``snapshot_id`` comes
    from a partition folder such as ``snapshot_id=3`` and defaults to 0.
    """
    root = unquote(urlsplit(qualify_path(spark, folder)).path).rstrip("/")
    relative_path = substr(_file_path(), lit(len(root) + 2)).alias("file")
    first_line = spark.read.schema(_LINES_SCHEMA).text(folder).first()
    if first_line and first_line.value in _EXPORT_SCHEMAS_BY_HEADER:
        return _scan_export(
            spark, folder, relative_path, *_EXPORT_SCHEMAS_BY_HEADER[first_line.value]
        )
    return _scan_delivery(spark, folder, relative_path)


def _file_path() -> Column:
    encoded_path = parse_url("_metadata.file_path", lit("PATH"))
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _scan_export(
    spark: SparkSession,
    folder: str,
    relative_path: Column,
    schema: StructType,
    order_schema: StructType,
) -> DataFrame:
    reader = spark.read.options(
        **_CSV_EXPORT_OPTIONS, multiLine=True, columnNameOfCorruptRecord="malformed"
    )
    df = reader.schema(
        record(
            _to_string_schema(schema),
            order_schema,
            malformed=STRING,
            snapshot_id=BIGINT,
        )
    ).csv(folder)
    record_missing_order = when(
        isnull(order_schema.names[-1]), to_csv(struct(*schema.names), _CSV_OPTIONS)
    )
    fields = struct(
        *schema.names, coalesce("malformed", record_missing_order).alias("malformed")
    )
    return df.select(
        "snapshot_id", relative_path, *order_schema.names, fields.alias("fields")
    ).fillna({"snapshot_id": 0})


def _scan_delivery(
    spark: SparkSession, folder: str, relative_path: Column
) -> DataFrame:
    files = spark.read.schema(_LINES_SCHEMA).text(folder, wholetext=True)
    paths = [unquote(urlsplit(uri).path) for uri in files.inputFiles()]
    paths.sort(key=lambda path: (list(map(int, re.findall("[0-9]+", path))), path))
    file_ids = broadcast_if_small(
        create_literal_df(
            spark, list(enumerate(paths, 1)), record(file_id=BIGINT, path=STRING)
        )
    )
    snapshot_id = (
        (col("snapshot_id") if "snapshot_id" in files.columns else lit(0))
        .cast(BIGINT)
        .alias("snapshot_id")
    )
    files_with_paths = files.select(
        _file_path().alias("path"),
        snapshot_id,
        relative_path,
        col("value").alias("csv_text"),
    )
    return files_with_paths.join(file_ids, "path", "left").select(
        "file_id", "snapshot_id", "file", "csv_text"
    )


def get_record_order(files: DataFrame) -> StructType:
    """Return the schema of the columns that order the records of ``files`` within a snapshot."""
    return next(
        (
            order_schema
            for order_schema in ORDER_SCHEMAS
            if set(order_schema.names) <= set(files.columns)
        ),
        FILE_ORDER,
    )


def read_raw_csv(files: DataFrame, na_values: Sequence[str] = NA_VALUES) -> DataFrame:
    """Parse raw CSV files into one row per record.

    For delivered files, ``record_no`` starts at 1 after the header; exports have their own ordering columns.
    Malformed records get a ``reject_reason`` and keep their text in ``record``.
    """
    return _read_records(files, POSTING_SCHEMA, na_values, lit(None))


def read_clean_csv(files: DataFrame, na_values: Sequence[str] = NA_VALUES) -> DataFrame:
    """Parse clean CSV files like ``read_raw_csv``, also requiring a title, a company and a valid skill list."""
    reject_reason = (
        when(col("title").isNull(), "missing_title")
        .when(col("company").isNull(), "missing_company")
        .when(col("extracted_skills").isNull(), "malformed_skill_list")
    )
    return _read_records(files, CLEAN_POSTING_SCHEMA, na_values, reject_reason)


def _to_string_schema(schema: StructType) -> StructType:
    return record(**dict.fromkeys(schema.names, STRING))


def _split_delivered_files(files: DataFrame, schema: StructType) -> DataFrame:
    records = regexp_extract_all(
        ltrim("csv_text", lit("\N{BYTE ORDER MARK}")), lit(_RECORD_PATTERN), 0
    )
    string_schema = record(_to_string_schema(schema), malformed=STRING)
    fields = from_csv(
        "record",
        string_schema.toDDL(),
        {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )
    numbered_records = files.select(
        "*", posexplode(records).alias("record_no", "record")
    ).filter(col("record_no") > 0)
    # Unpack with a generator so each record is parsed once; filtering on struct fields would parse it again.
    return numbered_records.drop("csv_text").select("*", inline(array(fields)))


def _read_records(
    files: DataFrame,
    schema: StructType,
    na_values: Sequence[str],
    reject_reason: Column,
) -> DataFrame:
    is_delivered = "csv_text" in files.columns
    if is_delivered:
        records = _split_delivered_files(files, schema)
    else:
        exported_fields = struct(
            *[f"fields.{name}" for name in schema.names], *get_record_order(files).names
        )
        record_text = coalesce(
            "fields.malformed", to_csv(exported_fields, _CSV_OPTIONS)
        )
        records = files.select("*", record_text.alias("record"), "fields.*").drop(
            "fields"
        )
    metadata_columns = records.columns[: records.columns.index("record")]
    null_markers = lit(list(na_values))
    return (
        records.withColumns(
            {
                field.name: _cast_field(field, null_markers, is_delivered)
                for field in schema
            }
        )
        .withColumn(
            "reject_reason",
            when(isnull("malformed"), reject_reason).otherwise("wrong_field_count"),
        )
        .withColumn("record", when(isnotnull("reject_reason"), col("record")))
        .select(*metadata_columns, *schema.names, "reject_reason", "record")
    )


def _cast_field(field: StructField, null_markers: Column, is_delivered: bool) -> Column:
    text = col(field.name)
    if field.dataType == BOOLEAN:
        return text.eqNullSafe("True")
    value = when(~array_contains(null_markers, text), text)
    if field.dataType == DOUBLE:
        return parse_decimal(value) if is_delivered else value.try_cast(DOUBLE)
    return parse_skill_list(value) if isinstance(field.dataType, ArrayType) else value


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed parsing and validation."""
    return records.filter(col("reject_reason").isNull()).drop(
        "file", "reject_reason", "record"
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return each rejected record's file, number, reason and text, with a ``record_key`` that is stable across reruns.

    Files read from a table are identified by ID. Exported records have no number, but end with their ordering columns.
    """
    source_file = col("file" if "file" in records.columns else "file_id").cast(STRING)
    is_delivered = "record_no" in records.columns
    record_no = col("record_no") if is_delivered else lit(None).cast(INT)
    record_key = fingerprint(
        concat_ws(
            "\n", source_file if is_delivered else "snapshot_id", record_no, "record"
        )
    )
    rejected_records = records.filter(col("reject_reason").isNotNull())
    source_columns = source_file.alias("file"), record_no.alias("record_no")
    return rejected_records.select(
        *source_columns, "reject_reason", "record", record_key.alias("record_key")
    )


def write_raw_csv(
    raw_postings: DataFrame, folder: str, order_schema: StructType
) -> int:
    """Export raw postings and return the row count. Only snapshots present in the input are overwritten."""
    return _write_export(
        raw_postings.select(*POSTING_SCHEMA.names, *order_schema.names, "snapshot_id"),
        folder,
        order_schema,
    )


def write_clean_csv(
    cleaned_postings: DataFrame, folder: str, order_schema: StructType
) -> int:
    """As ``write_raw_csv`` for clean postings, with skills written like ``['Python', 'SQL']``."""
    salary_flag = when(col("has_salary_data"), "True").otherwise("False")
    df = cleaned_postings.withColumns(
        {
            "has_salary_data": salary_flag,
            "extracted_skills": format_skill_list("extracted_skills"),
        }
    )
    return _write_export(
        df.select(*CLEAN_POSTING_SCHEMA.names, *order_schema.names, "snapshot_id"),
        folder,
        order_schema,
    )


def _write_export(df: DataFrame, folder: str, order_schema: StructType) -> int:
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    writer = get_partition_overwrite_writer(
        observed_df.sortWithinPartitions("snapshot_id", *order_schema.names)
    )
    writer.options(**_CSV_EXPORT_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE).csv(
        folder
    )
    return observation.get["rows"]


def read_raw_export(
    spark: SparkSession, folder: str, order_schema: StructType
) -> DataFrame:
    """Read the output of ``write_raw_csv`` losslessly: ``NA`` and empty strings are not treated as null."""
    return _read_export(spark, folder, order_schema, POSTING_SCHEMA)


def read_clean_export(
    spark: SparkSession, folder: str, order_schema: StructType
) -> DataFrame:
    """Read the output of ``write_clean_csv``, parsing the skill lists back into arrays."""
    df = _read_export(
        spark,
        folder,
        order_schema,
        record(POSTING_SCHEMA, has_salary_data=BOOLEAN, extracted_skills=STRING),
    )
    return df.withColumn("extracted_skills", parse_skill_list(col("extracted_skills")))


def _read_export(
    spark: SparkSession, folder: str, order_schema: StructType, schema: StructType
) -> DataFrame:
    # Use a null marker absent from the data, so only unquoted empty fields are null and "" stays an empty string.
    reader = spark.read.options(
        **_CSV_EXPORT_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
    df = reader.schema(record(schema, order_schema, snapshot_id=BIGINT)).csv(folder)
    return df.select("snapshot_id", *order_schema.names, *schema.names)
