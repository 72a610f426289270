"""Explicit schemas and keys for every table. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


POSTING_SCHEMA = record(
    title=STRING,
    company=STRING,
    location=STRING,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    salary_is_predicted=STRING,
    created=STRING,
    category=STRING,
    description=STRING,
)
CLEAN_POSTING_SCHEMA = record(
    POSTING_SCHEMA, has_salary_data=BOOLEAN, extracted_skills=ArrayType(STRING)
)

TABLE_SCHEMAS = {
    "raw_postings": record(
        record(ingest_seq=BIGINT, snapshot_id=BIGINT), POSTING_SCHEMA
    ),
    "search_pages": record(
        response_id=BIGINT,
        snapshot_id=BIGINT,
        query_idx=BIGINT,
        search_term=STRING,
        page=INT,
        attempt=INT,
        status=INT,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "raw_csv_files": record(file_id=BIGINT, snapshot_id=BIGINT, csv_text=STRING),
    "clean_csv_files": record(file_id=BIGINT, csv_text=STRING),
    "companies": record(company_id=BIGINT, company_name=STRING),
    "jobs": record(
        job_id=BIGINT,
        title=STRING,
        company_id=BIGINT,
        location=STRING,
        salary_min=MONEY,
        salary_max=MONEY,
        has_salary_data=BOOLEAN,
        salary_is_predicted=BOOLEAN,
        created_date=DATE,
        category=STRING,
    ),
    "job_skills": record(job_id=BIGINT, skill_name=STRING),
    "skill_terms": record(term_id=BIGINT, skill_name=STRING),
    "skill_taxonomy": record(term_id=BIGINT, skill_name=STRING),
    "stored_briefings": record(
        briefing_id=BIGINT,
        company_name=STRING,
        company_skills=ArrayType(STRING),
        market_skills=ArrayType(STRING),
        missing_skills=ArrayType(STRING),
        answered_at=TIMESTAMP,
        answer=STRING,
    ),
    "fetch_runs": record(snapshot_id=BIGINT, started_at=TIMESTAMP, country=STRING),
}

PRIMARY_KEYS = {
    "companies": ("company_id",),
    "jobs": ("job_id",),
    "job_skills": ("job_id", "skill_name"),
}
REQUIRED_COLUMNS = {
    "companies": ("company_id", "company_name"),
    "jobs": ("job_id", "title"),
    "job_skills": ("job_id", "skill_name"),
}

# Cleaning includes location in the deduplication key; the warehouse stores one job per company and title.
LISTING_KEY = ("title", "company", "location")
JOB_KEY = ("company_name", "title")

# Columns that order the postings within a snapshot, for each source type.
INGEST_ORDER = record(ingest_seq=BIGINT)
HIT_ORDER = record(query_idx=BIGINT, page=INT, hit_no=INT)
FILE_ORDER = record(file_id=BIGINT, record_no=INT)
ORDER_SCHEMAS = (INGEST_ORDER, HIT_ORDER, FILE_ORDER)
