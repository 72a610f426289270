SELECT ingest_seq, snapshot_id, title, extracted_skills FROM ${clean_postings}
QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY ingest_seq) <= 10
