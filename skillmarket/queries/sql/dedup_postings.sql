SELECT * FROM raw_postings
QUALIFY row_number() OVER (PARTITION BY snapshot_id, title, company, location ORDER BY ingest_seq) = 1
