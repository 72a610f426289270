SELECT ingest_seq, coalesce(company, 'Unknown') AS company FROM raw_postings
