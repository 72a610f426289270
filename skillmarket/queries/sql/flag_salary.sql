SELECT ingest_seq, salary_min, salary_max, salary_min IS NOT NULL AS has_salary_data FROM ${postings_without_nan}
