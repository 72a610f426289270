-- The postings that cleaning keeps, with NaN salaries as null.
SELECT * FROM ${postings_without_nan} SEMI JOIN ${dedup_postings} USING (ingest_seq)
