SELECT file_id, snapshot_id, postings.* EXCLUDE (kind, file_id, fields)
FROM ${csv_postings} AS postings JOIN raw_csv_files USING (file_id)
WHERE kind = 'raw' AND len(fields) = 9
