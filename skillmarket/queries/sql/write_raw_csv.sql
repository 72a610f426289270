SELECT snapshot_id, * EXCLUDE (snapshot_id) FROM raw_postings
