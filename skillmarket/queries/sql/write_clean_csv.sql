SELECT snapshot_id, * EXCLUDE (snapshot_id) FROM ${clean_postings}
