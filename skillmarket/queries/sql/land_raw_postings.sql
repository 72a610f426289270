SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY query_idx, page, hit_no) AS hit_rank,
       row_number() OVER (ORDER BY snapshot_id, query_idx, page, hit_no) AS ingest_seq,
       * EXCLUDE (snapshot_id, query_idx, page, hit_no)
FROM ${flatten_postings}
