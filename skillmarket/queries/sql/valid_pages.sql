SELECT snapshot_id, query_idx, page, len(results)::INT AS hits FROM ${walked_pages} WHERE kept
