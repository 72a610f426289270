SELECT response_id, snapshot_id, query_idx, page, attempt, failure, len(results)::INT AS hits
FROM ${parsed_pages}
