SELECT *
FROM (
    SELECT snapshot_id, query_idx,
           coalesce(arg_min(failure, page) FILTER (failure IS NOT NULL), 'page_limit') AS stop_reason,
           count(*) FILTER (kept)::INT AS pages_kept, coalesce(sum(len(results)) FILTER (kept), 0)::BIGINT AS hits
    FROM ${walked_pages} GROUP BY ALL
)
JOIN (
    SELECT snapshot_id, query_idx, count(*) AS responses, count(*) FILTER (attempt > 1) AS retries
    FROM (SELECT DISTINCT snapshot_id, query_idx, page, attempt FROM search_pages) GROUP BY ALL
) USING (snapshot_id, query_idx)
