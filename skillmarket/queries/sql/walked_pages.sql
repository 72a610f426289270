-- Pages 1 to 15 of every search at their last attempt, and whether the fetch keeps them.
WITH last_attempts AS (
    SELECT * FROM ${parsed_pages}
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, query_idx, page ORDER BY attempt DESC) = 1
), pages AS (
    SELECT snapshot_id, query_idx, page, results, CASE WHEN attempt IS NULL THEN 'absent' ELSE failure END AS failure
    FROM (SELECT DISTINCT snapshot_id, query_idx, unnest(range(1, 16))::INT AS page FROM search_pages)
    LEFT JOIN last_attempts USING (snapshot_id, query_idx, page)
)
SELECT *, count(failure) OVER (PARTITION BY snapshot_id, query_idx ORDER BY page) = 0 AS kept FROM pages
