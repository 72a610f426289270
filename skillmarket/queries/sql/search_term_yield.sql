SELECT snapshot_id, query_idx, sum(hits)::BIGINT AS hits, count(*) AS listings,
       count(*) FILTER (query_idx = first_finder) AS first_found, count(*) FILTER (finders = 1) AS only_here
FROM (
    SELECT snapshot_id, query_idx, count(*) AS hits,
           min(query_idx) OVER listing AS first_finder, count(*) OVER listing AS finders
    FROM ${flatten_postings}
    GROUP BY snapshot_id, query_idx, title, company, location
    WINDOW listing AS (PARTITION BY snapshot_id, title, company, location)
)
GROUP BY ALL
