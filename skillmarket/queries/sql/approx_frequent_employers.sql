SELECT * FROM (
    SELECT snapshot_id, coalesce(company, 'Unknown') AS company, count(*) AS hits,
           (sum(count(*)) OVER (PARTITION BY snapshot_id))::BIGINT AS total
    FROM raw_postings GROUP BY 1, 2
)
WHERE 200 * hits >= total
