SELECT to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS period_start, count(*) AS responses,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL) AS no_response, count(*) FILTER (attempt > 1) AS retries
FROM (SELECT DISTINCT snapshot_id, query_idx, page, attempt, status, fetched_at FROM search_pages)
GROUP BY period_start
