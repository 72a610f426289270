SELECT title, company, location, unnest(arg_max(state, snapshot_id)), min(snapshot_id) AS first_snapshot_id,
       max(snapshot_id) AS last_snapshot_id, (count(*) FILTER (state IS DISTINCT FROM previous) - 1)::INT AS changes,
       max(snapshot_id) = (SELECT max(snapshot_id) FROM raw_postings) AS active
FROM (
    SELECT *, lag(state) OVER (PARTITION BY title, company, location ORDER BY snapshot_id) AS previous
    FROM (SELECT *, struct_pack(salary_min, salary_max, category, description) AS state FROM ${kept_postings})
)
GROUP BY title, company, location
