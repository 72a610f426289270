SELECT *, lag(mentions) OVER in_time AS previous_mentions, lag(pct) OVER in_time AS previous_pct
FROM (
    SELECT snapshot_id, skill_name, count(*) AS postings,
           count(*) FILTER (list_contains(skills, skill_name)) AS mentions, 100 * mentions / postings AS pct
    FROM (
        SELECT snapshot_id, skills, unnest((SELECT list(skill_name) FROM skill_terms)) AS skill_name
        FROM ${tagged_postings}
    )
    GROUP BY snapshot_id, skill_name
)
WINDOW in_time AS (PARTITION BY skill_name ORDER BY snapshot_id)
