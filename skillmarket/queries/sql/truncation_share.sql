WITH classed AS (
    SELECT *, CASE WHEN description IS NULL THEN 'missing' WHEN length(description) < 500 THEN 'below_cap'
                   ELSE 'at_cap' END AS length_class
    FROM ${tagged_postings}
)
SELECT length_class, n, total, 100 * n / nullif(total, 0) AS pct,
       with_skill, 100 * with_skill / nullif(n, 0) AS skill_pct
FROM (
    SELECT length_class, count(ingest_seq) AS n, (SELECT count(*) FROM classed) AS total,
           count(*) FILTER (len(skills) > 0) AS with_skill
    FROM (SELECT unnest(['missing', 'below_cap', 'at_cap']) AS length_class) LEFT JOIN classed USING (length_class)
    GROUP BY length_class
)
