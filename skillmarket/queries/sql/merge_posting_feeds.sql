SELECT *, coalesce(array_to_string(list_sort(${description_skills}), ', '), '') AS skills
FROM (
    SELECT title, company, location, CASE WHEN min(feed) = max(feed) THEN min(feed) ELSE 'both' END AS feeds,
           first(description ORDER BY length(description) DESC NULLS LAST, description) AS description
    FROM (
        SELECT 'search' AS feed, title, company, location, description FROM raw_postings
        UNION ALL
        SELECT 'csv', title, company, location, description FROM ${read_raw_csv}
    )
    GROUP BY title, company, location
)
