-- Every response with its results, and the failure that makes it unusable.
SELECT *, CASE WHEN status IS NULL THEN 'no_response'
               WHEN status <> 200 THEN 'http_error'
               WHEN NOT is_object THEN 'bad_json'
               WHEN len(results) = 0 THEN 'exhausted' END AS failure
FROM (
    SELECT *, CASE WHEN is_object AND status = 200 THEN json_extract(body, '$.results[*]') ELSE [] END AS results
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
        FROM search_pages
    )
)
