SELECT snapshot_id, query_idx, page, hit_no::INT AS hit_no, hit ->> '$.title' AS title,
       hit ->> '$.company.display_name' AS company, hit ->> '$.location.display_name' AS location,
       try_cast(hit ->> '$.salary_min' AS DOUBLE) AS salary_min,
       try_cast(hit ->> '$.salary_max' AS DOUBLE) AS salary_max,
       hit ->> '$.salary_is_predicted' AS salary_is_predicted, hit ->> '$.created' AS created,
       hit ->> '$.category.label' AS category, hit ->> '$.description' AS description
FROM (
    SELECT snapshot_id, query_idx, page, unnest(results) AS hit, generate_subscripts(results, 1) AS hit_no
    FROM ${walked_pages} WHERE kept
)
