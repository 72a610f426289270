SELECT file_id, record_no, * EXCLUDE (file_id, record_no) REPLACE (coalesce(company, 'Unknown') AS company),
       salary_min IS NOT NULL AS has_salary_data,
       coalesce(array_to_string(${description_skills}, ', '), '') AS extracted_skills
FROM (
    SELECT * FROM ${read_raw_csv}
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, title, company, location ORDER BY file_id, record_no) = 1
)
