-- The loadable records of the clean files, with their skills as a list.
SELECT * EXCLUDE (kind, fields), coalesce(fields[10] = 'True', false) AS has_salary_data,
       regexp_extract_all(fields[11], '''([^'']*)''', 1) AS skills
FROM ${csv_postings}
WHERE kind = 'clean' AND len(fields) = 11 AND title IS NOT NULL AND company IS NOT NULL
  AND regexp_full_match(fields[11], '\[(''[^'']*''(, ''[^'']*'')*)?\]')
