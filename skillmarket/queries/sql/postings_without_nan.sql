-- The raw postings with NaN salaries as null.
SELECT * REPLACE (CASE WHEN NOT isnan(salary_min) THEN salary_min END AS salary_min,
                  CASE WHEN NOT isnan(salary_max) THEN salary_max END AS salary_max)
FROM raw_postings
