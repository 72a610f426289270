SELECT count(salary_min) AS n, count(*) AS total, 100 * n / nullif(total, 0) AS pct
FROM ${kept_postings}
