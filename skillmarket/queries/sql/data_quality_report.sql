SELECT 'with_salary' AS metric, count(*) FILTER (has_salary_data) AS n, count(*) AS total,
       100 * n / nullif(total, 0) AS pct
FROM jobs
UNION ALL SELECT 'unknown_category', * FROM ${unknown_category_share}
UNION ALL SELECT 'with_skill', * FROM ${skill_coverage}
UNION ALL SELECT 'gap_eligible', * FROM ${gap_coverage}
