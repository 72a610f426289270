SELECT count(DISTINCT company) FILTER (list_has_any(skills, old_terms)) AS covered_old,
       count(DISTINCT company) FILTER (len(skills) > 0) AS covered_new, count(DISTINCT company) AS total
FROM (SELECT *, (SELECT list(skill_name ORDER BY term_id)[:7] FROM skill_terms) AS old_terms FROM ${tagged_postings})
