WITH held AS (
    SELECT company_name, unnest(skills) AS own FROM ${company_skill_sets}
), together AS (
    SELECT a.own, b.own AS skill_name, count(*) AS companies
    FROM held AS a JOIN held AS b USING (company_name) GROUP BY ALL
), scores AS (
    SELECT company_name, skill_name, coalesce(sum(together.companies), 0)::BIGINT AS score
    FROM (SELECT company_name, unnest(missing) AS skill_name FROM ${company_gaps})
    JOIN held USING (company_name)
    LEFT JOIN together USING (own, skill_name)
    GROUP BY ALL
)
SELECT company_name,
       row_number() OVER (PARTITION BY company_name ORDER BY score DESC, mentions DESC, skill_name)::INT AS place,
       skill_name, score, mentions
FROM scores JOIN (SELECT skill_name, count(job_id) AS mentions FROM job_skills GROUP BY ALL) USING (skill_name)
QUALIFY place <= 3
