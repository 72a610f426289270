SELECT company_name, row_number() OVER (PARTITION BY company_name ORDER BY similarity DESC, peer_name)::INT AS place,
       peer_name, shared_skills, similarity
FROM (
    SELECT a.company_name, b.company_name AS peer_name, count(*)::INT AS shared_skills,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM (SELECT company_name, len(skills) AS size, unnest(skills) AS skill FROM ${company_skill_sets}) AS a
    JOIN (SELECT company_name, len(skills) AS size, unnest(skills) AS skill FROM ${company_skill_sets}) AS b
        ON a.skill = b.skill AND a.company_name <> b.company_name
    GROUP BY a.company_name, b.company_name, a.size, b.size
)
QUALIFY place <= 5
