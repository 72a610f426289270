SELECT row_number() OVER (ORDER BY tagged_share DESC, texts DESC, word)::INT AS place, *
FROM (
    SELECT word, count(*) AS texts, count(*) FILTER (has_skill) AS tagged_texts, tagged_texts / texts AS tagged_share
    FROM (
        SELECT has_skill, unnest(list_distinct(regexp_extract_all(lower(description), '[\pL\pN]+'))) AS word
        FROM ${tagged_texts}
    )
    WHERE word NOT IN (SELECT unnest(regexp_extract_all(lower(skill_name), '[\pL\pN]+')) FROM skill_terms)
    GROUP BY word
)
WHERE texts >= 10 AND 1000 * texts >= (SELECT count(DISTINCT description) FROM raw_postings)
QUALIFY place <= 100
