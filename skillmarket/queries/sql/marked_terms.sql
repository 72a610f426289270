-- Each term as it must appear, under either rule, in text that has chr(1) put at every word boundary.
SELECT *, chr(1) || trim(as_token, chr(1)) || chr(1) AS as_word
FROM (
    SELECT *, regexp_replace(lower(skill_name), '[\pL\pN_]+', chr(1) || '\0' || chr(1), 'g') AS as_token
    FROM skill_terms
)
