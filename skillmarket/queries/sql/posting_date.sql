-- The date of the enclosing row's created text.
SELECT CASE WHEN regexp_matches(created, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND created NOT LIKE '0000%'
            THEN try_cast(left(created, 10) AS DATE) END
