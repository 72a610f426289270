-- The records of csv_records with the nine posting fields as columns.
SELECT *, fields[1] AS title, fields[2] AS company, fields[3] AS location,
       try_cast(regexp_extract(fields[4], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS salary_min,
       try_cast(regexp_extract(fields[5], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS salary_max,
       fields[6] AS salary_is_predicted, fields[7] AS created, fields[8] AS category, fields[9] AS description
FROM ${csv_records}
