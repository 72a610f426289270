-- The records of both kinds of delivered file as lists of fields, with missing-value tokens as null.
WITH files AS (
    SELECT 'raw' AS kind, file_id, csv_text FROM raw_csv_files
    UNION ALL
    SELECT 'clean', file_id, csv_text FROM clean_csv_files
), lines AS (
    SELECT kind, file_id, regexp_extract_all(ltrim(csv_text, chr(65279)), '("[^"]*"|[^"\r\n])+') AS records
    FROM files
), records AS (
    SELECT kind, file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM lines
), unquoted AS (
    SELECT kind, file_id, record_no, [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
    FROM records WHERE record_no > 0
)
SELECT kind, file_id, record_no::INT AS record_no, [
    CASE WHEN field NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
         THEN field END
    FOR field IN fields
] AS fields
FROM unquoted
