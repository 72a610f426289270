"""What some of the corpus reports return, stated a second time in plain DuckDB SQL. The tests compare the two."""

from string import ascii_lowercase, ascii_uppercase

_A_TO_Z = f"'{ascii_uppercase}', '{ascii_lowercase}'"

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM (SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_A_TO_Z}) AS key FROM lines)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_A_TO_Z}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} FROM documents
), windows AS (
    SELECT item_id, span, unnest([words[i : i + span - 1] FOR i IN range(1, len(words) - span + 2)]) AS run
    FROM (SELECT item_id, {_WORDS}, least(len(words), 10) AS span FROM benchmark) WHERE span > 0
), runs AS (
    SELECT doc_id, span, unnest(range(len(words) - span + 1)) AS place,
           unnest([words[i : i + span - 1] FOR i IN range(1, len(words) - span + 2)]) AS run
    FROM texts, (SELECT DISTINCT span FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + span)) AS word
    FROM runs JOIN windows USING (span, run)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
