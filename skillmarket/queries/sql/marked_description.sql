-- The enclosing row's description in lower case, with chr(1) put at every word boundary.
SELECT regexp_replace(lower(description), '[\pL\pN_]+', chr(1) || '\0' || chr(1), 'g') AS marked
