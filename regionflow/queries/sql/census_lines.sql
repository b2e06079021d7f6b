-- Each non-empty line of each census file as a list of fields, numbered from 1.
WITH texts AS (
    SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS text FROM census_files
), cut AS (
    SELECT file_id, text,
           regexp_extract_all(
               text, '(?:"(?:[^"]|"")*"(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)[,\r\n]'
           ) AS tokens
    FROM texts
), tokens AS (
    SELECT file_id, array_to_string(tokens, '') = text AS closed,
           generate_subscripts(tokens, 1) AS number, unnest(tokens) AS token
    FROM cut
), placed AS (
    SELECT *, token[:-2] AS field,
           count(*) FILTER (right(token, 1) <> ',') OVER (
               PARTITION BY file_id ORDER BY number
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS breaks_before
    FROM tokens
)
SELECT file_id, closed, row_number() OVER (PARTITION BY file_id ORDER BY breaks_before) AS line,
       list(CASE WHEN starts_with(field, '"')
                 THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                      || regexp_replace(field, '^"(?:[^"]|"")*"', '')
                 ELSE field END ORDER BY number) AS fields
FROM placed
GROUP BY file_id, closed, breaks_before
HAVING count(*) > 1 OR max(field) <> '' OR NOT closed
