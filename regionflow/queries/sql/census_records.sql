-- The data records of each census file, with missing markers as null and counts as numbers.
WITH cleaned AS (
    SELECT file_id, names,
           [if(field IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                         '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                         'nan', 'null'), NULL, field) FOR field IN fields] AS texts
    FROM (${census_lines}) JOIN (${census_headers}) USING (file_id)
    WHERE line > 1
)
SELECT *, [try_cast(regexp_extract(text, '^ *([+-]?[0-9]+)(\.0*)? *$', 1) AS BIGINT)
           FOR text IN texts] AS numbers
FROM cleaned
