-- DuckDB's levenshtein counts bytes, so each pair is first rewritten with one byte per code point.
WITH spellings AS (
    SELECT spelling, count(*) AS mentions
    FROM (SELECT unnest([state_of_last_residence, state_of_enumeration]) AS spelling
          FROM migration_records)
    WHERE spelling IS NOT NULL
    GROUP BY spelling
), pairs AS (
    SELECT spelling, state,
           regexp_extract_all(lower(trim(spelling, ' ')), '(?s).') AS given,
           regexp_extract_all(lower(trim(state, ' ')), '(?s).') AS listed
    FROM (SELECT spelling, unnest((SELECT list(state) FROM search_states)) AS state FROM spellings)
), measured AS (
    SELECT spelling, state, levenshtein(
        array_to_string([chr(coalesce(list_position(listed, c), 127)) FOR c IN given], ''),
        array_to_string([chr(list_position(listed, c)) FOR c IN listed], ''))::INTEGER AS distance
    FROM pairs
), nearest AS (
    SELECT * FROM measured
    WHERE distance <= 2
    QUALIFY row_number()
        OVER (PARTITION BY spelling ORDER BY state <> spelling, distance, state) = 1
)
SELECT spelling, mentions, state, distance,
       CASE WHEN state IS NULL THEN 'none' WHEN state = spelling THEN 'exact'
            WHEN distance = 0 THEN 'folded' ELSE 'fuzzy' END AS match
FROM spellings LEFT JOIN nearest USING (spelling)
