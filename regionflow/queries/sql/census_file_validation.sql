WITH contents AS (
    SELECT file_id, count(*) AS records, bool_or(len(texts) > len(names)) AS too_long,
           bool_or(texts[list_position(names, 'persons')] IS NOT NULL
                   AND numbers[list_position(names, 'persons')] IS NULL) AS bad_persons
    FROM (${census_records})
    GROUP BY file_id
), judged AS (
    SELECT file_id, names, records,
           CASE WHEN names IS NULL THEN 'empty'
                WHEN NOT closed OR too_long THEN 'malformed'
                WHEN list_unique(names) < len(names) THEN 'duplicate_header'
                WHEN NOT list_has_all(names, ['state_of_last_residence', 'state_of_enumeration',
                                              'persons']) THEN 'missing_column'
                WHEN bad_persons THEN 'bad_persons'
                ELSE 'ok' END AS verdict
    FROM census_files
    LEFT JOIN (${census_headers}) USING (file_id)
    LEFT JOIN contents USING (file_id)
)
SELECT file_id, verdict,
       CASE WHEN verdict <> 'malformed' THEN array_to_string(names, '|') END AS header,
       CASE WHEN verdict = 'ok' THEN coalesce(records, 0) END AS records
FROM judged
