WITH flagged AS (
    SELECT m AS whole_record, received_on,
           state_of_last_residence IS NULL OR state_of_enumeration IS NULL AS no_state,
           state_of_last_residence IS NOT NULL AND a.state IS NULL
               OR state_of_enumeration IS NOT NULL AND b.state IS NULL AS odd_state,
           persons IS NULL AS no_persons,
           persons < 0 OR males < 0 OR females < 0 AS negative,
           males::HUGEINT + females <> persons AS mismatch,
           origin_town_id IS NOT NULL AND o.town_id IS NULL
               OR dest_town_id IS NOT NULL AND d.town_id IS NULL AS odd_town
    FROM migration_records m
    LEFT JOIN search_states a ON a.state = state_of_last_residence
    LEFT JOIN search_states b ON b.state = state_of_enumeration
    LEFT JOIN towns o ON o.town_id = origin_town_id
    LEFT JOIN towns d ON d.town_id = dest_town_id
)
SELECT received_on, count(*) AS records,
       count(*) FILTER (no_state) AS missing_state, count(*) FILTER (odd_state) AS unknown_state,
       count(*) FILTER (no_persons) AS missing_persons,
       count(*) FILTER (negative) AS negative_count, count(*) FILTER (mismatch) AS sex_mismatch,
       count(*) FILTER (odd_town) AS unknown_town,
       count(*) FILTER (no_state OR odd_state OR no_persons OR negative OR mismatch OR odd_town)
           AS quarantined,
       count(*) - count(DISTINCT whole_record) AS repeats
FROM flagged
GROUP BY received_on
