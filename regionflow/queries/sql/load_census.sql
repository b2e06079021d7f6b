SELECT file_id,
       texts[list_position(names, 'state_of_last_residence')] AS state_of_last_residence,
       texts[list_position(names, 'state_of_enumeration')] AS state_of_enumeration,
       texts[list_position(names, 'reason_for_migration')] AS reason_for_migration,
       numbers[list_position(names, 'persons')] AS persons,
       numbers[list_position(names, 'males')] AS males,
       numbers[list_position(names, 'females')] AS females
FROM (${census_records})
WHERE file_id IN (SELECT file_id FROM (${census_file_validation}) WHERE verdict = 'ok')
  AND (NOT list_contains(names, 'reason_for_migration')
       OR lower(reason_for_migration) IN ('work/employment', 'business', 'employment', 'work'))
