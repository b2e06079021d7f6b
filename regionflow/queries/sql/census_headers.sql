-- The normalised header names of each census file that has a header.
SELECT file_id, closed,
       [replace(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), ' ', '_') FOR name IN fields]
           AS names
FROM (${census_lines})
WHERE line = 1
