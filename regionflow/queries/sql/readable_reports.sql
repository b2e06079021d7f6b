-- The saved reports whose body is a JSON object.
SELECT report_id, site_id, saved_at, doc
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM report_files)
WHERE json_type(doc) = 'OBJECT'
