-- Each landed response once, with its outcome and whether it lies before its search's cut-off.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM api_pages)
), judged AS (
    SELECT *, CASE WHEN status IS NULL THEN 'no_response'
                   WHEN status >= 400 THEN 'http_error'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
                   WHEN coalesce(json_array_length(doc, '$.results'), 0) = 0 THEN 'empty'
                   ELSE 'ok' END AS outcome
    FROM parsed
)
SELECT run_id, state, page, fetched_at, status, doc, outcome,
       if(outcome = 'ok', json_array_length(doc, '$.results'), 0)::BIGINT AS listings,
       page BETWEEN 1 AND 5 AND page = count(*) FILTER (outcome = 'ok' AND page >= 1)
           OVER (PARTITION BY run_id, state ORDER BY page) AS kept
FROM judged
