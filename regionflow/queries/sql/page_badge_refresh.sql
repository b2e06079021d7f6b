WITH cut AS (
    SELECT page_id, regexp_split_to_array(
        html, 'Board \+ Survey 2021|Live · Updated \p{Nd}{2} [\p{L}\p{Nd}_]{3} \p{Nd}{4}') AS pieces
    FROM dashboard_pages
)
SELECT page_id, coalesce(len(pieces) - 1, 0)::INTEGER AS badges,
       array_to_string(pieces, 'Live · Updated 01 May 2026') AS html
FROM cut
