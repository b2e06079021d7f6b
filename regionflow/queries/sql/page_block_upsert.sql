WITH marked AS (
    SELECT page_id, html,
           '// ── AUTO-INJECTED BY inject_data.py — DO NOT EDIT MANUALLY ──' AS opener,
           '// ── END INJECTED DATA ──' AS closer,
           opener || chr(10) || 'const PAY = "$1";' || chr(10) || closer AS block,
           '(?s)\Q' || opener || '\E.*?\Q' || closer || '\E' AS span,
           coalesce(nullif(strpos(html, 'const STATE_COORDS_PROJ'), 0), strpos(html, '</script>'))
               AS anchor_at,
           CASE WHEN html IS NULL THEN 'skipped'
                WHEN regexp_matches(html, span) THEN 'replaced'
                WHEN contains(html, opener) THEN 'unclosed'
                WHEN contains(html, 'const STATE_COORDS_PROJ') THEN 'anchor'
                WHEN contains(html, '</script>') THEN 'script'
                ELSE 'none' END AS action
    FROM dashboard_pages
)
SELECT page_id, action,
       CASE WHEN action = 'replaced' THEN regexp_replace(html, span, block, 'g')
            WHEN action IN ('anchor', 'script')
                THEN left(html, anchor_at - 1) || chr(10) || block || chr(10) || chr(10)
                     || substr(html, anchor_at)
            ELSE html END AS html
FROM marked
