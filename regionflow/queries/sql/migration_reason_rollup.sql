WITH sums AS (
    SELECT CASE grouping(state, reason) WHEN 0 THEN 'detail' WHEN 1 THEN 'state'
                WHEN 2 THEN 'reason' ELSE 'total' END AS level,
           state, reason, count(*) AS records, coalesce(sum(persons), 0)::BIGINT AS persons,
           coalesce(sum(males), 0)::BIGINT AS males, coalesce(sum(females), 0)::BIGINT AS females
    FROM (SELECT *, state_of_enumeration AS state, lower(reason_for_migration) AS reason
          FROM migration_records)
    GROUP BY CUBE (state, reason)
)
SELECT *, if(males + females > 0, females / (males + females), NULL) AS female_share
FROM sums
WHERE records > 0
