WITH sector_pay AS (
    SELECT state, category, avg(pay) AS pay, count(*) AS weight
    FROM (${dated_postings})
    WHERE pay IS NOT NULL
    GROUP BY state, category
), compared AS (
    SELECT o.state AS origin, d.state AS destination, count(*) AS shared,
           sum(o.pay * d.weight) / sum(d.weight) AS origin_pay,
           sum(d.pay * d.weight) / sum(d.weight) AS dest_pay
    FROM sector_pay o JOIN sector_pay d USING (category)
    GROUP BY 1, 2
)
SELECT origin, destination, migrants, coalesce(shared, 0) AS sectors, origin_pay, dest_pay,
       dest_pay / origin_pay AS pay_ratio
FROM (${route_totals}) LEFT JOIN compared USING (origin, destination)
