SELECT state, category, count(*) AS ads, count(pay) AS priced_ads, avg(pay) AS mean_pay,
       quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS median,
       quantile_cont(pay, 0.75) AS p75
FROM (${latest_sightings})
GROUP BY state, category
