SELECT day AS revenue_day, occupation, country, count(*) AS charge_count,
       CAST(ifnull(sum(revenue_cents), 0) AS BIGINT) AS revenue_cents
FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM segment_charges)
GROUP BY 1, 2, 3
