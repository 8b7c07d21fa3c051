WITH months AS (
    SELECT CAST(date_trunc('month', month_start) AS DATE) AS month_start, top_label,
           occupation_label, country, CAST(sum(ifnull(engaged, 0)) AS BIGINT) AS engaged,
           CAST(sum(ifnull(engaged_connected, 0)) AS BIGINT) AS engaged_connected
    FROM occupation_monthly
    WHERE top_label IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT now.*, now.engaged_connected / nullif(now.engaged, 0) AS connected_rate,
       ago.engaged AS engaged_year_ago,
       (now.engaged - ago.engaged) / nullif(ago.engaged, 0) AS yearly_growth
FROM months now
LEFT JOIN months ago
    ON ago.month_start + INTERVAL 12 MONTH = now.month_start AND ago.top_label = now.top_label
   AND ago.occupation_label IS NOT DISTINCT FROM now.occupation_label
   AND ago.country IS NOT DISTINCT FROM now.country
