SELECT month_start, top_label, occupation_label, country,
       unnest(['engaged', 'engaged_connected', 'connected_rate']) AS metric_name,
       unnest([seekers, connected, connected / nullif(seekers, 0)]) AS metric_value
FROM (
    SELECT month_start, top_label, occupation_label, country,
           sum(ifnull(engaged, 0)) AS seekers, sum(ifnull(engaged_connected, 0)) AS connected
    FROM occupation_monthly
    WHERE country = 'NL' AND occupation_label = 'Executive & Personal Assistants'
      AND top_label IS NOT NULL AND month_start >= DATE '2023-05-01'
    GROUP BY ALL
)
