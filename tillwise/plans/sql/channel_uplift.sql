SELECT avg(amount) FILTER (channel = 'App') AS app_avg_order,
       avg(amount) FILTER (channel = 'Web') AS web_avg_order,
       (app_avg_order / nullif(web_avg_order, 0) - 1) * 100 AS uplift_pct
FROM txns JOIN customers USING (customer_id)
