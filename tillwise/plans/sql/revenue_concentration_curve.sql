WITH running AS (
    SELECT row_number() OVER down AS customers, sum(monetary) OVER down AS spend,
           sum(monetary) OVER () AS total
    FROM $rfm_features
    WINDOW down AS (ORDER BY monetary DESC, customer_id)
), steps AS (
    SELECT range::INT AS top_pct,
           (range * (SELECT count(*) FROM running) + 99) // 100 AS customers
    FROM range(1, 101)
)
SELECT top_pct, customers, coalesce(spend, 0)::DECIMAL(20,2) AS revenue,
       100 * spend / nullif(total, 0) AS pct_of_revenue
FROM steps LEFT JOIN running USING (customers)
